"""Page text on small made-up pages, and the cut against trying every labelling."""

from __future__ import annotations

import itertools
import random

import pytest

from paybatch.llm.min_cut import kept_side
from paybatch.llm.page_text import extract_text, main_text

LONG = "This sentence has enough words in it to look like a paragraph of an article."
PAGES = [
    (None, ""), ("", ""), ("   ", ""), ("<p>", ""), ("<script>x</script>", ""),
    (f"<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>{LONG}<br>next\n\tline<p>End</article>"
     "<footer>&copy; us</footer>", f"A & B {LONG} next line End"),
    (f"<body><div class='site-menu'><ul><li><a>One</a><li><a>Two</a></ul></div><div id=page><div><p>{LONG}</p><p>Short."
     f"</p><p>{LONG}</p></div></div><div class=\"Comments\"><p>{LONG}</p></div>", f"{LONG} Short. {LONG}"),
    (f"<main><p>{LONG}</p><div class='ad'>{LONG}</div><aside>{LONG}</aside><form>{LONG}</form><p>5 &lt; 6 &nbsp; &eacute;"
     f"</p></main><div class='cookie-notice'>{LONG}</div>", f"{LONG} 5 < 6 é"),
    (f"<style>p{{}}</style><script>var t='</p>';</script><!-- <p>no</p> --><article>{LONG}<script>a<b</script> 1 < 2"
     "</article><!-- open", f"{LONG} 1 < 2"),
    (f"<div class='has-sidebar'><article><p>in<b>li</b>ne {LONG}</p></article></div>", f"inline {LONG}"),
    (f'<article><p title="a > b">{LONG}</p><p class="x>{LONG}', None),
    (f"<nav>Home</nav><div class='content with-sidebar'><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG} {LONG}"),
    (f"<div class='post author-x'><p>{LONG}</p></div><div class='sidebar'>{LONG}</div>", LONG),
    (f"<form id=aspnet><nav>Home</nav><article><p>{LONG}</p></article><footer>{LONG}</footer></form>", LONG),
    (f"<form><div><p>{LONG}</p><p>{LONG}</p></div><div class='ad'>{LONG}</div></form>", f"{LONG} {LONG}"),
    ("<div class='sidebar-left'>" + f"<p>{LONG}</p>" * 3 + f"</div><div class='comments'>{LONG}</div>", " ".join([LONG] * 3)),
    (f"<div><p>{LONG}</p></div><div class='comments'>" + f"<p>{LONG}</p>" * 3 + "</div>", LONG),
    (f"<article><p>{LONG}</p></article><div id='comments'>" + f"<article><p>{LONG}</p><p>{LONG}</p></article>" * 4
     + f"</div><div class='related-posts'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='with-sidebar'><article><p>{LONG}</p><section class='comments'><article>{LONG}</article></section>"
     f"</article></div><article class='comment'>{LONG}</article>", LONG),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><div class=comments><article>{LONG}</article></div>", f"{LONG} {LONG}"),
    (f"<div class='comments-open'><article><p>{LONG}</p></article></div><div class='related'><a>More</a></div>", LONG),
    (f"<article class='post comments-open'><p>{LONG}</p></article>", LONG),
    (f"<article><b><p>{LONG}" + "<i>" * 50_000 + "</b></u>" * 50_000 + "<div>" * 50_000, LONG),
    ("<article>" + f"<p>{LONG}</p>" * 5000 + "</article>", " ".join([LONG] * 5000)),
]


@pytest.mark.parametrize("page,expected", PAGES)
def test_main_text(page, expected):
    text = main_text(page)
    assert text == expected if expected is not None else text.startswith(LONG)


def test_cut_is_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(1, 8)
        keep, drop = ([rng.randrange(6) + rng.random() for _ in range(n)] for _ in range(2))
        ties = [(a, b, rng.random() * 4) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda kept: (sum(d if k else c for k, c, d in zip(kept, keep, drop))
                             + sum(w for a, b, w in ties if kept[a] != kept[b]))
        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(kept_side(keep, drop, ties)) - best) < 1e-6


def test_column_function(spark):
    pages = spark.createDataFrame([(i, p) for i, (p, t) in enumerate(PAGES) if t is not None], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", extract_text(pages["html"]).alias("text")).collect()}
    assert got == {i: t for i, (_, t) in enumerate(PAGES) if t is not None}
