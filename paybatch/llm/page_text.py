"""Main text of web pages by minimum-cut labelling of their text blocks.

A page becomes a list of text blocks.  Each has evidence for being content (its
length, sentences, an article around it) and for being boilerplate (links, a
menu or advert around it).  The evidence becomes the capacities to the two
terminals of a graph; blocks next to each other and blocks under the same parent
are tied, so weak evidence follows its surroundings.  The minimum cut separates
content from boilerplate.

Names in class, id and role often describe a layout (``content with-sidebar``),
and some sites wrap whole pages in a form.  An element with names of both kinds
is therefore only weak evidence, and a form or named element around most of the
page's text is none.  Comments and teasers are often articles of their own: those
count only where the page has no other content.

Defined results: a null or empty page has an empty text; unclosed tags, comments
and attributes end where a browser would end them, or at the end of the page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paybatch.llm.min_cut import kept_side

TOKEN = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]++|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>?|[^<]+|<""",
                   re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
WORD = re.compile(r"[a-z]+")

#: Elements whose content is not markup and never shown as text of the page.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre
search section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements that end an open one of the second kind, unless an element of the third kind is in between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}

CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = set("""aside button dialog fieldset footer form head header menu nav noscript search select svg
template""".split())
#: Boilerplate whatever is in or around them.
CLOSED_TAGS = BOILERPLATE_TAGS - {"form", "header"}
CONTENT_NAMES = set("article body content entry main post story text".split())
BOILERPLATE_NAMES = set("""ad ads advert advertisement alert alertdialog author banner breadcrumb breadcrumbs byline
comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr
header masthead menu menubar modal nav navbar navigation newsletter notice notification pagination popup promo promoted
promotion recommended related replies reply responses search share sharing sidebar signup skip social sponsor sponsored
subscribe subscription tags toc toolbar tooltip widget""".split())
#: Names of elements that hold articles which are not the page's own.
OTHERS_NAMES = set("""comment comments discussion disqus promoted recommended related replies reply responses
sponsored""".split())

# evidence and ties, in the same arbitrary unit
IN_CONTENT, IN_BOILERPLATE, IN_DOUBT = 8.0, 24.0, 1.0
NEIGHBOURS, SIBLINGS = 0.5, 0.5

BOILERPLATE, DOUBTFUL, UNKNOWN, CONTENT = -2, -1, 0, 1
#: Paragraphs in a named element that can be the page's wrapper, and words in a paragraph, at least.
WRAPPED, PARAGRAPH_WORDS = 3, 10


@dataclass(slots=True)
class Block:
    """Text between two block borders, with what surrounds it."""

    text: str
    linked: int  # characters inside links
    parent: int  # number of the element around it
    tag: str
    mark: int  # what the elements around it say


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, white space in each made one space."""
    blocks: list[Block] = []
    # elements that say something: the one around them, tag, whether they have content and boilerplate names,
    # and whether articles in them are others'
    hints: list[tuple[int, str, bool, bool, bool]] = [(0, "", False, False, False)]
    # open elements: tag, number, the innermost hint
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    # depths in the stack of the open elements of each tag, and of all blocks
    open_at: dict[str, list[int]] = defaultdict(list)
    block_at = [0]
    parts: list[str] = []
    linked, links, number, at = 0, 0, 0, 0

    def border() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                parent = stack[max(block_at[-1] - 1, 0)]
                blocks.append(Block(text, linked, parent[1], stack[block_at[-1]][0], stack[-1][2]))
            parts.clear()
            linked = 0

    def close(depth: int) -> None:
        nonlocal links
        if block_at[-1] >= depth:
            border()
        while len(stack) > depth:
            tag = stack.pop()[0]
            open_at[tag].pop()
            links -= tag == "a"
        while block_at[-1] >= depth:
            block_at.pop()

    def innermost(tags: set[str]) -> int:
        return max((open_at[t][-1] for t in tags if open_at[t]), default=0)

    while at < len(page):
        token = TOKEN.match(page, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                text = html.unescape(text)
                parts.append(text)
                if links:
                    linked += len(text)
            continue
        tag = tag.lower()
        if token[1]:
            depth = innermost({tag})
            if depth and (tag in BLOCKS or depth > block_at[-1]):
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[\\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                border()
            continue
        if tag in BLOCKS:
            ends, within = ENDS.get(tag, ({"p"}, {"button", "td", "th", "table"}))
            depth = innermost(ends)
            if depth and depth >= innermost(within):
                close(depth)
            border()
            block_at.append(len(stack))
        number += 1
        hint = stack[-1][2]
        if hints[hint][1] not in CLOSED_TAGS:
            names = _names(tag, token[3])
            if any(names) or tag in CONTENT_TAGS or tag in BOILERPLATE_TAGS:
                hints.append((hint, tag, *names))
                hint = len(hints) - 1
        open_at[tag].append(len(stack))
        stack.append((tag, number, hint))
        links += tag == "a"
    border()
    marks = _marks(hints, blocks)
    for block in blocks:
        block.mark = marks[block.mark]
    return blocks


def main_text(page: str | None) -> str:
    """The page's content blocks, joined by one space."""
    blocks = text_blocks(page or "")
    keep, drop, ties, siblings = [], [], [], {}
    for i, block in enumerate(blocks):
        words = block.text.count(" ") + 1
        density = min(block.linked / len(block.text), 1.0)
        keep.append(min(words, 40) / 10 + (block.text[-1] in ".!?…") + (block.tag[:1] == "h")
                    + IN_CONTENT * (block.mark == CONTENT))
        drop.append(6 * density + (words < 5) + IN_BOILERPLATE * (block.mark == BOILERPLATE)
                    + IN_DOUBT * (block.mark == DOUBTFUL))
        if i:
            ties.append((i - 1, i, NEIGHBOURS))
        if block.parent in siblings:
            ties.append((siblings[block.parent], i, SIBLINGS))
        siblings[block.parent] = i
    return " ".join(block.text for block, kept in zip(blocks, kept_side(keep, drop, ties)) if kept) if blocks else ""


def extract_text(page: Column) -> Column:
    """The main text of the pages in a column."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(page)


def _names(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element has a content name, a boilerplate name, and only names of others' articles."""
    if tag in ("html", "body") or not attributes or attributes.isspace():
        return False, False, False
    names: set[str] = set()
    others, own = False, False
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for words in map(WORD.findall, value.lower().split()):
                names.update(words)
                if words and (words[0] in OTHERS_NAMES or words[-1] in OTHERS_NAMES):
                    others = True
                else:
                    own = own or not CONTENT_NAMES.isdisjoint(words)
    return (not names.isdisjoint(CONTENT_NAMES), tag not in CONTENT_TAGS and not names.isdisjoint(BOILERPLATE_NAMES),
            others and not own)


def _marks(hints: list[tuple[int, str, bool, bool, bool]], blocks: list[Block]) -> list[int]:
    """What each hint says about the text in it, given the hints around it."""
    wrappers = _wrappers(hints, blocks)
    apart = _has_own_content(hints, blocks)
    # mark, and whether an article inside overrules it
    marks = [(UNKNOWN, True)]
    for i, (around, tag, content, boilerplate, others) in enumerate(hints[1:], 1):
        mark, open_ = marks[around]
        if others and apart:
            mark, open_ = BOILERPLATE, False
        elif tag in CONTENT_TAGS and (mark != BOILERPLATE or open_):
            mark, open_ = CONTENT, False
        elif tag in BOILERPLATE_TAGS and tag != "form" and not (tag == "header" and mark == CONTENT):
            mark, open_ = BOILERPLATE, False
        elif mark != BOILERPLATE and i not in wrappers:
            if tag == "form" or boilerplate and not content:
                mark, open_ = BOILERPLATE, True
            elif boilerplate:
                mark, open_ = DOUBTFUL, True
            elif content and mark != CONTENT:
                mark, open_ = CONTENT, True
        marks.append((mark, open_))
    return [mark for mark, _ in marks]


def _has_own_content(hints: list[tuple[int, str, bool, bool, bool]], blocks: list[Block]) -> bool:
    """Whether the page has content outside comments and teasers: an article, or enough text without a name."""
    # for each hint: inside others' articles, inside an article or content name, outside all boilerplate
    places = [(False, False, True)]
    for around, tag, content, boilerplate, others in hints[1:]:
        theirs, named, free = places[around]
        against = tag in BOILERPLATE_TAGS or boilerplate and not content
        places.append((theirs or others, tag in CONTENT_TAGS or not against and (named or content),
                       free and not against))
    their_text = loose = 0
    for b in blocks:
        theirs, named, free = places[b.mark]
        size = max(len(b.text) - b.linked, 0)
        if named and not theirs and b.text.count(" ") + 1 >= PARAGRAPH_WORDS:
            return True
        their_text += size * theirs
        loose += size * (free and not theirs)
    return 4 * loose >= their_text


def _wrappers(hints: list[tuple[int, str, bool, bool, bool]], blocks: list[Block]) -> set[int]:
    """Forms and elements with boilerplate names that hold most of the page's text.

    Where the page names its content, that is the text that counts.
    """
    inside, free = [False], [True]
    for around, tag, content, boilerplate, _ in hints[1:]:
        against = tag in BOILERPLATE_TAGS or boilerplate and not content
        inside.append(tag in CONTENT_TAGS or not against and (inside[around] or content and not boilerplate))
        free.append(free[around] and tag not in BOILERPLATE_TAGS and not boilerplate)
    named = any(inside[b.mark] for b in blocks)
    held, paragraphs, loose = [0] * len(hints), [0] * len(hints), 0
    for b in blocks:
        size = max(len(b.text) - b.linked, 0)
        held[b.mark] += size * (inside[b.mark] or not named)
        paragraphs[b.mark] += b.text.count(" ") + 1 >= PARAGRAPH_WORDS
        loose += size * free[b.mark]
    for i in range(len(hints) - 1, 0, -1):
        held[hints[i][0]] += held[i]
        paragraphs[hints[i][0]] += paragraphs[i]
    return {i for i, (_, tag, _, boilerplate, _) in enumerate(hints)
            if (tag == "form" or boilerplate and paragraphs[i] >= WRAPPED)
            and 2 * held[i] > held[0] and (named or held[i] > 4 * loose)}
