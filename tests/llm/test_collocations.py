"""Phrases found by sorting suffixes against counting every phrase."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from paybatch.llm import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, least, top):
    seen, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                seen[lang].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in seen.items():
        phrases = {p: a for p, a in f.items() if a >= least and " " in p}
        inside = {q for p, a in phrases.items() if p.count(" ") == 2
                  for q in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]) if 100 * a >= 50 * f[q]}
        ranked = []
        for p in phrases.keys() - inside:
            w, a = p.split(" "), f[p]
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((10**6 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), *cuts[k]))
        out += [(lang, place, p.decode(), -a, l, r, total[lang], -score)
                for place, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up(rng, n):
    words = [f"w{i}" for i in range(60)] + ["É", "né", "the", "The", "x\xa0y", "\0"]
    weights = [1 / (i + 1) for i in range(len(words))]
    ends = [" "] * 12 + [". ", ",", "\n", "\t", "\x0b", " ! "]
    return [(rng.choice(["en", "en", "en", "fr", None]),
             "".join(w + rng.choice(ends) for w in rng.choices(words, weights, k=rng.randrange(120)))) for _ in range(n)]


@pytest.mark.parametrize("sizes", [{}, {"CHUNK": 900, "ROUTE_ROWS": 300, "FREQUENT": 12, "SMALL": 8, "RANKED": 50}])
def test_phrases_match_full_counts(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(collocations, name, value)
    rows = made_up(random.Random(1), 300) + [("en", "hot pair " * 3000), ("en", None), ("", "a b a b"), ("de", "")]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, text string, a int, phrase string")
    got = collocations.collocations(docs.repartition(4), least=4, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, 40)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_quicksort_finds_every_frequent_prefix():
    rng = np.random.default_rng(4)
    rows = rng.zipf(1.4, size=(30_000, 3)) % 500
    rows[:, 2][rows[:, 1] == 0] = 0
    counts = rng.integers(1, 4, len(rows))
    expected = Counter()
    for row, n in zip(rows.tolist(), counts.tolist()):
        for length in (1, 2, 3):
            if 0 not in row[:length]:
                expected[tuple(row[:length])] += n
    found = {tuple(rows[p, :length].tolist()): int(n) for pointers, length, totals in collocations.count_phrases(rows, counts, [10] * 3)
             for p, n in zip(pointers, totals)}
    assert found == {p: n for p, n in expected.items() if n >= 10}


def test_a_pair_of_frequent_words_has_few_parts_however_many_routes_there_are():
    suffixes = collocations._Suffixes()
    suffixes.add([w for i in range(5000) for w in (b"hot", b"pair", b"w%d" % i)])
    parts = suffixes.routed(2000, {b"hot", b"pair"})
    split = parts[parts["route"] < 0]
    assert 1 < len(split) <= collocations.PAIR_PARTS
    assert sum(np.frombuffer(c, dtype="<i4").sum() for c in split["counts"]) == 5000


def test_no_suffixes_give_no_routes():
    assert len(collocations._Suffixes().routed(7, set())) == 0
