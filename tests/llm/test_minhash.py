"""SuperMinHash components against comparing every pair of shingle sets."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from paybatch.llm import minhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def plain_components(rows, n, similarity):
    """{position: (set size, smallest id reachable)} for rows of (id, text)."""
    sets = [plain_set(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                root[find(i)] = find(j)
    ids = {}
    for i, (own, _) in enumerate(rows):
        if own is not None:
            ids[find(i)] = min(own, ids.get(find(i), own))
    return [(own, len(sets[i]), ids.get(find(i))) for i, (own, _) in enumerate(rows)]


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def compared(spark, rows, similarity):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, row int, band string")
    found = minhash.near_duplicates(docs.repartition(3), shingle_words=3, similarity=similarity)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = found.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    key = lambda r: tuple((v is not None, v or 0) for v in r)
    assert sorted([tuple(r)[:3] for r in found], key=key) == sorted(plain_components(rows, 3, similarity), key=key)


@pytest.mark.parametrize("block", [minhash.BLOCK_SHINGLES, 3000])
def test_components_match_all_pairs(spark, monkeypatch, block):
    # copies edited again and again drift apart: many are similar to some of a group, not to its first member
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    base = [[f"w{rng.randrange(3000)}" for _ in range(120)] for _ in range(4)]
    texts = [edited(rng, base[i % 4], i % 9) for i in range(160)]
    for _ in range(60):
        texts.append(edited(rng, rng.choice(texts).split(), 2))
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    compared(spark, rows, 85)


def test_odd_rows(spark):
    long = " ".join(f"v{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "ONE\x0btwo"), (8, "a b c"),
            (9, "a b c a b c"), (10, "É b c"), (11, "é b c"), (12, long), (13, long + " end"), (None, long), (None, "solo text here"),
            (14, "x\xa0y z"), (15, "same id"), (15, "other words"), (15, "same id")]
    compared(spark, rows, 85)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(empty).count() == 0


def test_signatures_estimate_similarity_with_less_variance():
    rng = np.random.default_rng(2)
    shares = []
    for _ in range(150):
        shingles = rng.integers(0, 1 << 63, 120).astype(np.uint64)
        a, b = minhash.signatures([shingles[:110], shingles[10:]], 150)
        shares.append((a == b).mean())
    assert abs(np.mean(shares) - 100 / 120) < 0.01
    assert np.var(shares) < 0.8 * (100 / 120) * (20 / 120) / 150  # independent hashes reach 1.0


def test_signature_gives_every_register_one_rank_per_shingle():
    # a single shingle fills all registers, each at a rank of its own
    own = minhash.signatures([np.array([77], dtype=np.uint64)], 50)[0]
    assert sorted(own >> minhash.FRACTION_BITS) == list(range(50))
