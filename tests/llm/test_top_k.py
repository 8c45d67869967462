"""Exact top-k against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paybatch.llm.top_k import ImpactIndex, rounded, top_k


def brute_force(vectors, queries, k):
    out = set()
    for q in queries:
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)}
    return out


@pytest.mark.parametrize("n,dims,k", [(3000, 16, 5), (700, 64, 10), (4, 3, 5), (1, 2, 5), (50, 1, 3)])
def test_index_matches_all_scores(n, dims, k):
    rng = np.random.default_rng(n)
    vectors = rng.normal(0, 32, (n, dims)).astype(np.int64)
    vectors[n // 2:n // 2 + n // 4] = vectors[0]  # many ties
    ids = rng.permutation(10 * n)[:n]
    index = ImpactIndex(ids, vectors)
    table = dict(zip(ids.tolist(), vectors))
    for q in ids[:40].tolist():
        found, scores = index.search(q, table[q], k)
        got = {(q, r + 1, int(i), int(s)) for r, (i, s) in enumerate(zip(found, scores))}
        assert got == brute_force(table, [q], k)


def test_search_over_blocks_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr("paybatch.llm.top_k.QUERY_BLOCK", 7)
    monkeypatch.setattr("paybatch.llm.top_k.CANDIDATE_BLOCK", 60)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(0, 0.2, 6).astype(np.float32).tolist(), 1) for i in range(200)]
    rows += [(1000 + i, rows[4][1], 1) for i in range(30)]
    good = {i: np.floor(np.array(v, dtype=np.float64) * 256).astype(np.int64) for i, v, _ in rows}
    rows += [(2000, None, 1), (2010, [1.0] * 5 + [None], 1), (2020, [math.nan] * 6, 1), (2030, [math.inf] * 6, 1)]
    table = rounded(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int"))
    found = {tuple(r) for r in top_k(table.filter("id % 10 = 0"), table, 5).collect()}
    assert found == brute_force(good, [i for i in good if i % 10 == 0], 5)
    assert top_k(table.limit(0), table, 5).count() == 0
