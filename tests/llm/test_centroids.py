"""Sharded Lloyd passes against the same passes over whole vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paybatch.llm import centroids


def plain(vectors, k, passes):
    """{id: (cluster, distance, cluster_inertia, inertia, centroid)}; the smallest ids start the clusters."""
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], dtype=object)
    centres = x[:k].copy()
    for left in reversed(range(passes + 1)):
        apart = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        own = np.array([row.tolist().index(min(row)) for row in apart])
        if left:
            centres = np.array([x[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c]
                                for c in range(len(centres))], dtype=object)
    distance = apart[np.arange(len(x)), own]
    return {i: (c, d, distance[own == c].sum(), distance.sum(), centres[c].tolist()) for i, c, d in zip(ids, own, distance)}


@pytest.mark.parametrize("width, block, scale", [(32, 4096, 1), (3, 7, 1), (4, 50, 40_000)])
def test_clusters_match_whole_vectors(spark, monkeypatch, width, block, scale):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", block)
    rng = np.random.default_rng(width)
    rows = [(i, [float(v) * scale for v in rng.normal(size=10)]) for i in range(200)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]  # repeated vectors; clusters that stay empty
    rows += [(500, None), (501, []), (502, [1.0] * 9), (503, [math.nan] * 10), (504, [math.inf] * 10),
             (505, [None] * 10), (506, [1e300] * 10), (None, [1.0] * 10)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, id string, block int")
    got = centroids.cluster_vectors(table.repartition(3), 12, 3, 10, F.lpad(F.col("id").cast("string"), 9, "0"), width=width)
    usable = {i: [math.floor(x * 256) for x in v] for i, v in rows if i is not None and (i < 500 or i >= 1000)}
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got.collect()} == plain(
        usable, 12, 3)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, 5, 2, 2).collect()
    assert {r.cluster for r in found} == {0, 1} and all(r.distance == r.inertia == 0 for r in found)
    assert centroids.cluster_vectors(table.limit(0), 5, 2, 2).count() == 0


def test_distances_beyond_double_precision():
    a = np.array([[3 * 10**8 + 1, -7]], dtype=np.int64)
    b = np.array([[-(10**8), 10]], dtype=np.int64)
    assert centroids.squared_distances(a, b).tolist() == [[(4 * 10**8 + 1) ** 2 + 17 ** 2]]
