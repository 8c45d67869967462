"""Exact top-k search by inner product over an impact-ordered index.

Vectors are rounded to integers.  In a block of candidates, each dimension's
values are ranked and cut into a few segments of similar value.  For a query,
a segment's impact is the most that it can add to a score, over the least that
its dimension adds to any.  Segments of all dimensions are added up by falling
impact.  What the segments still to come can add bounds every candidate's final
score, so the search stops once the bound proves all but a few candidates
beaten, and scores those few exactly.

Queries and candidates meet in pairs of blocks of bounded size; each pair
returns its best k, from which the overall k are taken.

Defined results: vectors that are null or hold a null or non-finite component
take no part; vectors are compared with those of their own length; a vector is
never its own result; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paybatch.session import ship_package

SCALE = 256
SEGMENTS = 8
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 16_384
#: Candidates that are cheaper to score exactly than to bound further.
RESCORED = 1024


def rounded(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The usable vectors: id, vector (floor of ``scale`` times each component)."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.filter(x.isNotNull() & F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


class ImpactIndex:
    """One block of integer vectors, ready for exact top-k queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, segments: int = SEGMENTS):
        order = np.argsort(ids, kind="stable")  # so that positions break ties as ids do
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = self.vectors.min(axis=0), self.vectors.max(axis=0)
        self.postings = []  # (dimension, least value, largest value, positions, values)
        for dim in range(vectors.shape[1]):
            ranked = np.argsort(self.vectors[:, dim], kind="stable")
            values = self.vectors[ranked, dim]
            level = (values - self.low[dim]) * segments // (self.high[dim] - self.low[dim] + 1)
            cuts = [0, *(np.flatnonzero(np.diff(level)) + 1), len(values)]
            self.postings += [(dim, values[a], values[b - 1], ranked[a:b], values[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.dims = np.array([p[0] for p in self.postings], dtype=np.int64)
        self.least = np.array([p[1] for p in self.postings], dtype=np.int64)
        self.most = np.array([p[2] for p in self.postings], dtype=np.int64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates."""
        floor = np.where(query > 0, self.low, self.high)  # the value that adds least
        weight = query[self.dims]
        impact = weight * (np.where(weight > 0, self.most, self.least) - floor[self.dims])
        order = np.argsort(-impact, kind="stable")
        sums = np.where(self.ids == query_id, np.int64(-2**62), np.int64(0))
        # what each dimension can still add: the impact of its next segment
        ahead = np.maximum(query * (self.high - floor), query * (self.low - floor))
        still = int(ahead.sum())
        following = self._following(order, impact)
        checked = still
        possible = np.arange(len(self.ids))
        for segment in order.tolist():
            if impact[segment] <= 0:
                still = 0
                break
            dim, _, _, positions, values = self.postings[segment]
            sums[positions] += query[dim] * (values - floor[dim])
            still += int(following[segment]) - int(impact[segment])
            if still < 0.8 * checked:
                checked, possible = still, self._possible(sums, still, k)
                if len(possible) <= RESCORED:
                    break
        else:
            still = 0
        if len(possible) > RESCORED:
            possible = self._possible(sums, still, k)
        possible = possible[self.ids[possible] != query_id]
        scores = self.vectors[possible] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        return self.ids[possible[best]], scores[best]

    def _following(self, order: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """For each segment the impact of its dimension's next one, else 0."""
        by_dim = order[np.argsort(self.dims[order], kind="stable")]
        following = np.zeros(len(order), dtype=np.int64)
        same = self.dims[by_dim[1:]] == self.dims[by_dim[:-1]]
        following[by_dim[:-1][same]] = impact[by_dim[1:][same]]
        return following

    @staticmethod
    def _possible(sums: np.ndarray, still: int, k: int) -> np.ndarray:
        """Positions whose bound reaches the k-th best sum so far."""
        if len(sums) <= k:
            return np.arange(len(sums))
        return np.flatnonzero(sums + still >= np.partition(sums, -k)[-k])


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The best candidates of each query: query_id, rank (from 1), id, score.

    Both tables have the columns of ``rounded``.
    """
    ship_package(queries.sparkSession)
    n_queries = queries.count() // QUERY_BLOCK + 1
    n_candidates = candidates.count() // CANDIDATE_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.select("id", "vector", F.size("vector").alias("dims"), block(n_queries).alias("q"),
                           every(n_candidates).alias("c"))
    stored = candidates.select("id", "vector", F.size("vector").alias("dims"), block(n_candidates).alias("c"),
                               every(n_queries).alias("q"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")]
        if len(left) and len(right):
            index = ImpactIndex(right["id"].to_numpy(), np.stack(right["vector"].to_numpy()).astype(np.int64))
            for query_id, vector in zip(left["id"], left["vector"]):
                ids, scores = index.search(query_id, np.asarray(vector, dtype=np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(found, ignore_index=True)

    keys = ["q", "c", "dims"]
    best = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(
        search, "query_id long, id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
