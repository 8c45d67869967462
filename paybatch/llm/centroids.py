"""Centroid clustering by Lloyd's algorithm with the vectors' dimensions in shards.

Vectors are cut into column blocks, so that no task needs whole centroids.  In
each pass a column block's task finds the exact partial distances between its
components and its slice of every centroid.  The partial distances of a block
of vectors are added up over the shards, the nearest centroid is taken, and
each shard moves its own slice to the mean of the vectors assigned.

All arithmetic is on integers, so results do not depend on how the rows lie.

Defined results: only vectors of the given length take part, without null or
non-finite components, without a null id, and with components small enough for squared
distances of 64 bits (up to 189 million after rounding, for 64 components).
Means are rounded down; ties go to the smaller cluster number; a cluster without
vectors stays where it is; an inertia beyond 64 bits is null.  With fewer
vectors than clusters, each vector starts one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paybatch.llm.top_k import rounded
from paybatch.session import materialize, ship_package

SHARD_COLUMNS = 32
BLOCK_ROWS = 4096


def column_blocks(vectors: DataFrame, width: int = SHARD_COLUMNS) -> DataFrame:
    """Vectors (id, vector) in blocks of rows and columns: block, shard, ids, parts.

    ``parts`` holds the integers row by row; ``ids`` only come with shard 0.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for rows in _gathered(batches, BLOCK_ROWS):
            values = np.stack(rows["vector"].to_numpy()).astype(np.int64)
            starts = range(0, values.shape[1], width)
            yield pd.DataFrame({
                "block": number, "shard": range(len(starts)),
                "ids": [rows["id"].to_numpy() if at == 0 else None for at in starts],
                "parts": [values[:, at:at + width].ravel() for at in starts]})
            number += 1

    return materialize(vectors.mapInPandas(cut, "block long, shard int, ids array<long>, parts array<int>"))


def _gathered(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of ``size`` rows, the last one smaller."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= size:
            rows = pd.concat(held, ignore_index=True)
            full = count - count % size
            yield from (rows[at:at + size] for at in range(0, full, size))
            held, count = [rows[full:]], count - full
    if count:
        yield pd.concat(held, ignore_index=True)


def squared_distances(parts: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    reach = int(max(np.abs(parts).max(initial=0), np.abs(centres).max(initial=0)))
    if 4 * reach * reach * parts.shape[1] < 1 << 53:  # exact as doubles, whose products are fast
        parts, centres = parts.astype(np.float64), centres.astype(np.float64)
    apart = (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ centres.T) + (centres * centres).sum(axis=1)
    return apart.astype(np.int64)


def _slices(centroids: DataFrame, width: int) -> DataFrame:
    """One row per shard: its columns of all centroids, centroid by centroid."""
    cells = F.array_sort(F.collect_list(F.struct("cluster", "dim", "value")))
    return centroids.groupBy((F.col("dim") / width).cast("int").alias("shard")).agg(
        F.transform(cells, lambda c: c["value"]).alias("centres"), F.countDistinct("cluster").alias("k"))


def assign(blocks: DataFrame, centroids: DataFrame, width: int = SHARD_COLUMNS) -> DataFrame:
    """The nearest centroid of each vector, by block: block, clusters, distances."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for parts, centres, k in zip(rows["parts"], rows["centres"], rows["k"]):
                own = np.asarray(centres, dtype=np.int64).reshape(k, -1)
                apart = squared_distances(np.asarray(parts, dtype=np.int64).reshape(-1, own.shape[1]), own)
                small = apart.max(initial=0) < 1 << 32
                found.append(apart.astype("<u4" if small else "<i8").tobytes())
            yield pd.DataFrame({"block": rows["block"], "k": rows["k"], "n": rows["parts"].map(len) // (
                rows["centres"].map(len) // rows["k"]), "apart": found})

    def nearest(shards: pd.DataFrame) -> pd.DataFrame:
        n, k = int(shards["n"].iloc[0]), int(shards["k"].iloc[0])
        total = np.zeros((n, k), dtype=np.int64)
        for apart in shards["apart"]:
            total += np.frombuffer(apart, dtype="<u4" if len(apart) == 4 * n * k else "<i8").reshape(n, k)
        clusters = total.argmin(axis=1)
        return pd.DataFrame({"block": [shards["block"].iloc[0]], "clusters": [clusters],
                             "distances": [total[np.arange(n), clusters]]})

    # k x length integers, whatever the number of vectors
    slices = F.broadcast(_slices(centroids, width))
    return (blocks.select("block", "shard", "parts").join(slices, "shard")
            .mapInPandas(partial, "block long, k long, n long, apart binary")
            .groupBy("block").applyInPandas(nearest, "block long, clusters array<int>, distances array<long>"))


def move(blocks: DataFrame, assigned: DataFrame, centroids: DataFrame, width: int = SHARD_COLUMNS) -> DataFrame:
    """The centroids at the rounded-down means of their vectors: cluster, dim, value."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for rows in batches:
            for shard, parts, clusters in zip(rows["shard"], rows["parts"], rows["clusters"]):
                values = np.asarray(parts, dtype=np.int64).reshape(len(clusters), -1)
                order = np.argsort(clusters, kind="stable")
                found, starts, counts = np.unique(clusters[order], return_index=True, return_counts=True)
                for cluster, total, n in zip(found, np.add.reduceat(values[order], starts), counts):
                    before, seen = totals.get((shard, cluster), (0, 0))
                    totals[shard, cluster] = before + total, seen + n
        for (shard, cluster), (total, n) in totals.items():
            yield pd.DataFrame({"cluster": cluster, "dim": shard * width + np.arange(len(total)), "total": total, "n": n})

    sums = (blocks.select("block", "shard", "parts").join(assigned.select("block", "clusters"), "block")
            .drop("block").mapInPandas(add_up, "cluster int, dim int, total long, n long")
            .groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total"),
                                           F.sum("n").cast("decimal(19,0)").alias("n")))
    mean = F.expr("(total - pmod(total, n)) div n")
    return centroids.join(sums, ["cluster", "dim"], "left").select(
        "cluster", "dim", F.coalesce(mean, "value").alias("value"))


def first_centroids(vectors: DataFrame, k: int, order: Column) -> DataFrame:
    """The ``k`` vectors that come first in ``order``, numbered from 0: cluster, dim, value."""
    first = vectors.select(order.alias("place"), "id", "vector").orderBy("place", "id", "vector").limit(k)
    ranked = first.agg(F.array_sort(F.collect_list(F.struct("place", "id", "vector"))).alias("rows"))
    return ranked.select(F.posexplode("rows").alias("cluster", "row")).select(
        "cluster", F.posexplode("row.vector").alias("dim", "value"))


def cluster_vectors(vectors: DataFrame, k: int, passes: int, length: int, order: Column | None = None,
                    id_col: str = "vec_id", vector_col: str = "embedding", width: int = SHARD_COLUMNS) -> DataFrame:
    """One row per usable vector: id_col, cluster, distance, cluster_inertia, inertia, centroid.

    The first centroids are the vectors that come first in ``order``, an
    expression on the column ``id`` (by default its hash).  Distances are
    squared; an inertia is their sum over a cluster or over all vectors.
    """
    ship_package(vectors.sparkSession)
    largest = math.isqrt((1 << 61) // length)
    usable = rounded(vectors, id_col, vector_col).filter(
        (F.size("vector") == length) & F.forall("vector", lambda v: v.between(-largest, largest)))
    blocks = column_blocks(usable, width)
    centroids = materialize(first_centroids(usable, k, F.xxhash64("id") if order is None else order))
    for _ in range(passes):
        centroids = materialize(move(blocks, assign(blocks, centroids, width), centroids, width))
    assigned = materialize(assign(blocks, centroids, width))

    each = F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v")
    rows = blocks.filter("shard = 0").select("block", "ids").join(assigned, "block").select(each).select(
        F.col("v.ids").alias("id"), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance"))
    # one row per cluster from here on
    sums = assigned.select(F.explode(F.arrays_zip("clusters", "distances")).alias("v")).groupBy(
        F.col("v.clusters").alias("cluster")).agg(F.sum(F.col("v.distances").cast("decimal(20,0)")).alias("own"))
    sums = sums.withColumn("all", F.sum("own").over(Window.partitionBy(F.lit(0)))).select(
        "cluster", F.col("own").try_cast("long").alias("cluster_inertia"), F.col("all").try_cast("long").alias("inertia"))
    values = centroids.groupBy("cluster").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("dim", "value"))), lambda c: c["value"]).alias("centroid"))
    return rows.join(F.broadcast(sums.join(values, "cluster")), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
