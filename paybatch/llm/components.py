"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) of long ids: (id, component), the smallest id reachable.

    Ids that reach none smaller have no row.  Each pass links every node's
    larger neighbours, then its smaller ones, to the smallest id around it;
    paths halve in length until every node links straight to its component's
    smallest id.  No node's neighbours are ever gathered into one row.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = materialize(edges.distinct()), None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(around, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        below = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(below, "a").filter("b != low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = materialize(smaller.unionByName(below.withColumnRenamed("low", "b")).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
