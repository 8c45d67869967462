"""Line deduplication that can be undone: exact reference counts behind cuckoo filters.

An index holds, for every long line, the documents that reference it; the
lines with enough references ("repeated" lines) with their exact count and the
document that keeps them; and cuckoo filters over the repeated lines, one per
shard of the hash space.  Cleaning a document asks the filters first, so the
many lines that occur once never travel; what the filters affirm is confirmed
in the exact table.  Adding and deleting documents changes the counts, and
lines that cross the threshold enter or leave the filters.

Filters are sent to the tasks only while they are under a checked size.  Beyond
it, and for a shard whose filter overflowed, lines go straight to the exact
table: slower, same result.

Defined results: a line's key has spaces and tabs stripped at its ends and A-Z
lowered; a null text is one empty line; each row counts as a document; rows
without an id are neither counted nor changed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paybatch.llm import cuckoo
from paybatch.llm.columns import ascii_lower, with_value
from paybatch.session import materialize, ship_package

MIN_CHARS = 40
MIN_DOCS = 5
SHARD_LINES = 1_000_000
MAX_FILTER_BYTES = 64 * 2**20
BLANKS = " \t\n\x0b\f\r"
FILTER_SCHEMA = "shard int, slots binary"


@dataclass(frozen=True)
class LineIndex:
    """postings: line, id, hash.  repeated: line, hash, n_docs, keep_id.  filters: shard, slots."""

    postings: DataFrame
    repeated: DataFrame
    filters: DataFrame
    n_shards: int
    min_docs: int = MIN_DOCS


def build_index(docs: DataFrame, min_docs: int = MIN_DOCS, id_col: str = "doc_id",
                text_col: str = "text") -> LineIndex:
    """An index of all long lines of ``docs``."""
    ship_package(docs.sparkSession)
    postings = line_postings(docs, id_col, text_col)
    repeated = materialize(count_references(postings).filter(F.col("n_docs") >= min_docs))
    n_shards = repeated.count() // SHARD_LINES + 1

    def fill(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
        table = cuckoo.new_table(len(lines))
        full = not cuckoo.insert(table, lines["hash"].to_numpy())
        return pd.DataFrame({"shard": [key[0]], "slots": [None if full else table.tobytes()]})

    filters = repeated.groupBy(shard_of(n_shards).alias("shard")).applyInPandas(fill, FILTER_SCHEMA)
    return LineIndex(postings, repeated, materialize(filters), n_shards, min_docs)


def add_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> LineIndex:
    """The index after ``docs``, with ids new to it, were inserted."""
    new = line_postings(docs, id_col, text_col)
    return _changed(index, index.postings.unionByName(new), new)


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index after the documents in ``ids`` (one column) were deleted."""
    gone = ids.select(F.col(ids.columns[0]).alias("id"))
    return _changed(index, index.postings.join(gone, "id", "left_anti"),
                    index.postings.join(gone, "id", "left_semi"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row per document: id_col, n_lines, n_dropped, clean_text."""
    # the text's hash tells rows with the same id apart
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("content")).withColumn(
        "version", F.xxhash64("content"))
    lines = texts.filter(F.col("id").isNotNull()).select("id", "version", F.explode(_long_lines("content")).alias("own"))
    lines = lines.select("id", "version", "own.at", F.unhex(F.md5("own.key")).alias("line")).withColumn(
        "hash", F.xxhash64("line"))
    dropped = (_may_repeat(lines, index).join(index.repeated.select("line", "keep_id"), "line")
               .filter(F.col("id") != F.col("keep_id"))
               .groupBy("id", "version").agg(F.collect_set("at").alias("dropped")))
    # most documents lose nothing: theirs are not taken apart
    kept = with_value(F.split("content", "\n", -1), lambda own: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "dropped"), lambda at: F.get(own, at)))
    joined = texts.join(dropped, ["id", "version"], "left").withColumn("kept", F.when(F.col("dropped").isNotNull(), kept))
    return joined.select(
        F.col("id").alias(id_col), F.size(F.split("content", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.array_join("kept", "\n"), "content").alias("clean_text"))


def line_postings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's distinct long lines: line (digest of the key), id, hash."""
    # as text: array_distinct compares every pair of binary values
    digests = F.transform(_long_lines(text_col), lambda own: F.md5(own["key"]))
    return (docs.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.explode(F.array_distinct(digests)).alias("line"))
            .withColumn("line", F.unhex("line")).withColumn("hash", F.xxhash64("line")))


def count_references(postings: DataFrame) -> DataFrame:
    """The exact table: line, hash, n_docs, keep_id (the largest id holding the line)."""
    return postings.groupBy("line", "hash").agg(F.count("*").alias("n_docs"), F.max("id").alias("keep_id"))


def shard_of(n_shards: int) -> Column:
    # the filters use the hash's lowest and highest bits; shards take middle ones
    return F.pmod(F.shiftright("hash", 24), F.lit(n_shards)).cast("int")


def _may_repeat(lines: DataFrame, index: LineIndex) -> DataFrame:
    """The lines that the filters affirm, or all where there is no filter."""
    size = index.filters.agg(F.coalesce(F.sum(F.length("slots")), F.lit(0))).first()[0]
    if size > MAX_FILTER_BYTES:
        return lines
    tables = lines.sparkSession.sparkContext.broadcast(
        {r["shard"]: r["slots"] and bytes(r["slots"]) for r in index.filters.collect()})

    @F.pandas_udf("boolean")
    def affirmed(shard: pd.Series, hashes: pd.Series) -> pd.Series:
        out = np.zeros(len(hashes), dtype=bool)
        for number in shard.unique():
            here = (shard == number).to_numpy()
            slots = tables.value.get(number, b"")
            if slots is None:
                out[here] = True
            elif slots:
                table = np.frombuffer(slots, dtype=np.uint16).reshape(-1, cuckoo.SLOTS)
                out[here] = cuckoo.contains(table, hashes.to_numpy()[here])
        return pd.Series(out)

    return lines.filter(affirmed(shard_of(index.n_shards), "hash"))


def _changed(index: LineIndex, postings: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with new postings, of which only the lines in ``touched`` need counting."""
    lines = touched.select("line").distinct()
    now = materialize(count_references(postings.join(lines, "line", "left_semi"))
                      .filter(F.col("n_docs") >= index.min_docs))
    before = index.repeated.join(lines, "line", "left_semi")
    moves = (now.join(before, "line", "left_anti").select("hash", F.lit(True).alias("enters"))
             .unionByName(before.join(now, "line", "left_anti").select("hash", F.lit(False).alias("enters"))))

    def move(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        slots = old["slots"].iloc[0] if len(old) else b""
        enters = changes["enters"].to_numpy(dtype=bool)
        hashes = changes["hash"].to_numpy(dtype=np.int64)
        if slots is None:  # overflowed before: stays without a filter until rebuilt
            return pd.DataFrame({"shard": [key[0]], "slots": [None]})
        table = (np.frombuffer(slots, dtype=np.uint16).reshape(-1, cuckoo.SLOTS).copy() if slots
                 else cuckoo.new_table(len(hashes)))
        cuckoo.delete(table, hashes[~enters])
        full = not cuckoo.insert(table, hashes[enters])
        return pd.DataFrame({"shard": [key[0]], "slots": [None if full else table.tobytes()]})

    filters = index.filters.groupBy("shard").cogroup(
        moves.groupBy(shard_of(index.n_shards).alias("shard"))).applyInPandas(move, FILTER_SCHEMA)
    repeated = index.repeated.join(lines, "line", "left_anti").unionByName(now)
    return replace(index, postings=postings, repeated=materialize(repeated), filters=materialize(filters))


def _key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _long_lines(text: str) -> Column:
    """Place and key of every line in a text column whose key is long enough."""
    lines = F.transform(F.split(F.col(text), "\n", -1), lambda line, at: F.struct(line.alias("key"), at.alias("at")))
    keys = F.transform(F.filter(lines, lambda own: F.length(own["key"]) >= MIN_CHARS),
                       lambda own: F.struct(_key(own["key"]).alias("key"), own["at"].alias("at")))
    return F.filter(keys, lambda own: F.length(own["key"]) >= MIN_CHARS)
