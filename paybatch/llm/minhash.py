"""Near-duplicate documents by SuperMinHash signatures, banding and exact comparison.

A document is the set of its word shingles.  For every shingle, SuperMinHash
draws a random permutation of the signature's registers and gives the register
at rank r a value between r and r + 1; each register keeps its least value.
Because one shingle's values lie on different ranks, signatures vary less than
with independent hash functions, and once every register holds a value of a
lower rank, the ranks that follow cannot change anything and are never drawn.

Signatures are cut into bands.  Documents that share a band are candidates and
are compared on their full shingle sets, in two steps that never list all pairs
of a group:

1. Equal sets count as one.  The rest of each band group is compared with the
   group's first member, which joins most near copies.
2. Groups that still hold several components are cut into blocks of bounded
   size.  Each pair of blocks meets in one task, where members outside the
   largest component are compared with all others at once.

Defined results: A-Z are lowered and words end at ASCII white space; a text of
fewer words than a shingle is one shingle; a text without words has an empty
set and is linked with nothing.  Rows without an id are compared like others;
a component without any id has a null component_id.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.functions.joins import broadcast_if_small
from paybatch.llm.components import smallest_reachable
from paybatch.session import materialize, scratch_dir, ship_package

SHINGLE_WORDS = 5
#: Linked documents share at least this percentage of their common shingle set.
SIMILARITY = 80
BAND_ROWS = 6
#: Chance that a pair exactly as similar as SIMILARITY asks shares no band.
MISSED = 1e-5
#: Shingles of one block of a band group.
BLOCK_SHINGLES = 500_000
#: Shingles whose permutations are drawn at once, unless one text has more.
CHUNK = 1 << 17
FRACTION_BITS = 40

_STEP = 0x9E3779B97F4A7C15


def band_count(similarity: int = SIMILARITY, rows: int = BAND_ROWS) -> int:
    """Bands needed for a similarity in percent."""
    return math.ceil(math.log(MISSED) / math.log(1 - (similarity / 100) ** rows))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits, one to one."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    return x ^ (x >> 31)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    length = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - length + 1 if words else 0, dtype=np.uint64)
    for at in range(length):
        shingles = _mix(shingles + hashes[at:at + len(shingles)] + _STEP)
    return np.unique(shingles)


def signatures(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """One SuperMinHash signature per shingle set: each register's least rank (high bits) and fraction."""
    least = np.full((len(sets), registers), np.iinfo(np.uint64).max)
    state = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    drawn = []  # the place that each rank so far changed places with, in every shingle's permutation
    for rank in range(registers):
        going = ((least.max(axis=1) >> FRACTION_BITS) >= rank)[owner]
        if not going.all():
            state, owner, drawn = state[going], owner[going], [d[going] for d in drawn]
        if not len(state):
            break
        state = _mix(state + _STEP)
        place = rank + ((state & 0xFFFFFF) * np.uint64(registers - rank) >> 24).astype(np.int16)
        register = place.copy()
        for earlier in reversed(range(rank)):
            register[drawn[earlier] == register] = earlier
        drawn.append(place)
        np.minimum.at(least, (owner, register), (rank << FRACTION_BITS) | (state >> 24))
    return least


def band_keys(signed: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """For each signature one 64-bit key per band of ``rows`` registers."""
    bands = signed.reshape(len(signed), signed.shape[1] // rows, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for at in range(rows):
        keys = _mix(keys + bands[:, :, at] + _STEP)
    return keys


def signed_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, similarity: int) -> DataFrame:
    """A written table of every row: row, id, n_shingles, set_key, bands, shingles."""
    registers = band_count(similarity) * BAND_ROWS
    spark = docs.sparkSession
    ship_package(spark)

    def lists(parts: list[np.ndarray]) -> pa.Array:
        values = np.concatenate([np.zeros(0, dtype=np.uint64), *parts]).view(np.int64)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), pa.array(values))

    def signed(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        from xxhash import xxh3_128_digest

        arrays = [rows["row"], rows["id"], pa.array(map(len, sets), pa.int64()),
                  pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                  lists(list(band_keys(signatures(sets, registers)))), lists(sets)]
        return pa.RecordBatch.from_arrays(arrays, names=["row", "id", "n_shingles", "set_key", "bands", "shingles"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, sets, count = 0, [], 0
            for at, text in enumerate(batch["text"], 1):
                sets.append(shingle_set(text.as_py(), shingle_words))
                count += len(sets[-1])
                if count >= CHUNK or at == len(batch):
                    yield signed(batch.slice(start, len(sets)), sets)
                    start, sets, count = at, [], 0

    path = scratch_dir(spark, f"shingles-{uuid.uuid4().hex}")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(sign, f"row long, id {id_type}, n_shingles long, set_key binary, bands array<long>, "
                          "shingles array<long>").write.parquet(path)
    return spark.read.parquet(path)


def compare_block(rows: pd.DataFrame, similarity: int) -> np.ndarray:
    """Pairs of components that similar members of one block connect.

    Every such pair of members has one outside the block's largest component,
    so only those are compared with the rest, each with all others at once.
    """
    names, component, counts = np.unique(rows["component"].to_numpy(), return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in rows["shingles"]], dtype=np.int64)
    values, codes = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    linked = np.zeros((0, 2), dtype=np.int64)
    for member in np.flatnonzero(component != counts.argmax()):
        own = np.zeros(len(values), dtype=bool)
        own[codes[starts[member]:starts[member] + sizes[member]]] = True
        shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
        near = 100 * shared >= similarity * (sizes + sizes[member] - shared)
        reached = np.setdiff1d(component[near], component[member])
        pairs = np.stack((np.full(len(reached), names[component[member]]), names[reached]), axis=1)
        linked = np.concatenate((linked, pairs))
    return np.unique(linked, axis=0)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: id_col, n_shingles, component_id, kept.

    component_id is the smallest id reachable over links of at least
    ``similarity`` percent; the document with that id is kept.
    """
    table = signed_sets(docs, id_col, text_col, shingle_words, similarity)
    sets = materialize(table.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("row").alias("node"), F.min("id").alias("id")))
    nodes = table.withColumnRenamed("row", "node")
    banded = nodes.select("node", "n_shingles", "bands").join(sets.select("node"), "node", "left_semi").select(
        "node", "n_shingles", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min(F.struct("node", "n_shingles")).alias("first"), F.max("node").alias("last"))
    groups = materialize(banded.join(first.filter("first.node != last").select("band", "first"), "band"))

    # only members of these groups are compared: few enough to name them to every task, or else joined
    compared = broadcast_if_small(groups.select("node").distinct())
    members = materialize(nodes.select("node", "shingles").join(compared, "node", "left_semi"))

    found = smallest_reachable(_linked_to_first(groups, members, similarity))
    groups = groups.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        "band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    merged = smallest_reachable(_linked_in_blocks(groups, members, similarity)).select(
        F.col("id").alias("component"), F.col("component").alias("merged"))

    labelled = materialize(
        sets.join(found.withColumnRenamed("id", "node"), "node", "left")
        .select("set_key", "id", F.coalesce("component", "node").alias("component"))
        .join(merged, "component", "left").select("set_key", "id", F.coalesce("merged", "component").alias("component")))
    ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    own = labelled.join(ids, "component").select("set_key", "component_id")
    component_id = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return table.join(own, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"))


def _linked_to_first(groups: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between the first members of band groups and the members similar to them."""
    sizes_allow = F.expr(f"100 * least(n_shingles, first.n_shingles) >= {similarity} * greatest(n_shingles, first.n_shingles)")
    pairs = groups.filter(F.col("node") != F.col("first.node")).filter(sizes_allow).select(
        F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()
    both = (pairs.join(members.toDF("a", "one"), "a").join(members.toDF("b", "other"), "b")
            .withColumn("shared", F.size(F.array_intersect("one", "other"))))
    return both.filter(100 * F.col("shared") >= similarity * (F.size("one") + F.size("other") - F.col("shared"))).select("a", "b")


def _linked_in_blocks(groups: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between the components that band groups still keep apart."""
    split = groups.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        (F.sum("n_shingles") / BLOCK_SHINGLES).cast("long").alias("more")).filter("low != high")
    # similar documents share several bands: groups of the same members are compared once
    split = split.groupBy("members", "n", "low", "high", "more").agg(F.min("band").alias("band"))
    own = F.pmod(F.xxhash64("node"), F.col("more") + 1)
    blocks = groups.join(split.select("band", "more"), "band").select(
        "band", "node", "component", own.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), "more")).alias("other"),
        "more").filter("block != other or more = 0").select(
        "band", "node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(compare_block(rows, similarity), columns=["a", "b"])

    return (blocks.join(members, "node")
            .groupBy("band", "low", "high").applyInPandas(compare, "a long, b long"))
