"""Near-duplicate documents by SimHash fingerprints and exact bit distances.

A document's 64-bit fingerprint sums up the hashes of its word shingles; near
copies differ in few bits.  Two fingerprints within a radius of r bits agree
on at least one of r + 1 equal parts, so fingerprints meet only where a part
is equal.  There they are compared exactly, tile against tile, with numpy's
exclusive-or and bit counts.  Tiles are ordered by population count: the counts
of two fingerprints within the radius differ by no more than it, so tiles
further apart are skipped.

A fingerprint that joined a component leaves the comparison, so a dense group
of near copies costs little more than its size, and only one link per member
leaves the task.

Defined results: A-Z are lowered, words end at ASCII white space; a text of
fewer words than a shingle is one shingle; a text without words has the
fingerprint zero and is linked like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.llm.components import smallest_reachable
from paybatch.llm.rows import keep_rows, with_row_keys
from paybatch.session import materialize, ship_package

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 256
#: Fingerprints that one task compares at a time, unless more share one part.
GROUP_ROWS = 50_000
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set if it is set in over half the shingle hashes."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words + 1, 1)
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    begins = starts[:last].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, CHUNK):
        digests = b"".join([xxh64_digest(joined[a:b], SEED)
                            for a, b in zip(begins[at:at + CHUNK], stops[at:at + CHUNK])])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, BITS // 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id, fingerprint (as a signed long)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), hashed(F.col(text_col)).alias("fingerprint"))


def near_components(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the position of its component's first member."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    counts = np.bitwise_count(prints).astype(np.int64)
    root = np.arange(len(prints))
    left = root.copy()
    while len(left):
        first, left = left[0], left[1:]
        reached = np.array([first])
        while len(reached) and len(left):
            tile, reached = reached[:TILE], reached[TILE:]
            low, high = np.searchsorted(counts[left], [counts[tile].min() - radius, counts[tile].max() + radius + 1])
            near = np.zeros(high - low, dtype=bool)
            for at in range(low, high, TILE * TILE):
                other = prints[left[at:min(high, at + TILE * TILE)]]
                apart = np.bitwise_count(prints[tile][:, None] ^ other[None, :])
                near[at - low:at - low + len(other)] = (apart <= radius).any(axis=0)
            found = left[low:high][near]
            root[found] = first
            left = np.concatenate((left[:low], left[low:high][~near], left[high:]))
            reached = np.sort(np.concatenate((reached, found)))
    out = np.empty(len(prints), dtype=np.int64)
    out[order] = order[root]
    return out


def link_fingerprints(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``nodes`` has one row per distinct fingerprint: fingerprint, id.
    """
    parts = radius + 1
    edges = [BITS * p // parts for p in range(parts + 1)]
    part = F.explode(F.array(*[F.struct(
        F.lit(p).alias("part"),
        F.shiftrightunsigned("fingerprint", edges[p]).bitwiseAND((1 << edges[p + 1] - edges[p]) - 1).alias("value"))
        for p in range(parts)])).alias("p")
    groups = nodes.count() // GROUP_ROWS + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value", kind="stable")
        prints, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        starts = np.flatnonzero(np.diff(rows["value"].to_numpy(), prepend=-1))
        links = []
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            if b - a > 1:
                root = near_components(prints[a:b], radius)
                member = np.flatnonzero(root != np.arange(b - a))
                links.append(np.stack((ids[a:b][member], ids[a:b][root[member]]), axis=1))
        return pd.DataFrame(np.concatenate([np.empty((0, 2), dtype=np.int64), *links]), columns=["a", "b"])

    return (nodes.select("fingerprint", "id", part)
            .select("fingerprint", "id", "p.part", "p.value")
            .groupBy("part", F.pmod(F.xxhash64("value"), F.lit(groups)).alias("bucket"))
            .applyInPandas(compare, "a long, b long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: id_col, fingerprint (long), component_id.

    component_id is the smallest id reachable over links of ``radius`` bits or
    fewer, the document's own included; null where no document of the
    component has an id.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    # keys of their own, as no document with the fingerprint may have an id
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
                        .withColumn("id", F.monotonically_increasing_id()))
    found = smallest_reachable(link_fingerprints(nodes, radius))
    members = nodes.join(found, "id", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "id").alias("component"))
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labelled = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labelled, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest id, or any if none has an id."""
    keyed, key = with_row_keys(docs)
    found = near_copies(keyed, key, text_col, shingle_words, radius).select(key, "component_id")
    ids = keyed.select(key, F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", F.col(key).alias("row")))
    kept = ids.join(found, key).groupBy("component_id").agg(first.alias("first"))
    return keep_rows(keyed, key, kept.select(F.col("first.row").alias(key)))
