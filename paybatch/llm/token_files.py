"""Token ids of a corpus in fixed-width bit-packed files.

Every id takes the fewest bits that hold the vocabulary's largest id.  Files
hold blocks of whole documents; a block states where each document begins, so
one document's ids are unpacked by numpy from their own bytes alone.  The
blocks lie in Parquet files, which any store that Spark reaches can hold, in
ascending order of document ids; a small table beside them gives the number of
ids before each part.

Defined results: a null text has no ids but the end id; documents without an id
come first; repeated rows are written as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paybatch.llm.word_tokens import shared_tokenizer
from paybatch.session import ship_package

#: Ids after which a block ends with the current document.
BLOCK_IDS = 1 << 16
BLOCK_SCHEMA = ("part int, block int, first_id long, start long, bits int, doc_ids array<long>, "
                "offsets array<long>, payload binary")


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def _places(bits: int) -> list[tuple[int, int, int]]:
    """Where eight ids lie in their ``bits`` bytes: (id, byte, places the id moves right to meet the byte)."""
    return [(i, byte, 8 * (byte + 1) - (i + 1) * bits)
            for i in range(8) for byte in range(i * bits // 8, ((i + 1) * bits - 1) // 8 + 1)]


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, the highest first."""
    groups = np.zeros(-(-len(ids) // 8) * 8, dtype=np.uint32)
    groups[:len(ids)] = ids
    groups = groups.reshape(-1, 8).T.copy()
    packed = np.zeros((bits, groups.shape[1]), dtype=np.uint8)
    for i, byte, left in _places(bits):
        packed[byte] |= (groups[i] << left if left >= 0 else groups[i] >> -left).astype(np.uint8)
    return packed.T.tobytes()[:-(-len(ids) * bits // 8)]


def unpack_ids(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start``, without reading the others."""
    first, last = start // 8, -(-(start + count) // 8)
    window = payload[first * bits:last * bits].ljust((last - first) * bits, b"\0")
    packed = np.frombuffer(window, dtype=np.uint8).reshape(-1, bits).T.astype(np.uint32)
    groups = np.zeros((8, last - first), dtype=np.uint32)
    for i, byte, left in _places(bits):
        groups[i] |= packed[byte] >> left if left >= 0 else packed[byte] << -left
    return (groups & np.uint32((1 << bits) - 1)).T.ravel()[start - 8 * first:][:count]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id`` and write the blocks under ``path``, a new folder."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shared_tokenizer(definition.value)
        bits = bits_for(max(tokenizer.vocabulary_size, end_id + 1))
        end = end_id.to_bytes(4, "little")
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, offsets, ids = [], [0], []

        def closed() -> pd.DataFrame:
            packed = pack_ids(np.frombuffer(b"".join(ids), dtype="<u4"), bits)
            return pd.DataFrame({"part": [part], "block": [block], "first_id": [doc_ids[0]], "start": [start],
                                 "bits": [bits], "doc_ids": [doc_ids], "offsets": [offsets], "payload": [packed]})

        for batch in batches:
            for doc_id, text in zip(batch["id"].astype("Int64"), batch["text"]):
                encoded = tokenizer.encode(text) + end
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(encoded)
                offsets.append(offsets[-1] + len(encoded) // 4)
                if offsets[-1] >= block_ids:
                    yield closed()
                    block, start = block + 1, start + offsets[-1]
                    doc_ids, offsets, ids = [], [0], []
        if doc_ids:
            yield closed()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = rows.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(pack, BLOCK_SCHEMA)
    blocks.write.parquet(f"{path}/blocks")
    size = F.element_at("offsets", -1)
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(size).alias("n_ids"))
    # one row for each writing task, so a single task can add them up
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id_col, start (ids of all documents before it), n_tokens, ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                offsets = np.asarray(row.offsets, dtype=np.int64)
                sizes = np.diff(offsets)
                whole = unpack_ids(row.payload, row.bits, 0, int(offsets[-1])).astype("<u4").tobytes()
                yield pd.DataFrame({
                    "id": pd.array(row.doc_ids, dtype="Int64"), "start": row.base + row.start + offsets[:-1],
                    "n_tokens": sizes, "ids": [whole[4 * a:4 * b] for a, b in zip(offsets[:-1], offsets[1:])]})

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return blocks.mapInPandas(unpack, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """One document's ids, from its own bytes of its block; None if there is no such document."""
    block = spark.read.parquet(f"{path}/blocks").filter(
        (F.col("first_id") <= doc_id) & F.array_contains("doc_ids", doc_id)).first()
    if block is None:
        return None
    at = block["doc_ids"].index(doc_id)
    start, end = block["offsets"][at:at + 2]
    return unpack_ids(bytes(block["payload"]), block["bits"], start, end - start)
