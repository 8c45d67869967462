"""Packing of tokenized documents into sequences by hierarchical best fit.

Every task first packs its own pieces, largest first, each into the fullest
sequence that still has room.  Nearly full sequences are final.  The others
travel up a tree: each node takes the underfull sequences of a few tasks, packs
them as if they were single pieces, and passes on what is still underfull.

Pieces are first spread over the tasks by a hash, so that every task packs the
same mixture of sizes, however the documents were stored.  Best fit leaves no two
sequences of a node that fit together; what a node passes on can only meet
sequences of other nodes, and for that its emptiest ones are enough.  No piece is
ever dropped, and the last node holds a bounded number of sequences.

Defined results: a null text has only the end id; documents longer than a
sequence are cut into full pieces and a rest, others stay whole; rows without
an id are packed like any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.llm.word_tokens import shared_tokenizer
from paybatch.session import materialize, ship_package

CAPACITY = 4096
#: Tasks or nodes whose underfull sequences meet in one node of the next round.
FAN_IN = 8
#: Free places up to which a sequence counts as nearly full.
NEARLY_FULL = 8
#: Underfull sequences that a node passes on at most, the emptiest first.
PASSED_ON = 512
#: Ids that a task packs at a time, and ids that a piece's own columns count for.
ROUND_IDS, PIECE_COST = 1 << 24, 32

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
PLACED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long, node long, open boolean"


def shortened(ids: bytes) -> bytes:
    """32-bit ids as 16-bit ones if all of them fit, else as they are."""
    values = np.frombuffer(ids, dtype="<u4")
    return values.astype("<u2").tobytes() if values.max(initial=0) < 1 << 16 else ids


def lengthened(ids: pd.Series, length: pd.Series) -> pd.Series:
    """The 32-bit ids of pieces of ``length`` ids that :func:`shortened` was applied to."""
    return pd.Series([np.frombuffer(own, dtype="<u2").astype("<u4").tobytes() if len(own) == 2 * n else own
                      for own, n in zip(ids, length)], dtype=object)


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY,
               id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True,
               short_ids: bool = False) -> DataFrame:
    """Every text's ids and ``end_id``, in pieces of ``capacity`` ids at most.

    ``ids`` holds little-endian unsigned 32-bit integers, or null without ``keep_ids``.
    With ``short_ids`` they are as :func:`shortened` leaves them; ``ids_crc32`` stays that of the whole ones.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shared_tokenizer(definition.value)
        end, width = end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].astype("Int64"), batch["text"]):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at:at + width]
                    kept = None if not keep_ids else shortened(own) if short_ids else own
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), kept))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """``pack_sequences(cut_pieces(...))``; ``ids`` is null, and does not travel, without ``keep_ids``.

    Pieces are shuffled and written several times on their way, so they travel with short ids.
    """
    pieces = cut_pieces(docs, vocabulary, end_id, capacity, id_col, text_col, keep_ids, short_ids=True)
    packed = pack_sequences(pieces, capacity)
    return packed.withColumn("ids", F.pandas_udf(lengthened, "binary")("ids", "length")) if keep_ids else packed


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin and an offset in it for each size, by best fit from the largest down."""
    bins, offsets = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free places
    rooms, n_bins = 0, 0  # bit r of rooms: a bin with r free places exists
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, n_bins = capacity, n_bins, n_bins + 1
        bins[item], offsets[item] = at, capacity - room
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << room - size
    return bins, offsets


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, each sequence gapless from 0."""
    ship_package(pieces.sparkSession)

    def place(rows: pd.DataFrame, level: int, node: int, first_bin: int = 0) -> pd.DataFrame:
        """Pack the sequences in ``rows`` as single items."""
        by_bin = rows.groupby("sequence_id")["length"]
        sizes = by_bin.sum()
        bins, base = best_fit(sizes.to_numpy(), capacity)
        item = sizes.index.get_indexer(rows["sequence_id"])
        fill = np.bincount(bins, weights=sizes.to_numpy()).astype(np.int64)
        passed = np.zeros(len(fill), dtype=bool)
        emptiest = np.argsort(fill, kind="stable")[:PASSED_ON]
        passed[emptiest] = fill[emptiest] < capacity - NEARLY_FULL
        return rows.assign(sequence_id=(level << 56) + (node << 28) + first_bin + bins[item],
                           offset=rows["offset"] + base[item], node=node // FAN_IN, open=passed[bins[item]])

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, own, cost, first_bin = TaskContext.get().partitionId(), [], 0, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                own.append(batch)
                cost += int(batch["length"].sum()) + PIECE_COST * len(batch)
            if cost > ROUND_IDS or batch is None and cost:
                rows = pd.concat(own, ignore_index=True)
                yield place(rows.assign(sequence_id=np.arange(len(rows)), offset=0), 0, node, first_bin)
                own, cost, first_bin = [], 0, first_bin + len(rows)

    def merging(level: int) -> Callable:
        return lambda node, rows: place(rows, level, int(node[0]))

    # sorted as well: a task packs a part of its rows at a time, and they arrive in stored order
    place_of = F.xxhash64("doc_id", "piece", "ids_crc32")
    spread = pieces.repartition(place_of).sortWithinPartitions(place_of)
    placed = materialize(spread.mapInPandas(first, PLACED_SCHEMA))
    whole, underfull, level = placed.filter("not open"), placed.filter("open"), 0
    while (last_node := underfull.agg(F.max("node")).first()[0]) is not None:
        level += 1
        merged = materialize(underfull.groupBy("node").applyInPandas(
            merging(level), PLACED_SCHEMA))
        if last_node == 0:
            whole = whole.unionByName(merged)
            break
        whole, underfull = whole.unionByName(merged.filter("not open")), merged.filter("open")
    return whole.drop("node", "open")
