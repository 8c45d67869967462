"""Packed sequences: nothing lost, gapless, within capacity, and few."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from paybatch.llm.packing import best_fit, cut_pieces, lengthened, pack_documents, pack_sequences, shortened
from paybatch.llm.word_tokens import default_vocabulary


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, _ = best_fit(np.array([6, 5, 4, 5, 1, 10]), 10)
    assert bins[2] == bins[0] and bins[1] == bins[3] and len(set(bins)) == 4


@pytest.mark.parametrize("partitions", [1, 30])
def test_packing_is_complete_gapless_and_tight(spark, partitions):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_vocabulary())
    rng = random.Random(partitions)
    texts = {i: "word " * rng.randrange(300) for i in range(600)} | {900: None, 901: "", 902: "a b c " * 5_000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    pieces = cut_pieces(docs.repartition(partitions), default_vocabulary(), end_id=1, capacity=512)
    rows = pack_sequences(pieces, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(k, 512 * k) for k in range(-(-len(ids) // 512))]
        assert np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist() == ids
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / 512 + 1


def test_stored_order_costs_no_sequences(spark):
    # each text of 2,100 ids needs one of 1,900 to fill a sequence, and they are stored apart
    pieces = spark.range(0, 12_000, 1, 12).selectExpr(
        "id as doc_id", "0 as piece", "0L as start", "if(id < 6000, 2100L, 1900L) as length", "id as ids_crc32",
        "cast(null as binary) as ids")
    packed = pack_sequences(pieces)
    assert packed.count() == 12_000
    assert packed.select("sequence_id").distinct().count() <= 1.02 * 6000


def test_ids_travel_in_two_bytes_and_arrive_in_four(spark):
    docs = spark.createDataFrame([(1, "some words to pack"), (2, None), (3, "a b c " * 3_000)], "doc_id long, text string")
    short = cut_pieces(docs, default_vocabulary(), end_id=1, short_ids=True).collect()
    assert all(len(r.ids) == 2 * r.length for r in short)
    packed = pack_documents(docs, default_vocabulary(), end_id=1).collect()
    assert len(packed) == len(short)
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)


def test_ids_beyond_two_bytes_stay_whole():
    pieces = [np.array(ids, dtype="<u4").tobytes() for ids in ([1, 65_535], [1, 65_536], [70_000])]
    short = [shortened(own) for own in pieces]
    assert [len(own) for own in short] == [4, 8, 4]
    assert lengthened(pd.Series(short), pd.Series([2, 2, 1])).tolist() == pieces


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(cut_pieces(none, default_vocabulary(), end_id=1)).count() == 0
