"""Bit packing and token files: exact round trips against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from paybatch.llm.token_files import pack_ids, read_document, read_token_files, unpack_ids, write_token_files
from paybatch.llm.word_tokens import WordTokenizer, default_vocabulary

TEXTS = [None, "", " \n", "Don't stop: I'LL wait, über 123½ é́!", "a\x1cb \x00c\x7f d", "ΟΔΥΣΣΕΥΣ İstanbul",
         "<|endoftext|> as text<|startoftext|>", "x\x85y\xa0z　w", "long " * 30_000, "q" * 3_000, "word",
         "Straße, STRASSE straße ÉCOLE école! ⱥȺ ɐ", "İ\u05bf T̈ẗ ẗ"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_vocabulary())


def test_word_memory_equals_library(tokenizer):
    with open(default_vocabulary(), encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    for text in TEXTS * 2:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == ids


def test_latin_words_need_no_normaliser_and_one_memory(tokenizer):
    with open(default_vocabulary(), encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    own.tokenizer = None  # only its normaliser would be asked, which costs more than the word's tokens
    text = "ÉCOLE! Straße"
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(b"".join(map(own._words.__getitem__, text.split())), dtype="<u4").tolist() == ids
    assert {"ÉCOLE!", "école", "!", "straße"} <= own._words.keys()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_unpack_from_any_position(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 501, dtype=np.uint64).astype(np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-501 * bits // 8)
    for start, count in ((0, 501), (3, 100), (500, 1), (17, 0)):
        assert (unpack_ids(packed, bits, start, count) == ids[start:start + count]).all()


def test_files_round_trip(spark, tmp_path, tokenizer):
    rng = random.Random(2)
    texts = {i: rng.choice(TEXTS) for i in rng.sample(range(-50, 500), 120)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int")
    path = str(tmp_path / "tokens")
    write_token_files(docs.repartition(5), path, default_vocabulary(), end_id=2, block_ids=1000)
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    start = 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[i].ids, dtype="<u4").tolist() == ids
        start += len(ids)
    some = sorted(texts)[7]
    assert read_document(spark, path, some).tolist() == np.frombuffer(got[some].ids, dtype="<u4").tolist()
    assert read_document(spark, path, 9999) is None


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, str(tmp_path / "none"), default_vocabulary(), end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
