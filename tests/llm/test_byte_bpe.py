"""Prefix encoding against the tiktoken library, with appends and edits."""

from __future__ import annotations

import random

import pytest

from paybatch.llm.byte_bpe import PATTERN, ByteBPE, decode_ids, default_vocabulary, encode_texts, read_back

TEXTS = [None, "", " ", "\n\n  x", "Hello  world, it's   me!\n\n\tindent  ", "naïve Ünïcödé 漢字かな 🤷🏽‍♀️ ́", "a\x1c\x1d b\x1f c\x85d\xa0e",
         "x=1;;;;;;;;;;;;;;;;;;;;;;;;;;;;;;; 1234567890" * 3, "q" * 3000, "ab" * 2000, "word " * 20_000, "'ll've'D \r\n \r\n"]


@pytest.fixture(scope="module")
def own():
    with open(default_vocabulary()) as file:
        return ByteBPE(file.read())


@pytest.fixture(scope="module")
def library(own):
    import tiktoken
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def random_text(rng):
    letters = "etaoin shrdlu  \n'.,ñéß0123ABC"
    return "".join(rng.choices(letters, k=rng.randrange(200)))


def test_same_ids_as_library(own, library):
    rng = random.Random(1)
    for text in TEXTS + [random_text(rng) for _ in range(500)]:
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text or "")
        assert own.decode(ids) == (text or "").encode()


def test_append_and_edit_continue_from_known_prefixes(own):
    rng = random.Random(2)
    for _ in range(200):
        data = random_text(rng).encode()
        table = own.last_tokens(data)
        at = rng.randrange(len(data) + 1)
        edited = data[:at] + b"edit" + data[at + 2:]
        again = own.last_tokens(edited, table[:at])
        assert again == own.last_tokens(edited)
        assert own.decode(read_back(again, own.tokens)) == edited


def test_column_functions(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, default_vocabulary())
    rows = encoded.withColumn("back", decode_ids(encoded, default_vocabulary())).collect()
    for r in rows:
        assert r.ids == library.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.back) == (TEXTS[r.doc_id] or "").encode()
    assert encode_texts(docs.limit(0), default_vocabulary()).count() == 0
