"""The jobs over the shared tables against plain Python on the same rows."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from paybatch.llm import jobs
from paybatch.llm.byte_bpe import PATTERN, default_vocabulary
from paybatch.llm.word_tokens import default_vocabulary as word_vocabulary
from tests.llm.test_line_dedup import expected as cleaned_lines
from tests.llm.test_simhash import plain_fingerprint


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_lines_and_fingerprints(spark, tables, texts):
    lines = by_id(jobs.repeated_lines(spark, tables))
    assert {i: tuple(r)[1:] for i, r in lines.items()} == {
        i: (n, gone, sha(kept)) for i, (n, gone, kept) in cleaned_lines(texts).items()}
    prints = by_id(jobs.near_copies(spark, tables))
    some = sorted(texts)[:150]
    assert [prints[i].fingerprint for i in some] == [f"{plain_fingerprint(texts[i]):016x}" for i in some]


def test_tokens(spark, tables, texts):
    import tiktoken
    from tokenizers import Tokenizer
    words = Tokenizer.from_file(word_vocabulary())
    ids = {i: words.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    crc = lambda own: zlib.crc32(np.array(own, dtype="<u4").tobytes())
    stored, start = by_id(jobs.token_files_content(spark, tables)), 0
    for i in sorted(texts):
        assert tuple(stored[i]) == (i, start, len(ids[i]) + 1, crc(ids[i] + [2]))
        start += len(ids[i]) + 1
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32)
              for r in jobs.packed_sequences(spark, tables).collect()}
    assert pieces == {(i, at // 4096): (at, len(own[at:at + 4096]), crc(own[at:at + 4096]))
                      for i, own in ((i, t + [1]) for i, t in ids.items()) for at in range(0, len(own), 4096)}
    from paybatch.llm.byte_bpe import ByteBPE
    with open(default_vocabulary()) as file:
        ranks = ByteBPE(file.read()).ranks
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = by_id(jobs.byte_tokens(spark, tables))
    for i, t in texts.items():
        own = library.encode_ordinary(t or "")
        assert tuple(encoded[i]) == (i, len(own), sha(" ".join(map(str, own))), sha(t or ""))


def test_pages_vectors_and_toxicity(spark, tables, texts):
    pages = jobs.page_texts(spark, tables).collect()
    assert len(pages) == spark.read.parquet(f"{tables}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in pages)
    vectors = {r.vec_id: np.floor(np.array(r.embedding, dtype=np.float64) * 256).astype(np.int64)
               for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()
               if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    expected = set()
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, tables).collect()} == expected
    scores = by_id(jobs.toxicity_scores(spark, tables))
    assert set(scores) == set(texts)
    for i, r in scores.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.7)
