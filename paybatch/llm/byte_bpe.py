"""Byte-level byte-pair encoding by dynamic programming over prefixes.

Each prefix of a byte string has exactly one encoding, so it is enough to store
each prefix's last token: the tokens before it are the encoding of the shorter
prefix.  A token can end a prefix if it and the token before it would not merge
any further.  Appending bytes extends the table; an edit leaves all that lies
before it, so only the rest is encoded again.

Texts are first cut by the vocabulary's split pattern, and each match is encoded
by itself.  Matches never run on into the white space behind a word, so what was
encoded is remembered by word with the white space before it.

Defined result: a null text has no tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paybatch.llm.memory import Memory
from paybatch.session import ship_package

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space before a word and the word.  Python's \s also takes \x1c-\x1f, which the pattern does not.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Words, and pieces of words, in each generation of what a Python worker remembers.
MAX_WORDS = 200_000
#: Pairs of tokens whose order was tested, and ends of tokens.
MAX_PAIRS, MAX_EDGES = 200_000, 50_000
ID_BYTES = 4
#: Texts whose results leave a Python worker together.
SLICE_ROWS = 256


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class ByteBPE:
    """An encoder and decoder for a vocabulary of ranked byte strings."""

    def __init__(self, ranks: str, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}")).findall
        self._packed = {rank: rank.to_bytes(ID_BYTES, "little") for rank in self.tokens}
        # pairs of tokens, and sides of a token, are remembered under one number
        self._edges = Memory(lambda key: self._find_edge(key >> 1, key & 1), MAX_EDGES)
        self._follows = Memory(lambda pair: self._stays_apart((pair >> 32) - 1, pair & 0xFFFFFFFF), MAX_PAIRS)
        self._pieces = Memory(self._encode_piece, MAX_WORDS)
        self._words = Memory(self.encode_word, MAX_WORDS)

    def encode(self, text: str | None) -> list[int]:
        return self.encode_array(text).tolist()

    def encode_array(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._words.__getitem__, WORD.findall(text or ""))), dtype="<i4")

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_word(self, word: str) -> bytes:
        """The ids, as 32-bit integers, of text that starts where a match of the split pattern does."""
        if word.removeprefix(" ").isalpha():  # then the pattern matches it as a whole
            return self._pieces[word]
        return b"".join([self._pieces[piece] for piece in self._split(word)])

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else read_back(self.last_tokens(data), self.tokens)
        return b"".join([self._packed[i] for i in ids])

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``data`` from one byte up.

        ``known`` holds the last tokens of the prefixes that ``data`` shares
        with a string encoded before.
        """
        last = list(known or ())
        ranks, follows, longest = self.ranks, self._follows, self.longest
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = ranks.get(data[start:end])
                if token is not None:
                    if follows[(last[start - 1] + 1 << 32 if start else 0) | token]:
                        last.append(token)
                        break
        return last

    def _stays_apart(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens ends in just these two.

        Until something merges across the border, both sides merge as they
        would alone.  So the parts that ever lie at the border are known, with
        the ranks at which they come and go; they merge if they meet in time.
        """
        if before < 0:
            return bool(self._edges[token << 1])
        for left, left_from, left_until in self._edges[before << 1 | 1]:
            for right, right_from, right_until in self._edges[token << 1]:
                rank = self.ranks.get(left + right)
                if rank is not None:
                    at = max(rank, left_from, right_from)
                    # of equal ranks the leftmost merges first
                    if at < left_until and at <= right_until:
                        return False
        return True

    def _find_edge(self, token: int, side: int) -> tuple[tuple[bytes, int, float], ...]:
        """The parts of ``token`` that ever lie at its left (0) or right (1) end, and their ranks from and until.

        Empty if its bytes do not merge into the token.
        """
        known, until, data = [], float("inf"), self.tokens[token]
        while len(data) > 1 and (halves := self._last_merge(data)):
            rank = self.ranks[data]
            known.append((data, rank, until))
            until, data = rank, halves[side]
        return (*known, (data, -1, until)) if len(data) == 1 else ()

    def _last_merge(self, data: bytes) -> list[bytes]:
        """The two parts whose merge completes ``data``; none if they never merge."""
        parts, none = [data[i:i + 1] for i in range(len(data))], len(self.ranks)
        while len(parts) > 2:
            pairs = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            at = pairs.index(min(pairs))
            if pairs[at] == none:
                return []
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


def read_back(last: list[int], tokens: dict[int, bytes]) -> list[int]:
    """The encoding of the longest prefix, from the last tokens of all prefixes."""
    ids, end = [], len(last)
    while end:
        ids.append(last[end - 1])
        end -= len(tokens[ids[-1]])
    return ids[::-1]


@lru_cache(maxsize=2)
def shared_encoder(ranks: str) -> ByteBPE:
    """One encoder for all tasks of a Python worker, with what it remembers."""
    return ByteBPE(ranks)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, ids (array of int)."""
    ranks = _shared_file(docs, vocabulary)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encoder = shared_encoder(ranks.value)
        return pd.Series([encoder.encode_array(text) for text in texts], dtype=object)

    return docs.select(id_col, encoded(F.col(text_col)).alias("ids"))


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, ids, decoded (the bytes that the ids stand for), in one pass."""
    ranks = _shared_file(docs, vocabulary)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):  # so that few results are held at once
                part = batch.slice(at, SLICE_ROWS)
                ids = [encoder.encode_array(text.as_py()) for text in part["text"]]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                     pa.array([encoder.decode(row.tolist()) for row in ids], pa.binary())], names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(both, f"id {id_type}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> Column:
    """The bytes that the ids in ``ids_col`` of ``encoded`` stand for."""
    ranks = _shared_file(encoded, vocabulary)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        encoder = shared_encoder(ranks.value)
        return pd.Series([encoder.decode(row.tolist()) for row in ids], dtype=object)

    return decoded(F.col(ids_col))


def _shared_file(df: DataFrame, path: str):
    ship_package(df.sparkSession)
    with open(path, encoding="ascii") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
