"""Token ids of whole texts by a tokenizer that splits at white space.

Such a tokenizer (``word_bpe_49k.json`` is one) gives each word the same ids
wherever it stands, so ids are remembered by word and by piece of a word, and
the library tokenizes only what is new.  Texts with characters for which that
might not hold are given to the library whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex

from paybatch.llm.memory import Memory

#: Control characters that Python's split() takes for white space and tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words and pieces of words in each generation of what a Python worker remembers.
MAX_WORDS = 200_000
#: Words of characters before this one (Latin letters with and without accents) are only lower-cased.
BEYOND_LATIN = "\u0250"
ID_BYTES = 4
#: Byte-level vocabularies write a byte without a visible character as the next free one from U+0100 on.
INVISIBLE = [*range(33), *range(127, 161), 173]
BYTE_SYMBOLS = [chr(256 + INVISIBLE.index(byte) if byte in INVISIBLE else byte) for byte in range(256)]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self._whole = [*SEPARATORS, *(token.content for token in added)]
        splitter = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]
        self._split = regex.compile(splitter["pattern"]["Regex"]).findall
        self._tokenize = self.tokenizer.model.tokenize
        self._packed = [i.to_bytes(ID_BYTES, "little") for i in range(self.vocabulary_size)]
        self._words = Memory(self._encode_word, MAX_WORDS)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(mark in text for mark in self._whole):
            return b"".join([self._packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        return b"".join(map(self._words.__getitem__, text.split()))

    def _encode_word(self, word: str) -> bytes:
        simple = word.isascii() or max(word) < BEYOND_LATIN
        plain = word.lower() if simple else self.tokenizer.normalizer.normalize_str(word)
        pieces = [plain] if plain.isalpha() else self._split(plain)  # the splitter takes letters whole
        if pieces == [word]:
            return self._encode_piece(word)
        # letters and ASCII signs by themselves are words that stay as they are, so both are remembered
        # in one place; lower-casing can leave accents in an order that a second normalising would change
        return b"".join([self._words[piece] if piece.isalpha() or piece.isascii() else self._encode_piece(piece)
                         for piece in pieces])

    def _encode_piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        symbols = piece if plain else "".join([BYTE_SYMBOLS[byte] for byte in piece.encode("utf-8")])
        return b"".join([self._packed[token.id] for token in self._tokenize(symbols)])


@lru_cache(maxsize=2)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with what it remembers."""
    return WordTokenizer(definition)
