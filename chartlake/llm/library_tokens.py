"""Encoding whole texts with a public tokenizer file, one distinct word at a time.

For a tokenizer that drops white space and never merges across it, a text's ids are the
ids of its space-separated pieces in order. Corpora repeat their words, so each worker asks
the tokenizers library once per distinct piece and joins the stored answers.
"""

from __future__ import annotations

import json
import sys
from array import array
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct pieces kept per Python worker; later ones are encoded each time they occur.
MAX_PIECES = 400_000


def byte_alphabet() -> dict[int, str]:
    """Byte-level vocabularies write byte b as one printable character: itself where it is
    printable and not a blank, else the next character from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def packed(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit bytes."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class PieceEncoder(dict):
    """Maps a space-free piece of text to its ids as little-endian unsigned 32-bit bytes.

    ``encode`` does so for whole texts; a null text counts as empty. The result equals
    ``Tokenizer.encode(text, add_special_tokens=False).ids`` with truncation and padding off.
    """

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.max_pieces = max_pieces
        self.bytes_as = byte_alphabet()
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.find = regex.compile(split["pattern"]["Regex"]).findall

    def _keep(self, piece: str, ids: bytes) -> bytes:
        if len(self) < self.max_pieces:
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        # A word is a piece too, so both share one store.
        known = self.get(word)
        if known is None:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.bytes_as)
            known = self._keep(word, packed([t.id for t in self.model.tokenize(written)]))
        return known

    def __missing__(self, piece: str) -> bytes:
        # Letters up to U+024F lower-case one by one and have no marks to combine; any other
        # piece, and any that may hold a special token, takes the library's whole path.
        if piece.isprintable() and "<|" not in piece and (piece.isascii() or max(piece) < "ɐ"):
            lower = piece.lower()
            if lower.isalpha():
                ids = self._word(lower)
                return ids if lower == piece else self._keep(piece, ids)
            if lower[:-1].isalpha():  # a sign or digit after a word is a word by itself
                return self._keep(piece, self._word(lower[:-1]) + self._word(lower[-1]))
            return self._keep(piece, b"".join(map(self._word, self.find(lower))))
        return self._keep(piece, packed(self.tokenizer.encode(piece, add_special_tokens=False).ids))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        for c in "\t\n\v\f\r":  # much faster than a translation table if the text is not ASCII
            text = text.replace(c, " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=4)
def piece_encoder(path: str, max_pieces: int = MAX_PIECES) -> PieceEncoder:
    """One encoder per tokenizer file and Python worker, kept between batches and tasks."""
    return PieceEncoder(path, max_pieces)


def library_ids(text: Column, path: str, end_id: int, max_pieces: int = MAX_PIECES) -> Column:
    """Token ids of a text column, ``end_id`` last, as little-endian unsigned 32-bit bytes.

    A null or empty text gives the end id alone. ``path`` must be readable on every executor. Workers keep
    what they learnt, up to ``max_pieces`` pieces, so jobs that go on with other work may want fewer.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder, end = piece_encoder(path, max_pieces), packed([end_id])
        return pd.Series([encoder.encode(t) + end for t in texts], dtype=object)

    return encode(text)
