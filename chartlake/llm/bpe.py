"""Byte-level BPE: encoding texts to token ids and ids back to text.

Each distinct word is encoded once per worker. A word starts as one part per byte; beside
the parts lies the merge rank of every adjacent pair. The lowest rank is scanned for, its
boundary deleted and the ranks on either side looked up again, until no pair can merge.
Words of equal length share one array, so each scan serves thousands of words. Very long
words would make the scans quadratic; they keep their pairs in a heap instead.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.llm.library_tokens import byte_alphabet

#: How the vocabulary's texts are cut into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longest word, in bytes, that is merged by scanning.
LONGEST_SCANNED = 500
#: Distinct pieces of text remembered per Python worker; beyond it the store starts afresh.
MAX_PIECES = 600_000
NONE = np.int32(2**31 - 1)


class Vocabulary:
    """Tokens and merge ranks of a byte-level BPE file in the tokenizers library's format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, as_byte = spec["model"]["vocab"], {c: b for b, c in byte_alphabet().items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for t, i in ids.items():
            tokens[i] = bytes(map(as_byte.__getitem__, t)) if t not in self.special else t.encode()
        for t, i in self.special.items():
            tokens[i] = t.encode()
        self.blob = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.of_byte = np.zeros(256, np.int64)
        for c, b in as_byte.items():
            self.of_byte[b] = ids[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.int64(2**62))
        self.ranks = np.append(order.astype(np.int32), NONE)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts; ``NONE`` where they never merge."""
        key = (left << 32) | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)


class Encoder:
    """Encodes texts with one vocabulary, remembering the pieces it has met."""

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        self.vocabulary = Vocabulary(path)
        self.find = regex.compile(WORDS).findall
        self.gaps = regex.compile(r"\s\s|\0").search
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.vocabulary.special)) + ")")
        self.max_pieces = max_pieces
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _scan(self, parts: np.ndarray) -> list[bytes]:
        """Merge words of equal length; ``parts`` has a row per word."""
        v, n = self.vocabulary, len(parts)
        out: list[bytes] = [b""] * n
        word = np.arange(n)
        ranks = v.rank(parts[:, :-1], parts[:, 1:])
        while len(word):
            width = parts.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(word), np.int64)
            lowest = ranks[np.arange(len(word)), at] if width > 1 else np.full(len(word), NONE)
            done = lowest == NONE
            if done.any():
                for i, ids in zip(word[done].tolist(), parts[done].astype("<u4"), strict=True):
                    out[i] = ids.tobytes()
                word, parts, ranks, at, lowest = (x[~done] for x in (word, parts, ranks, at, lowest))
                if not len(word):
                    break
            row = np.arange(len(word))
            parts[row, at] = v.merged[lowest]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(len(word), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(word), width - 2)
            left, right = at > 0, at < width - 2
            ranks[row[left], at[left] - 1] = v.rank(parts[row[left], at[left] - 1], parts[row[left], at[left]])
            ranks[row[right], at[right]] = v.rank(parts[row[right], at[right]], parts[row[right], at[right] + 1])
        return out

    def _heap(self, parts: list[int]) -> bytes:
        """Merge one very long word, its pairs in a heap and its parts in a linked list."""
        v, n = self.vocabulary, len(parts)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        row = np.array(parts, np.int64)
        pairs = [(r, i, parts[i], parts[i + 1])
                 for i, r in enumerate(v.rank(row[:-1], row[1:]).tolist()) if r != NONE]
        heapq.heapify(pairs)
        while pairs:
            r, i, a, b = heapq.heappop(pairs)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = int(v.merged[r]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    s = int(v.rank(np.array([parts[x]]), np.array([parts[y]]))[0])
                    if s != NONE:
                        heapq.heappush(pairs, (s, x, parts[x], parts[y]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for w in words:
            raw = w.encode()
            by_length.setdefault(len(raw), []).append((w, raw))
        for length, group in by_length.items():
            rows = self.vocabulary.of_byte[np.frombuffer(b"".join(r for _, r in group), np.uint8)]
            rows = rows.reshape(-1, length)
            done = self._scan(rows) if length <= LONGEST_SCANNED else [self._heap(r.tolist()) for r in rows]
            self.words.update(zip((w for w, _ in group), done, strict=True))

    def _cut(self, text: str) -> tuple[dict[str, bytes], list[str]]:
        """A text as pieces, and the store that knows them.

        A blank between two other characters always begins a word, so such texts are cut
        there; one with runs of white space is cut into words at once.
        """
        if self.gaps(text):
            return self.words, self.find(text)
        return self.pieces, text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit bytes; null texts have none."""
        if len(self.pieces) + len(self.words) > 2 * self.max_pieces:
            self.pieces.clear()
            self.words.clear()
        special = self.vocabulary.special
        cut = [[(None, s) if s in special else self._cut(s) for s in self.special.split(t) if s]
               if t else [] for t in texts]
        pieces, words = set(), set()
        for store, part in (x for c in cut for x in c if x[0] is not None):
            (pieces if store is self.pieces else words).update(part)
        made = {p: self.find(p) for p in pieces.difference(self.pieces)}
        words.update(w for found in made.values() for w in found)
        self._learn(words.difference(self.words))
        self.pieces.update((p, b"".join(map(self.words.__getitem__, found))) for p, found in made.items())
        return [b"".join(
            np.array([special[part]], "<u4").tobytes() if store is None else b"".join(map(store.__getitem__, part))
            for store, part in c) for c in cut]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        v, row = self.vocabulary, np.frombuffer(ids, "<u4")
        lengths = v.lengths[row]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(v.starts[row] - (ends - lengths), lengths)
        return v.blob[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary file and Python worker, kept between batches and tasks."""
    return Encoder(path)


def _blocks(values: pd.Series, rows: int = 500):
    return (values.iloc[i:i + rows].tolist() for i in range(0, len(values), rows))


def encoded(text: Column, path: str) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit numbers.

    Special tokens written in a text become their ids, as the tokenizers library does. Null
    and empty texts give an empty value. ``path`` must be readable on every executor.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([x for block in _blocks(texts) for x in encoder(path).encode(block)], dtype=object)

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of a column of ids as made by ``encoded``; special tokens are written out."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([encoder(path).decode(x or b"") for x in column], dtype=object)

    return decode(ids)
