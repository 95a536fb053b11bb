"""Token-id files: ids packed into 64-bit words, in blocks that decode as arrays.

The low four bits of a word select how many ids share the other sixty and how wide each is.
A value over sixty bits is written after an escape word, whole. A file is a Parquet file
whose rows are blocks: the documents of the block, where each one ends, and the words.
Files and blocks follow the documents' order, so a reader can take any block on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.library_tokens import piece_encoder
from chartlake.session import python_batches

#: Selector: (ids per word, bits per id).
LAYOUTS = {
    2: (60, 1), 3: (30, 2), 4: (20, 3), 5: (15, 4), 6: (12, 5), 7: (10, 6), 8: (8, 7),
    9: (7, 8), 10: (6, 10), 11: (5, 12), 12: (4, 15), 13: (3, 20), 14: (2, 30), 15: (1, 60),
}
#: Selector of a word that says: the next word is one value as it stands.
ESCAPE = 1
#: A block is closed once it holds this many ids.
BLOCK_IDS = 65_536
#: Documents that a Python worker holds at a time.
TEXTS_AT_ONCE = 1000

BLOCK_SCHEMA = "keys array<long>, ends array<long>, words binary"


def pack(values: np.ndarray) -> bytes:
    """Pack non-negative integers, the fullest word first at every step."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if n == 0:
        return b""
    if values.max() < 2**53:  # exact as a float, whose exponent is the number of bits
        bits = np.frexp(values.astype(np.float64))[1].astype(np.int8)
    else:
        bits = np.searchsorted(np.uint64(1) << np.arange(64, dtype=np.uint64), values, side="right").astype(np.int8)
    selector = np.full(n, ESCAPE, np.int8)
    largest = bits.copy()
    layout_of = {count: (s, width) for s, (count, width) in LAYOUTS.items()}
    for count in range(1, 61):
        if count > 1:  # the largest width among this id and the next ones; past the end all fit
            largest[: n - count + 1] = np.maximum(largest[: n - count + 1], bits[count - 1:])
        if count in layout_of:
            s, width = layout_of[count]
            fits = largest <= width
            if not fits.any():
                break
            selector[fits] = s
    step = np.array([1, 1, *(LAYOUTS[s][0] for s in range(2, 16))])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    words[place] = chosen.astype(np.uint64)
    raw = chosen == ESCAPE
    words[place[raw] + 1] = values[starts[raw]]
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for s, (count, width) in LAYOUTS.items():
        mine = chosen == s
        if mine.any():
            row, word = padded[starts[mine][:, None] + np.arange(count)], words[place[mine]]
            for k in range(count):
                word |= row[:, k] << np.uint64(4 + k * width)
            words[place[mine]] = word
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The first ``n`` values of packed words; all words of one layout are read together."""
    words = np.frombuffer(packed, "<u8")
    chosen = (words & np.uint64(15)).astype(np.int64)
    # A word after an escape is a value, whatever its low bits say.
    value_words = np.zeros(len(words), bool)
    for i in np.flatnonzero(chosen == ESCAPE).tolist():
        if not value_words[i]:
            value_words[i + 1] = True
    counts = np.array([0, 1, *(LAYOUTS[s][0] for s in range(2, 16))])[chosen]
    counts[value_words] = 0
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    escapes = np.flatnonzero((chosen == ESCAPE) & ~value_words)
    out[starts[escapes]] = words[escapes + 1]
    for s, (count, width) in LAYOUTS.items():
        mine = np.flatnonzero((chosen == s) & ~value_words)
        if len(mine):
            shift = np.uint64(4) + np.arange(count, dtype=np.uint64) * np.uint64(width)
            out[starts[mine][:, None] + np.arange(count)] = (
                (words[mine][:, None] >> shift) & np.uint64(2**width - 1))
    return out[:n]


def _block(keys: list, parts: list[np.ndarray]) -> tuple:
    return keys, np.cumsum([len(p) for p in parts]).tolist(), pack(np.concatenate(parts))


def write_token_files(df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text with a word tokenizer file and write its ids, ``end_id`` last.

    Documents are written by ascending key (null keys first, equal keys by text); file
    names ascend with them. A null or empty text is written as its end id.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer)
        keys, parts, held = [], [], 0
        for batch in batches:
            done = []
            for k, t in zip(batch["key"].tolist(), batch["text"].tolist(), strict=True):
                ids = np.append(np.frombuffer(encoder.encode(t), "<u4"), np.uint32(end_id))
                keys.append(None if pd.isna(k) else int(k))
                parts.append(ids)
                held += len(ids)
                if held >= BLOCK_IDS:
                    done.append(_block(keys, parts))
                    keys, parts, held = [], [], 0
            yield pd.DataFrame(done, columns=["keys", "ends", "words"])
        if keys:
            yield pd.DataFrame([_block(keys, parts)], columns=["keys", "ends", "words"])

    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .repartitionByRange(n, "key").sortWithinPartitions("key", "text"))
    with python_batches(df.sparkSession, TEXTS_AT_ONCE):
        rows.mapInPandas(blocks, BLOCK_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``key`` and its ``ids`` as binary, each id
    a little-endian unsigned 32-bit number."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, ends, words in zip(batch["keys"], batch["ends"], batch["words"], strict=True):
                ids = unpack(words, int(ends[-1])).astype("<u4").tobytes()
                cuts = [0, *(4 * int(e) for e in ends)]
                yield pd.DataFrame({
                    "key": pd.array([None if pd.isna(k) else int(k) for k in keys], dtype="Int64"),
                    "ids": [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]})

    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInPandas(documents, "key long, ids binary")
