"""Choose documents that resemble a target corpus, by importance resampling on hashed n-grams.

A text's features are its words and its pairs of consecutive words, hashed into ``BUCKETS``
buckets. A bucket's gain says how much commoner it is in the target than in the documents, a
document's weight is the mean gain of its features, and random noise on top of the weights makes
the greatest scores a sample drawn in proportion to them.

Counting skips repeated text: line breaks separate words, so texts are cut into lines, each distinct
line's features are counted once and multiplied by its occurrences, and word pairs that reach
across a line break are counted separately. Words are runs of ASCII letters, digits and
characters beyond ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import materialize

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Texts are read in blocks of about this many bytes, so that memory stays bounded.
BLOCK_BYTES = 4_000_000
#: Longer words are hashed one by one, all others together, position by position.
LONG_WORD = 48

#: Each byte in lower case if it belongs to a word, else 0.
_WORD_BYTE = np.array([b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)], dtype=np.uint8)
_WORD_BYTE[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _crc32(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of every slice of ``text``, continuing the checksums ``before`` if given."""
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32) if before is None else ~before
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, LONG_WORD + 1), kind="stable")
    sizes, at, out = lengths[order], starts[order], state[order]
    n_long = int(np.searchsorted(-np.minimum(sizes, LONG_WORD + 1), -LONG_WORD, "left"))
    for i in range(n_long):
        out[i] = ~np.uint32(zlib.crc32(text[at[i]:at[i] + sizes[i]].tobytes(), int(~out[i])))
    short = sizes[n_long:]
    for k in range(int(short[0]) if len(short) else 0):
        live = slice(n_long, n_long + int(np.searchsorted(-short, -k, "left")))
        out[live] = _CRC[(out[live] ^ text[at[live] + k]) & 0xFF] ^ (out[live] >> 8)
    state[order] = out
    return ~state


@dataclass
class Features:
    """The features of a block of texts: the text each belongs to, its bucket, whether it spans lines."""

    owner: np.ndarray
    bucket: np.ndarray
    spans_lines: np.ndarray


def features(texts: list[bytes]) -> Features:
    """The hashed words and word pairs of some UTF-8 texts."""
    raw = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
    text = _WORD_BYTE[raw]
    edges = np.flatnonzero(np.diff((text != 0).astype(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    words = _crc32(text, starts, ends)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    with_blank = _CRC[(~words[pair] ^ np.uint32(32)) & 0xFF] ^ (~words[pair] >> 8)
    pairs = _crc32(text, starts[pair + 1], ends[pair + 1], ~with_blank)
    breaks = np.flatnonzero(raw == 10)
    spans = np.searchsorted(breaks, starts[pair + 1]) > np.searchsorted(breaks, ends[pair])
    return Features(np.concatenate([owner, owner[pair]]), np.concatenate([words, pairs]) % BUCKETS,
                    np.concatenate([np.zeros(len(words), bool), spans]))


def _blocks(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in blocks of bounded size, each with the position of its first text."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield first, block
            first, block, size = i, [], 0
        block.append(data)
        size += len(data)
    if block:
        yield first, block


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs among the features of all rows of the column ``text``."""
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("text"))
             .groupBy("text").agg(F.count(F.lit(1)).alias("times")))

    def count(across_lines: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(BUCKETS, np.int64)
            for batch in batches:
                for first, block in _blocks(batch["text"]):
                    found = features(block)
                    if across_lines:
                        np.add.at(total, found.bucket[found.spans_lines], 1)
                    else:
                        times = batch["times"].to_numpy()[first:first + len(block)]
                        np.add.at(total, found.bucket, times[found.owner])
            yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})
        return run

    within = lines.mapInPandas(count(across_lines=False), "bucket int, n long")
    across = texts.select("text").filter(F.col("text").contains("\n")).mapInPandas(
        count(across_lines=True), "bucket int, n long")
    out = np.zeros(BUCKETS, np.int64)
    # At most one row per bucket reaches the driver.
    for row in within.unionAll(across).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the log ratio of its smoothed shares in target and documents."""
    s_all, t_all = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def weighed(text: Column, gain: np.ndarray) -> Column:
    """``n_features`` and ``weight``, the floored mean gain of the features (0 without any), of a text."""
    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for first, block in _blocks(texts):
            found = features(block)
            n[first:first + len(block)] = np.bincount(found.owner, minlength=len(block))
            np.add.at(total, first + found.owner, gain[found.bucket])
        return pd.DataFrame({"n_features": n, "weight": total // np.maximum(n, 1)})
    return weigh(text)


def noise(key: Column) -> Column:
    """Gumbel noise in thousandths, fixed by a text key."""
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def resampled(documents: DataFrame, target: DataFrame, percent: int, seed: int) -> DataFrame:
    """Score every document and rank the drawn ones: ``doc_id, n_features, weight, score, rank``.

    Both tables have a column ``text``. Of all documents with at least ``LEAST_WORDS`` words,
    ``percent`` in a hundred are drawn, greatest score first and smaller ``doc_id`` first among
    equals; ``rank`` is null for the others. A null text has no words. Repeated rows count and are
    drawn as often as they occur; null ids share their noise. Other columns are ignored.

    The draw sorts within equal scores only: noise spreads even identical texts over thousands of
    scores. How many rows precede each score is broadcast, one row per score; scores are thousandths
    of logarithms, which keeps them to some ten thousand values whatever the table's size.
    """
    gain = gains(bucket_counts(documents), bucket_counts(target))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = documents.select("doc_id", weighed(F.col("text"), gain).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + noise(key)).alias("score"),
        (F.col("w.n_features") >= 2 * LEAST_WORDS - 1).alias("eligible"))
    rows = materialize(rows, "weights")
    scores = rows.filter("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = scores.select(
        F.col("score").alias("_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("_drawn"))
    inside = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    rank = F.col("_before") + inside
    joined = rows.join(F.broadcast(scores), (F.col("score") == F.col("_score")) & F.col("eligible"), "left")
    return joined.select("doc_id", "n_features", "weight", "score",
                         F.when(rank <= F.col("_drawn"), rank).cast("long").alias("rank"))
