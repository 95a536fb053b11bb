"""Language-model scores: how well the rest of the corpus predicts each document.

Stupid backoff over counts of all documents: a word's score is the share of the previous
word's occurrences that it follows, or a fixed fraction of its own frequency if the pair is
unknown. A document's own occurrences are left out of the counts, so a text is not predicted
by itself.

Documents are gathered into chunks of bounded size. Each chunk counts its own n-grams once and
sends every distinct one to the count table, which is partitioned by the n-grams' hashes: one
sorted array of hashes per chunk and partition. The counts of the other chunks come back in the
same order, and each chunk sums its documents' scores. So the commonest pair travels once per
chunk, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import mixed, word_list
from chartlake.session import materialize

#: Factor for backing off from a pair to its second word.
BACKOFF = 0.4
#: Words after which a chunk is closed; a longer document is a chunk by itself.
CHUNK_WORDS = 1_000_000
#: Words of the corpus for each partition of the count table.
BUCKET_WORDS = 2_000_000
#: Documents that a Python worker takes at a time while it gathers a chunk.
TEXTS_AT_ONCE = 1000

#: Stands before the first word of every text.
START = np.uint64(0)


def _to_planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first, in as many bytes each as the greatest needs.

    That number of bytes stands in front. Rows stay small in memory, and their zeros compress away.
    """
    values = values.astype("<u8")
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view("<u8").ravel()


def _chunk(keys: list, words: list[np.ndarray]) -> tuple:
    """One row for a run of documents: their keys and lengths, distinct words and word codes.

    The commonest words have the lowest codes.
    """
    distinct, codes, n = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return keys, [len(w) for w in words], len(codes), distinct[order].tobytes(), _to_planes(rank[codes])


def _chunks(docs: DataFrame, chunk_words: int) -> DataFrame:
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, words, size = [], [], 0
        columns = ["keys", "lengths", "n_words", "words", "codes"]
        for batch in batches:
            for key, w in zip(batch["key"], batch["w"]):
                keys.append(key)
                words.append(np.asarray(w, np.int64))
                size += len(w)
                if size >= chunk_words:
                    yield pd.DataFrame([_chunk(keys, words)], columns=columns)
                    keys, words, size = [], [], 0
        if keys:
            yield pd.DataFrame([_chunk(keys, words)], columns=columns)

    rows = docs.mapInPandas(gather, "keys array<string>, lengths array<int>, n_words long, words binary, codes binary")
    return rows.select(F.monotonically_increasing_id().alias("chunk"), "*")


def _bucket_width(buckets: int) -> int:
    """How many values of a hash's upper half fall into a bucket."""
    return 1 + 2**32 // buckets


def _least_hash(bucket: int, buckets: int) -> np.uint64:
    return np.uint64(int(bucket) * _bucket_width(buckets) << 32)


class _Grams:
    """The n-grams of one chunk, occurrence by occurrence."""

    def __init__(self, lengths: np.ndarray, words: bytes, codes: bytes):
        lengths = np.asarray(lengths, np.int64)
        self.words = np.frombuffer(words, np.uint64)
        self.w = _from_planes(codes).view(np.int64)
        self.document = np.repeat(np.arange(len(lengths)), lengths)
        # Code 0 is the start mark here, code c + 1 the word c.
        self.u = np.r_[0, self.w + 1][:-1] if len(self.w) else self.w
        self.u[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
        self.pairs, self.pair = np.unique(self.u * (len(self.words) + 1) + self.w, return_inverse=True)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the distinct words and of the distinct pairs."""
        single = mixed(self.words + np.uint64(1))
        first, second = np.divmod(self.pairs, len(self.words) + 1)
        before = np.r_[START, single][first]
        return single, mixed(before * np.uint64(0x9E3779B97F4A7C15) + self.words[second])

    def dealt(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of all distinct n-grams, their buckets, which are equal ranges of hashes,
        and their places among the words followed by the pairs."""
        hashes = np.concatenate(self.hashes())
        order = np.argsort(hashes)
        hashes = hashes[order]
        return hashes, (hashes >> np.uint64(32)).astype(np.int64) // _bucket_width(buckets), order

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(self.w, minlength=len(self.words)), np.bincount(self.pair, minlength=len(self.pairs))

    def own(self, gram: np.ndarray, kinds: int) -> np.ndarray:
        """For every occurrence, how often its own document holds that n-gram."""
        _, at, n = np.unique(self.document * max(1, kinds) + gram, return_inverse=True, return_counts=True)
        return n[at]


def _counted(chunks: DataFrame, buckets: int) -> DataFrame:
    """One row per chunk and bucket: the steps between its sorted hashes, and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # a chunk is large, so only one at a time is copied
                chunk, lengths, words, codes = (column[i] for column in batch.columns)
                grams = _Grams(lengths.values.to_numpy(), words.as_py(), codes.as_py())
                hashes, bucket, order = grams.dealt(buckets)
                n = np.concatenate(grams.counts())[order]
                ends = np.r_[np.flatnonzero(np.diff(bucket)) + 1, len(bucket)] if len(bucket) else bucket
                spans = [slice(a, b) for a, b in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk.as_py()] * len(spans), pa.int64()),
                    pa.array([int(bucket[x.start]) for x in spans], pa.int64()),
                    # The first step is from the least hash of the bucket, so it is small too.
                    pa.array([_to_planes(np.diff(hashes[x], prepend=_least_hash(bucket[x.start], buckets))) for x in spans],
                             pa.binary()),
                    pa.array([_to_planes(n[x]) for x in spans], pa.binary())], ["chunk", "bucket", "steps", "counts"])

    return chunks.select("chunk", "lengths", "words", "codes").mapInArrow(
        count, "chunk long, bucket long, steps binary, counts binary")


def _others(group: pd.DataFrame) -> pd.DataFrame:
    """For every chunk of one bucket, how often the other chunks hold its n-grams, in its order."""
    hashes = [np.cumsum(_from_planes(steps), dtype=np.uint64) for steps in group["steps"]]
    n = np.concatenate([_from_planes(counts) for counts in group["counts"]]).view(np.int64)
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    others = np.bincount(at, n).astype(np.int64)[at] - n
    parts = np.split(others, np.cumsum([len(h) for h in hashes])[:-1])
    return pd.DataFrame({"chunk": group["chunk"], "bucket": group["bucket"], "others": [_to_planes(x) for x in parts]})


def scored(docs: DataFrame, key: str = "doc_id", text: str = "text", backoff: float = BACKOFF,
           chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Mean log score per word of every document under the counts of all other documents.

    Returns the key, ``n_words``, ``n_known_pairs`` (words that followed the same word in
    another document) and ``score``; a text without words scores null. Words are compared in
    lower case. Rows with equal or null keys are documents of their own.
    """
    hashes = F.transform(word_list(F.lower(F.col(text))), lambda x: F.xxhash64(x))
    chunks = materialize(_chunks(docs.select(F.col(key).cast("string").alias("key"), hashes.alias("w")), chunk_words),
                         "chunks", TEXTS_AT_ONCE)
    # Only texts with words have a first word.
    n_words, n_docs = chunks.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.lit(0))).first()
    buckets = 1 + n_words // BUCKET_WORDS
    answers = _counted(chunks, buckets).groupBy("bucket").applyInPandas(_others, "chunk long, bucket long, others binary")

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out, answers = [], answers.sort_values("bucket")
        for row in chunk.itertuples():
            grams, documents = _Grams(row.lengths, row.words, row.codes), len(row.keys)
            totals = np.concatenate(grams.counts())
            if len(totals):
                totals[grams.dealt(buckets)[2]] += np.concatenate(
                    [_from_planes(others) for others in answers["others"]]).view(np.int64)
            words, pairs = np.split(totals, [len(grams.words)])
            lengths = np.asarray(row.lengths, np.int64)
            others = words[grams.w] - grams.own(grams.w, len(words))
            paired = pairs[grams.pair] - grams.own(grams.pair, len(pairs))
            # The word before, at its previous place, tells how often other documents hold it.
            before = np.where(grams.u == 0, max(1, n_docs - 1), np.r_[0, others][:-1] if len(others) else others)
            known = paired > 0
            s = np.where(known, np.log(np.maximum(paired, 1) / np.maximum(before, 1)),
                         np.log(backoff * np.maximum(others, 0.5) / np.maximum(1, n_words - lengths[grams.document])))
            sums = np.bincount(grams.document, s, documents)
            out.append(pd.DataFrame({
                "key": row.keys, "n_words": lengths, "n_known_pairs": np.bincount(grams.document[known], minlength=documents),
                "score": [x / n if n else None for x, n in zip(sums, lengths)]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["key", "n_words", "n_known_pairs", "score"])

    scores = chunks.drop("n_words").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        score, "key string, n_words long, n_known_pairs long, score double")
    return scores.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "n_words", "n_known_pairs", "score")
