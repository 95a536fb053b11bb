"""Boilerplate lines: templates that recur across otherwise different documents.

Lines are parsed by a tree of fixed depth, first by their number of words, then by their
leading words. Words with digits are variable fields from the start; within a leaf, lines that
agree on most words form a template, variable where they disagree. A template is boilerplate if it occurs in
enough documents. Near copies count as one document, so they do not condemn their text.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from chartlake.llm.jaccard_join import near_duplicate_groups
from chartlake.llm.words import TEXTS_AT_ONCE
from chartlake.session import materialize

#: Leading words that, with the number of words, name a leaf of the tree.
DEPTH = 3
#: Lines of fewer words are never boilerplate: they recur by chance.
LEAST_WORDS = 3
#: Different documents that must hold a template.
LEAST_DOCUMENTS = 3
#: Lines with fewer constant words recur by chance in large tables, so this share of all documents
#: must hold them.
LONG, SHARE = 8, 1e-4
#: Share of a template's lines that must agree on a word for it to be constant. The leading words
#: always agree; of the others this share, and this many, must be constant.
AGREEMENT = 0.6
CONSTANT, LEAST_CONSTANT = 0.7, 4

FIELD = "<*>"


def _has_digit(data: bytes) -> bool:
    return len(data.translate(None, b"0123456789")) < len(data)


def masked(text: str) -> list[list[bytes]]:
    """The words of every line of a text, those with a digit made a field."""
    data = text.encode()
    lines = data.split(b"\n")
    if not _has_digit(data):
        return [line.split() for line in lines]  # of bytes: at the blank and U+0009 to U+000D only
    return [[FIELD.encode() if _has_digit(w) else w for w in line.split()] if _has_digit(line) else line.split()
            for line in lines]


def _hashes(values: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.array([xxh3_64_intdigest(v) for v in values], np.uint64).view(np.int64)


_LINES = StructType().add("leaf", ArrayType(LongType())).add("line_hash", ArrayType(LongType()))


def _parse(text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Leaf, hash and masked text of a text's distinct lines with enough words."""
    lines = {b" ".join(words): words for words in masked(text or "") if len(words) >= LEAST_WORDS}
    return (_hashes([b"%d %s" % (len(words), b" ".join(words[:DEPTH])) for words in lines.values()]),
            _hashes(list(lines)), list(lines))


@F.pandas_udf(_LINES)
def _parsed(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_parse(text)[:2] for text in texts], columns=["leaf", "line_hash"])


@F.pandas_udf(StructType(_LINES.fields + [StructField("line", ArrayType(StringType()))]))
def _parsed_with_text(texts: pd.Series) -> pd.DataFrame:
    rows = [_parse(text) for text in texts]
    return pd.DataFrame([(leaves, hashes, [line.decode() for line in lines]) for leaves, hashes, lines in rows],
                        columns=["leaf", "line_hash", "line"])


@F.pandas_udf(StructType().add("text", StringType()).add("n", IntegerType()))
def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, hashes in zip(texts, dropped):
        if text is None or hashes is None:
            rows.append((text, 0))
            continue
        lines = text.split("\n")
        gone = np.isin(_hashes([b" ".join(words) for words in masked(text)]), hashes)
        rows.append(("\n".join(line for line, g in zip(lines, gone) if not g), int(gone.sum())))
    return pd.DataFrame(rows, columns=["text", "n"])


def shared_lines(docs: DataFrame, lines: DataFrame, least_documents: int) -> DataFrame:
    """The lines of leaves that enough texts share: ``leaf``, ``line_hash``, the masked ``line``,
    and the ``document`` that holds it, once each.

    ``docs`` has ``text_id`` and ``text``, and ``lines`` their leaves. Near copies, as far as they
    hold such lines, are one document: they have one group in the near-duplicate join.
    """
    leaves = materialize(lines.select("leaf", "text_id").distinct().groupBy("leaf").agg(F.count("*").alias("n"))
                         .filter(F.col("n") >= least_documents).select("leaf"), "leaves")
    holders = lines.join(leaves, "leaf", "left_semi").select("text_id").distinct()
    texts = materialize(docs.groupBy("text_id").agg(F.first("text").alias("text")).join(
        holders, "text_id", "left_semi"), "sharing-texts")
    groups = near_duplicate_groups(texts, "text_id").select("text_id", F.col("component_id").alias("document"))
    return materialize(
        texts.select("text_id", _parsed_with_text("text").alias("p"))
        .select("text_id", F.inline(F.arrays_zip("p.leaf", "p.line_hash", "p.line")))
        .join(leaves, "leaf", "left_semi").join(groups, "text_id")
        .groupBy("leaf", "line_hash", "document").agg(F.first("line").alias("line")), "shared-lines", TEXTS_AT_ONCE)


def _in_enough_documents(lines: DataFrame, least: int, least_short: int) -> DataFrame:
    """The ``line_hash`` of lines that occur in at least ``least`` documents, or ``least_short`` if they are short."""
    constant = F.size(F.filter(F.split("line", " "), lambda word: word != FIELD))
    return (lines.groupBy("line_hash", "document").agg(F.first(constant).alias("constant"))
            .groupBy("line_hash").agg(F.count("*").alias("documents"), F.first("constant").alias("constant"))
            .filter(F.col("documents") >= F.when(F.col("constant") < LONG, least_short).otherwise(least)).select("line_hash"))


def _constant_words(n_words: int) -> int:
    """How many words after the leading ones a template of this length must hold constant."""
    return max(math.ceil(CONSTANT * (n_words - DEPTH)), LEAST_CONSTANT)


@F.pandas_udf(ArrayType(LongType()))
def _segments(lines: pd.Series) -> pd.Series:
    """Keys of the parts that a line's words after the leading ones are dealt into, in turn.

    There is one part more than a template of this length may have variable words, so its lines
    agree on a whole part. Parts with a field have no key, lines too short for a template no parts.
    """
    out = []
    for line in lines:
        words = line.split(" ")
        n = max(len(words) - DEPTH - _constant_words(len(words)) + 1, 0)
        parts = [words[DEPTH + i::n] for i in range(n)]
        out.append(_hashes([f"{i} {' '.join(part)}".encode() for i, part in enumerate(parts) if FIELD not in part]))
    return pd.Series(out, dtype=object)


def templates_in(words: np.ndarray, documents: list[np.ndarray], least: int) -> np.ndarray:
    """Which of some lines of equal length belong to a template that enough documents hold.

    ``words`` has a row of words per line. Each line in turn gathers the lines that agree with
    it on enough words; where these disagree among themselves, the template is variable. The leading
    words, equal in all of them, do not count.
    """
    found = np.zeros(len(words), bool)
    enough = _constant_words(words.shape[1])
    words = words[:, DEPTH:]
    fixed = words != FIELD
    words = pd.factorize(words.ravel())[0].reshape(words.shape)  # numbers compare faster than text
    for i in range(len(words)):
        if found[i]:
            continue
        near = ((words == words[i]) & fixed[i]).sum(axis=1) >= enough
        if near.sum() < 2:
            continue
        constant = fixed[i] & ((words[near] == words[i]).mean(axis=0) >= AGREEMENT)
        if constant.sum() < enough:
            continue
        members = (words[:, constant] == words[i, constant]).all(axis=1)
        if len(set().union(*(documents[j] for j in np.flatnonzero(members)))) >= least:
            found |= members
    return found


def boilerplate(lines: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_short: int = LEAST_DOCUMENTS) -> DataFrame:
    """Hashes (``line_hash``) of the masked lines that are boilerplate among ``shared_lines``.

    Short lines that recur exactly need ``least_short`` documents.

    A leaf can hold several templates: its lines are gathered by the segments they share, and
    each template is judged on its own lines.
    """
    @F.pandas_udf(ArrayType(LongType()))
    def recurring(hashes: pd.Series, lines: pd.Series, documents: pd.Series) -> pd.Series:
        return pd.Series([h[templates_in(np.array([line.split(" ") for line in some], object), list(d), least_documents)]
                          for h, some, d in zip(hashes, lines, documents)], dtype=object)

    fixed = _in_enough_documents(lines, least_documents, least_short)
    # As many documents of a line as can matter, however many hold it.
    turn = F.row_number().over(Window.partitionBy("leaf", "line_hash").orderBy("document"))
    distinct = materialize(
        lines.withColumn("turn", turn).filter(F.col("turn") <= least_documents).groupBy("leaf", "line_hash").agg(
            F.first("line").alias("line"), F.collect_list("document").alias("documents")), "distinct-lines")
    segments = materialize(distinct.select("leaf", "line_hash", F.array_min("documents").alias("a"),
                                           F.array_max("documents").alias("b"), F.explode(_segments("line")).alias("segment")),
                           "segments")
    # Segments shared by the same lines are one; those within one document decide nothing.
    shared = segments.groupBy("leaf", "segment").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("line_hash")).alias("lines"), F.min("a").alias("a"),
        F.max("b").alias("b")).filter("n > 1 and a < b").groupBy("leaf", "n", "lines").agg(
        F.min("segment").alias("segment")).select("leaf", "segment")
    varied = (segments.join(shared, ["leaf", "segment"], "left_semi").select("leaf", "segment", "line_hash")
              .join(distinct.drop("leaf"), "line_hash").groupBy("leaf", "segment")
              # Most groups are a few lines, so many of them go to Python at a time.
              .agg(F.collect_list(F.struct("line_hash", "line", "documents")).alias("g"))
              .filter(F.size(F.array_distinct(F.flatten("g.documents"))) >= least_documents)
              .select(F.explode(recurring("g.line_hash", "g.line", "g.documents")).alias("line_hash")))
    return fixed.union(varied).distinct()


def without_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Remove boilerplate lines from every text; add ``n_dropped_lines``.

    All rows stay, with their other columns. Null and empty texts, and texts under a null
    key, are unchanged. Rows with equal keys each lose their own boilerplate lines.
    """
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    lines = materialize(texts.select("_key", "text_id", _parsed("text").alias("p")).select(
        "_key", "text_id", F.inline(F.arrays_zip("p.leaf", "p.line_hash"))), "lines", TEXTS_AT_ONCE)
    dropped = boilerplate(shared_lines(texts.select("text_id", "text"), lines, least_documents), least_documents,
                          max(least_documents, math.ceil(SHARE * docs.count())))
    found = (lines.select("_key", "line_hash").join(dropped, "line_hash")
             .groupBy("_key").agg(F.collect_set("line_hash").alias("_dropped")))
    changed = F.col("_dropped").isNotNull()
    return (docs.join(found, docs[key] == found["_key"], "left")
            # Texts that stay as they are need not go to Python.
            .withColumn("_kept", _without(F.when(changed, F.col(text)), F.col("_dropped")))
            .withColumn(text, F.when(changed, F.col("_kept.text")).otherwise(F.col(text)))
            .withColumn("n_dropped_lines", F.col("_kept.n"))
            .drop("_key", "_dropped", "_kept"))
