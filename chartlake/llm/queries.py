"""The text operators applied to whole tables, each with its production settings.

Every function takes ``(spark, tables_dir)``. Digests stand in for long texts and id lists so
that results stay small; the operators themselves return the texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (
    bpe,
    fingerprints,
    html_text,
    importance,
    jaccard_join,
    line_templates,
    lm_scoring,
    neighbours,
    packing,
    private_data,
    quality,
    toxicity,
)
from chartlake.llm.library_tokens import MAX_PIECES, library_ids
from chartlake.llm.neighbours import running_total
from chartlake.llm.token_files import read_token_files, write_token_files
from chartlake.session import materialize, scratch_path
from chartlake.sources.tables import read_table


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy's last quarter is replaced by the start of the next document, so
    ``near_edited`` should be high and ``near_next`` low for unrelated neighbours.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = neighbours.with_next_row(docs, "doc_id", ["text"], "next")
    quarter = F.floor(F.length("text") / 4).cast("int")
    docs = docs.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter),
        F.substring("next.text", F.lit(1), quarter)))
    for text, sketch in (("text", "sketch"), ("next.text", "next_sketch"), ("edited", "edited_sketch")):
        docs = fingerprints.with_sketch(docs, text, sketch)
    return docs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say which quality rules it breaks and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and digest both."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", bpe.encoded(F.col("text"), path).alias("ids"))
    docs = docs.select("doc_id", "ids", bpe.decoded(F.col("ids"), path).alias("decoded"))
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece of a document."""
    return packing.pack(with_ids(read_table(spark, tables_dir, "documents"), end_id=1))


def with_ids(docs: DataFrame, end_id: int, max_pieces: int = MAX_PIECES) -> DataFrame:
    """``doc_id`` and the token ids of each document, ``end_id`` last."""
    ids = library_ids(F.col("text"), tokenizer_file("word_bpe_49k.json"), end_id, max_pieces)
    return docs.select("doc_id", ids.alias("ids"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and say where each begins."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    found = materialize(read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-counts")
    return running_total(found, "doc_id", "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    weights = html_text.learn_weights(pages)
    return pages.select("page_id", "url", html_text.extracted(F.col("html"), weights).alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars"))


def fold() -> Column:
    """Which of three parts a document belongs to, from a checksum of its id; part 1 is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with models fitted on two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(fold() != 1)
    model = toxicity.fit(docs, labels)
    return docs.select("doc_id", (fold() == 1).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well all other documents predict each document, word by word."""
    return lm_scoring.scored(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that recur across different documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.without_boilerplate(docs)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the quarter of the documents that best resembles the ``benchmark`` texts."""
    return importance.resampled(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                read_table(spark, tables_dir, "benchmark"), percent=25, seed=7)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of exact matches, and all spans."""
    found = private_data.private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in private_data.EXACT]
    return found.select("doc_id", *counts, F.sha2(private_data.listed(F.col("exact")), 256).alias("base_sha256"),
                        private_data.listed(F.concat("exact", "added")).alias("spans"))
