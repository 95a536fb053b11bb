"""Cleaning a training corpus: from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is written before the
next stage reads it. All stages but the last return documents with their original columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import jaccard_join, line_templates, packing, quality, toxicity
from chartlake.llm.queries import with_ids
from chartlake.session import materialize
from chartlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score, learnt from the ``labels`` table, is below the threshold.

    Null and empty texts hold no evidence and stay.
    """
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity.score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule; those without words break one."""
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    # The observation also keeps the filter above the measures, which are then computed once.
    judged = quality.judged(whole).observe(f"judged-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("documents"))
    return judged.filter("kept").select("document.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across different documents.

    Documents that held nothing else are dropped. A column ``n_chars`` follows the text.
    """
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    # The observation keeps the filter above the new texts, which are then computed once.
    kept = line_templates.without_boilerplate(whole).observe(
        f"shortened-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("documents"))
    changed = F.col("n_dropped_lines") > 0
    kept = kept.filter(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text")).otherwise(F.col("document.n_chars"))
           if "n_chars" in docs.columns else None}
    return kept.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"document.`{c}`")
                         for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id.

    Documents without words are no duplicates. Rows without an id stay.
    """
    groups = jaccard_join.near_duplicate_groups(docs.select("doc_id", "text"))
    others = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents, tokenized and packed into sequences of 2048 tokens.

    A null or empty text is an end token alone.
    """
    return packing.pack(with_ids(docs, end_id=1, max_pieces=100_000))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
