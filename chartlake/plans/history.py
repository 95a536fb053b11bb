"""History across silver snapshots and catalogue fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.operators.dedupe import keep_first
from chartlake.operators.history import diff_consecutive, snapshot_sequence
from chartlake.plans.gold import chart_rows
from chartlake.schemas import ORD
from chartlake.session import scratch_path
from chartlake.sinks.snapshots import read_snapshot, replace_snapshot
from chartlake.sources.html import CHART_TABLE, is_complete
from chartlake.sources.tables import Tables

ENTRY = ["Artista", "Album", "Ano", "Entrada_Parada"]
CATALOGUE_FIELDS = ["period_covered", "max_pos", "num_entries", "region", "type", "description"]


def first_rows_per_snapshot(silver: DataFrame) -> DataFrame:
    """Per snapshot and entry, the row first in source order (with its rank)."""
    return keep_first(silver, ["snapshot_id", *ENTRY], ORD, ["Posicao"])


def silver_snapshot_diff(silver: DataFrame) -> DataFrame:
    """Entries added, removed or re-ranked between consecutive silver snapshots; ``posicao`` is the
    later rank.
    """
    rows = first_rows_per_snapshot(silver).select("snapshot_id", *ENTRY, "Posicao")
    seq = snapshot_sequence(rows)
    diff = diff_consecutive(rows, seq, ENTRY, ["Posicao"])
    change = F.when(F.col("change") == "changed", F.lit("rank_changed")).otherwise(F.col("change"))
    return diff.select("snapshot_id", "prev_snapshot_id", *ENTRY, change.alias("change"),
                       F.col("__new_Posicao").alias("posicao"))


def entry_history(silver: DataFrame) -> DataFrame:
    """All snapshots folded into one row per entry: first and last sighting and their ranks.

    Equal to merging the snapshots one at a time in id order (``merge_snapshot``), but
    computed in one pass: keep-first per (snapshot, entry), then min/max per entry.
    """
    firsts = first_rows_per_snapshot(silver)
    out = firsts.groupBy(*ENTRY).agg(
        F.min(F.struct("snapshot_id", "Posicao")).alias("__f"),
        F.max(F.struct("snapshot_id", "Posicao")).alias("__l"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return out.select(
        *ENTRY, F.col("__f.snapshot_id").alias("first_snapshot"), F.col("__l.snapshot_id").alias("last_snapshot"),
        "snapshots", F.col("__f.Posicao").alias("first_posicao"), F.col("__l.Posicao").alias("last_posicao"))


def merge_snapshot(history: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Upsert one silver snapshot into an entry history table.

    New entries are inserted; existing ones get their last sighting updated. Merging a
    snapshot that is not newer than an entry's last sighting leaves that entry unchanged,
    so re-merging is a no-op.
    """
    hist = history.withColumn("__in_hist", F.lit(True))
    latest = first_rows_per_snapshot(snapshot_rows).select(
        *[F.col(c).alias(f"__n_{c}") for c in ENTRY], F.col("snapshot_id").alias("__s"),
        F.col("Posicao").alias("__p"))
    cond = None
    for c in ENTRY:
        term = hist[c].eqNullSafe(latest[f"__n_{c}"])
        cond = term if cond is None else cond & term
    joined = hist.join(latest, cond, "full_outer")
    is_new = F.col("__in_hist").isNull()
    newer = F.col("__s").isNotNull() & (is_new | (F.col("__s") > F.col("last_snapshot")))
    return joined.select(
        *[F.when(is_new, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c) for c in ENTRY],
        F.when(is_new, F.col("__s")).otherwise(F.col("first_snapshot")).alias("first_snapshot"),
        F.when(newer, F.col("__s")).otherwise(F.col("last_snapshot")).alias("last_snapshot"),
        (F.coalesce(F.col("snapshots"), F.lit(0)) + F.when(newer, 1).otherwise(0)).cast("long").alias("snapshots"),
        F.when(is_new, F.col("__p")).otherwise(F.col("first_posicao")).alias("first_posicao"),
        F.when(newer, F.col("__p")).otherwise(F.col("last_posicao")).alias("last_posicao"),
    )


def catalogue_records(catalogue_pages: DataFrame) -> DataFrame:
    """Complete catalogue rows of every usable fetch, first row per chart name within a fetch."""
    rows = chart_rows(catalogue_pages).where((F.col("row_ord") > 0) & is_complete(CHART_TABLE))
    return keep_first(rows, ["page_id", "run_id", "name"], ["row_ord"], CATALOGUE_FIELDS)


def catalogue_changes(catalogue_pages: DataFrame) -> DataFrame:
    """Per chart and fetch: a new chart, or the fields that changed since its previous listing.

    The window per chart holds one row per fetch listing it (fetches are daily).
    """
    recs = catalogue_records(catalogue_pages)
    w = Window.partitionBy("name").orderBy("run_id", "page_id")
    prev = {c: F.lag(c).over(w) for c in ["run_id", *CATALOGUE_FIELDS]}
    with_prev = recs.select("name", "run_id", *CATALOGUE_FIELDS, *[v.alias(f"__p_{k}") for k, v in prev.items()])
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"__p_{c}")), F.lit(c)) for c in CATALOGUE_FIELDS])
    out = with_prev.select(
        "name", "run_id", F.col("__p_run_id").alias("prev_run_id"),
        F.when(F.col("__p_run_id").isNull(), F.lit("")).otherwise(changed).alias("changed_columns"))
    return out.where(F.col("prev_run_id").isNull() | (F.col("changed_columns") != ""))


def run_silver_snapshot_diff(spark, tables_dir: str) -> DataFrame:
    """Change data between consecutive silver snapshots."""
    return silver_snapshot_diff(Tables(spark, tables_dir).silver_entries)


HISTORY_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ENTRY],
    T.StructField("first_snapshot", T.StringType()), T.StructField("last_snapshot", T.StringType()),
    T.StructField("snapshots", T.LongType()), T.StructField("first_posicao", T.StringType()),
    T.StructField("last_posicao", T.StringType()),
])


def fold_history(spark, silver: DataFrame, lake_root: str) -> DataFrame:
    """Merge the silver snapshots into a persistent history table, oldest first.

    Each merge is a distributed full outer join of the current history with one snapshot's
    entries, written as a new version of ``history/entries`` (named by the merged snapshot)
    and read back for the next merge; the snapshot ids are a few per day.
    """
    ids = sorted(r["snapshot_id"] for r in silver.select("snapshot_id").distinct().collect())
    current = spark.createDataFrame([], HISTORY_SCHEMA)
    for sid in ids:
        merged = merge_snapshot(current, silver.where(F.col("snapshot_id") == F.lit(sid)))
        replace_snapshot(merged, lake_root, "history/entries", sid)
        current = read_snapshot(spark, lake_root, "history/entries", sid, HISTORY_SCHEMA)
    return current


def run_entry_history_merge(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """First and last sighting of every album entry, folded snapshot by snapshot into a history table."""
    return fold_history(spark, Tables(spark, tables_dir).silver_entries, lake_root or scratch_path(spark, "lake"))


def run_catalogue_changes(spark, tables_dir: str) -> DataFrame:
    """How each chart's catalogue record changed across catalogue fetches."""
    return catalogue_changes(Tables(spark, tables_dir).catalogue_pages)
