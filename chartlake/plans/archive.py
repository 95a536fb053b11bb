"""Replaying archived crawls into serving tables that live across runs.

Runs are taken one after another, oldest first, as daily runs would have come in. Each lands a bronze
and a silver snapshot and enters the SQL tables ``albums_bronze`` and ``albums_silver`` once. A run
with a malformed page, or with text too long for the silver table, is refused and reported; it
never stops later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.plans import bronze, silver
from chartlake.schemas import SILVER_CELLS
from chartlake.session import scratch_path
from chartlake.sinks.snapshots import is_complete_snapshot, make_folder, replace_snapshot
from chartlake.sinks.sql import scratch_target
from chartlake.sources.tables import Tables

#: Where refused runs are reported: the page and row that lacks a cell, or the column with too long text.
REFUSED = "rejects/runs"
REFUSED_RUN = "page_id long, row_ord int, column_name string, reason string"


def replay(spark: SparkSession, pages: DataFrame, lake: str, target) -> DataFrame:
    """Load every run of a page table, oldest first; return the refused runs.

    Started again, also after a stop at any point, it goes on where it was: finished and refused
    runs are skipped, and no run enters a table twice.
    """
    target.ensure("albums_silver", [(c, "VARCHAR(255)") for c in SILVER_CELLS])
    runs = sorted(r.run_id for r in pages.select("run_id").distinct().collect())
    for run in runs:
        if target.has_load("albums_silver", run) or is_complete_snapshot(spark, lake, REFUSED, run):
            continue
        try:
            bronze.land(spark, pages, run, lake, strict=True, sql_target=target, resume=True)
        except bronze.MalformedRow as bad:
            refusal = (bad.page_id, bad.row_ord, None, str(bad))
        else:
            too_long = silver.refine(spark, lake, run, target)[1]
            if too_long is None:
                continue
            refusal = (None, None, too_long.column, str(too_long))
        replace_snapshot(spark.createDataFrame([refusal], REFUSED_RUN), lake, REFUSED, run)
    return refused_runs(spark, lake)


def refused_runs(spark: SparkSession, lake: str) -> DataFrame:
    """``run_id`` and why it was refused, for every refused run of a lake."""
    folder = f"{lake.rstrip('/')}/{REFUSED}"
    make_folder(spark, folder)
    rows = spark.read.schema(f"{REFUSED_RUN}, snapshot_id string").parquet(folder)
    return rows.select(F.col("snapshot_id").alias("run_id"), "page_id", "row_ord", "column_name", "reason")


def run_replay_archive(spark: SparkSession, tables_dir: str, lake_root: str | None = None, sql_target=None) -> DataFrame:
    """Load all archived runs, oldest first; return the lasting silver SQL table."""
    target = sql_target if sql_target is not None else scratch_target(spark, "archive")
    replay(spark, Tables(spark, tables_dir).archive_pages, lake_root or scratch_path(spark, "lake"), target)
    return target.read("albums_silver")
