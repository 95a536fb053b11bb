"""Shared reads of the jobs: the newest complete bronze or silver snapshot of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources.snapshots import newest_complete_id
from chartlake.sources.tables import Tables


def newest_bronze(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """(S, rows of S) for the greatest complete bronze snapshot present in ``bronze_albums``.

    The filter on ``snapshot_id`` reaches the Parquet scan, so row groups of other
    snapshots are skipped by their statistics.
    """
    t = Tables(spark, tables_dir)
    bronze = t.bronze_albums
    s = newest_complete_id(t.snapshot_files, "bronze", bronze.select("snapshot_id"))
    return s, bronze.where(F.col("snapshot_id") == F.lit(s))


def newest_silver(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """(S, rows of S) for the greatest complete silver snapshot present in ``silver_entries``."""
    t = Tables(spark, tables_dir)
    silver = t.silver_entries
    s = newest_complete_id(t.snapshot_files, "silver", silver.select("snapshot_id"))
    return s, silver.where(F.col("snapshot_id") == F.lit(s))
