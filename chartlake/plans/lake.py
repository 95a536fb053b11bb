"""Lake housekeeping: which snapshots are complete, what each folder holds, republishing a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartlake.plans.common import newest_bronze
from chartlake.schemas import BRONZE
from chartlake.session import scratch_path
from chartlake.sinks.snapshots import read_snapshot, write_snapshot
from chartlake.sources import snapshots as snap
from chartlake.sources.tables import Tables


def run_latest_complete_snapshot(spark, tables_dir: str) -> DataFrame:
    """Per layer, the newest snapshot that finished writing."""
    return snap.latest_complete_snapshot(Tables(spark, tables_dir).snapshot_files)


def run_latest_snapshot_by_mtime(spark, tables_dir: str) -> DataFrame:
    """Per layer, the snapshot of the most recently modified data object."""
    return snap.latest_snapshot_by_mtime(Tables(spark, tables_dir).snapshot_files)


def run_snapshot_inventory(spark, tables_dir: str) -> DataFrame:
    """Files, bytes, completeness and leftovers per layer and snapshot."""
    return snap.snapshot_inventory(Tables(spark, tables_dir).snapshot_files)


def run_write_snapshot(spark, tables_dir: str, new_id: str = "20261201T000000Z",
                       lake_root: str | None = None) -> DataFrame:
    """Publish the newest complete bronze snapshot again as bronze snapshot ``new_id``; read it back.

    A second write of ``new_id`` is refused and leaves the first intact.
    """
    lake = lake_root or scratch_path(spark, "lake")
    _, rows = newest_bronze(spark, tables_dir)
    write_snapshot(rows, lake, "bronze", new_id)
    return read_snapshot(spark, lake, "bronze", new_id, BRONZE)
