"""Snapshot discovery over a lake listing.

The lake keeps one folder per table and run: ``<root>/<layer>/snapshot_id=<id>/``, where a
layer is ``bronze``, ``silver`` or ``gold/<table>``. A folder is complete once its
``_SUCCESS`` marker exists; an interrupted write leaves ``_temporary/`` objects instead.
A listing is a DataFrame ``(path, layer, snapshot_id, modification_time, size_bytes)``:
either the recorded object listing or ``list_lake`` over a live folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.schemas import SNAPSHOT_FILES

MARKER = "/_SUCCESS"
LEFTOVER = "/_temporary/"


class NoCompleteSnapshot(RuntimeError):
    """Raised when a layer has no finished snapshot to read."""


def is_marker(path: str = "path"):
    """True for a folder's ``_SUCCESS`` marker."""
    return F.col(path).endswith(MARKER)


def is_leftover(path: str = "path"):
    """True for an object left under ``_temporary/`` by an interrupted write."""
    return F.col(path).contains(LEFTOVER)


def complete_snapshots(listing: DataFrame) -> DataFrame:
    """Distinct (layer, snapshot_id) folders holding a ``_SUCCESS`` marker."""
    return listing.where(is_marker()).select("layer", "snapshot_id").distinct()


def latest_complete_snapshot(listing: DataFrame) -> DataFrame:
    """Per layer, the greatest complete snapshot id (ids are fixed-width UTC times)."""
    return complete_snapshots(listing).groupBy("layer").agg(F.max("snapshot_id").alias("snapshot_id"))


def latest_snapshot_by_mtime(listing: DataFrame) -> DataFrame:
    """Per layer, the data object modified last (ties to the smallest path) and its snapshot.

    This is the order a plain object listing gives; it can pick an old snapshot whose
    file was rewritten, which is why readers use ``latest_complete_snapshot`` instead.
    """
    data = listing.where(~is_marker() & ~is_leftover())
    # Smallest (-mtime, path) is the newest object, ties to the smallest path.
    best = F.min(F.struct(
        (F.lit(0) - F.unix_micros("modification_time")).alias("k"), "path", "snapshot_id", "modification_time",
    )).alias("b")
    return data.groupBy("layer").agg(best).select("layer", "b.snapshot_id", "b.path", "b.modification_time")


def snapshot_inventory(listing: DataFrame) -> DataFrame:
    """Per (layer, snapshot): data files and bytes, leftovers, completeness, last write."""
    data = ~is_marker() & ~is_leftover()
    return listing.groupBy("layer", "snapshot_id").agg(
        F.count(F.when(data, 1)).cast("long").alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("long").alias("data_bytes"),
        F.count(F.when(is_leftover(), 1)).cast("long").alias("leftovers"),
        F.max(is_marker()).alias("complete"),
        F.max("modification_time").alias("last_modified"),
    )


def newest_complete_id(listing: DataFrame, layer: str, present_in: DataFrame | None = None) -> str:
    """The greatest complete snapshot id of ``layer``, optionally one present in ``present_in``.

    The candidate ids (one marker per complete folder, a few per day) are gathered on the
    driver without a shuffle. The data side is then probed newest first in batches of 1, 2,
    4, ... candidates: each probe is a ``snapshot_id IN (batch)`` filter that reaches the scan
    (row groups or partitions of other snapshots are skipped) and a max over what remains.
    Normally the first probe, over the newest snapshot alone, decides. Raises
    ``NoCompleteSnapshot`` when no candidate holds data.
    """
    markers = listing.where((F.col("layer") == layer) & is_marker()).select("snapshot_id")
    ids = sorted({r["snapshot_id"] for r in markers.collect()}, reverse=True)
    if present_in is None and ids:
        return ids[0]
    start, size = 0, 1
    while present_in is not None and start < len(ids):
        batch = ids[start:start + size]
        found = present_in.where(F.col("snapshot_id").isin(batch)).agg(F.max("snapshot_id").alias("s")).first()
        if found is not None and found["s"] is not None:
            return found["s"]
        start, size = start + size, size * 2
    raise NoCompleteSnapshot(f"no complete {layer} snapshot")


def complete_ids(listing: DataFrame, layer: str, present_in: DataFrame) -> list[str]:
    """The complete snapshot ids of ``layer`` that ``present_in`` holds, oldest first."""
    complete = complete_snapshots(listing).where(F.col("layer") == layer).select("snapshot_id")
    return sorted(r["snapshot_id"] for r in present_in.select("snapshot_id").distinct().join(
        complete, "snapshot_id").collect())


def complete_ids_in_lake(spark: SparkSession, root: str, layer: str) -> list[str]:
    """Snapshot ids of ``layer`` whose folder holds a ``_SUCCESS`` marker, newest first.

    Folder-level: one directory listing of the layer plus one existence check per snapshot
    folder (a few per day), however many data files the folders hold.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{layer}")
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return []
    ids = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot_id="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(name.split("=", 1)[1])
    return sorted(ids, reverse=True)


def newest_complete_in_lake(spark: SparkSession, root: str, layer: str) -> str:
    """The greatest complete snapshot id of ``layer`` in a live lake; raises if there is none."""
    ids = complete_ids_in_lake(spark, root, layer)
    if not ids:
        raise NoCompleteSnapshot(f"no complete {layer} snapshot under {root}")
    return ids[0]


_FOLDER = re.compile(r"^(?P<layer>.+)/snapshot_id=(?P<id>[^/]+)/")


def list_lake(spark: SparkSession, root: str) -> DataFrame:
    """List every object under a lake root through the Hadoop FileSystem API.

    Spark's file sources hide ``_SUCCESS`` and ``_temporary``, so the listing goes to the
    file system directly. It holds one row per object and is built on the driver, so it
    suits audits of a lake's folders; jobs that only need complete snapshots use the
    folder-level ``complete_ids_in_lake``.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(conf)
    rows = []
    if fs.exists(root_path):
        base = fs.makeQualified(root_path).toString().rstrip("/") + "/"
        it = fs.listFiles(root_path, True)
        while it.hasNext():
            status = it.next()
            path = status.getPath().toString()
            rel = path[len(base):] if path.startswith(base) else path
            m = _FOLDER.match(rel)
            if not m:
                continue
            rows.append((path, m.group("layer"), m.group("id"), status.getModificationTime(), status.getLen()))
    df = spark.createDataFrame(rows, "path string, layer string, snapshot_id string, mtime_ms long, size_bytes long")
    return df.select(
        "path", "layer", "snapshot_id",
        F.timestamp_millis("mtime_ms").alias("modification_time"), "size_bytes",
    ).select([F.col(f.name).cast(f.dataType) for f in SNAPSHOT_FILES.fields])
