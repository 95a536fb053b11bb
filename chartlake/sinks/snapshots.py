"""Immutable snapshot folders: ``<root>/<layer>/snapshot_id=<id>/`` with a ``_SUCCESS`` marker.

* ``write_snapshot`` refuses a complete folder, so history is never overwritten. What a stopped
  write left without a marker is moved aside.
* ``replace_snapshot`` rewrites a derived snapshot (named after its input) as a whole:
  the new version is written to a staging folder first, so a failed rewrite leaves the old
  one readable; then the old folder is moved aside to ``<root>/_replaced/`` (kept, not
  deleted) and the staging folder takes its place.

The snapshot id lives in the folder name, not in the files; readers add it back.
The marker is written by Spark's output committer when the job commits, i.e. only after
every file is in place; it is also checked explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snapshot_dir(root: str, layer: str, snapshot_id: str) -> str:
    """The folder of one snapshot of one layer."""
    return f"{root.rstrip('/')}/{layer}/snapshot_id={snapshot_id}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder and those above it, if absent."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder to where none is."""
    fs, target = _fs(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_fs(spark, path)[1], target):
        raise RuntimeError(f"could not move {path} to {to}")


def is_complete_snapshot(spark: SparkSession, root: str, layer: str, snapshot_id: str) -> bool:
    """Whether a snapshot folder exists and finished writing."""
    return path_exists(spark, snapshot_dir(root, layer, snapshot_id) + "/_SUCCESS")


def _ensure_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path + "/_SUCCESS")
    if not fs.exists(p):
        fs.create(p, False).close()


def _payload(df: DataFrame) -> DataFrame:
    return df.drop("snapshot_id") if "snapshot_id" in df.columns else df


class SnapshotExists(RuntimeError):
    """Raised when a snapshot folder would be overwritten."""


def write_snapshot(df: DataFrame, root: str, layer: str, snapshot_id: str) -> str:
    """Write ``df`` as a new snapshot folder; fail if a complete one exists. Returns its path."""
    if is_complete_snapshot(df.sparkSession, root, layer, snapshot_id):
        raise SnapshotExists(f"snapshot folder exists: {snapshot_dir(root, layer, snapshot_id)}")
    return replace_snapshot(df, root, layer, snapshot_id)


def replace_snapshot(df: DataFrame, root: str, layer: str, snapshot_id: str) -> str:
    """Write ``df`` as snapshot ``snapshot_id`` of ``layer``, replacing any earlier version whole."""
    spark = df.sparkSession
    path = snapshot_dir(root, layer, snapshot_id)
    token = uuid.uuid4().hex[:12]
    staging = f"{root.rstrip('/')}/_staging/{layer}/{snapshot_id}-{token}"
    _payload(df).write.mode("errorifexists").parquet(staging)
    _ensure_marker(spark, staging)
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    swap_folder(fs, jvm.org.apache.hadoop.fs.Path(staging), target,
                jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_replaced/{layer}/{snapshot_id}-{token}"))
    return path


def swap_folder(fs, new, target, aside) -> None:
    """Move folder ``new`` to ``target``, an earlier one to ``aside``.

    If the new folder cannot be moved, the earlier one is put back before the error is raised.
    """
    replaced = fs.exists(target)
    if replaced:
        fs.mkdirs(aside.getParent())
        if not fs.rename(target, aside):
            raise RuntimeError(f"could not move aside {target}")
    try:
        fs.mkdirs(target.getParent())
        if not fs.rename(new, target):
            raise RuntimeError(f"could not publish {new} as {target}")
    except Exception:
        if replaced and not fs.exists(target) and not fs.rename(aside, target):
            raise RuntimeError(f"could not publish {new}; the earlier {target} is at {aside}") from None
        raise


def read_snapshot(spark: SparkSession, root: str, layer: str, snapshot_id: str,
                  schema: T.StructType) -> DataFrame:
    """Read one snapshot folder with the declared schema; ``snapshot_id`` comes from the folder."""
    fields = [f for f in schema.fields if f.name != "snapshot_id"]
    df = spark.read.schema(T.StructType(fields)).parquet(snapshot_dir(root, layer, snapshot_id))
    cols = [F.lit(snapshot_id).alias("snapshot_id") if f.name == "snapshot_id" else F.col(f.name)
            for f in schema.fields]
    return df.select(*cols)


def publish_partitions(spark, staging: str, lake_root: str, layer: str) -> None:
    """Move each ``snapshot_id=<id>`` folder of a partitioned write into the lake, replacing old ones."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(conf)
    token = uuid.uuid4().hex[:12]
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("snapshot_id="):
            continue
        sid = name.split("=", 1)[1]
        fs.create(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"), True).close()
        target = jvm.org.apache.hadoop.fs.Path(f"{lake_root.rstrip('/')}/{layer}/{name}")
        swap_folder(fs, status.getPath(), target, jvm.org.apache.hadoop.fs.Path(
            f"{lake_root.rstrip('/')}/_replaced/{layer}/{sid}-{token}"))
