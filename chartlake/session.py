"""Session helpers: a tuned local session, the shared checkpoint folder and scratch tables.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; the library never
invents one there. Only a ``local[...]`` master without that setting gets a private
folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "chartlake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Pages are tens of kilobytes each; keep Arrow batches of them small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint folder).
    A local master without one gets a fresh private folder; any other master must
    name a shared folder, because executors on other machines read what is written here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="chartlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


# Per driver thread: scratch folders created inside each open ``scratch_scope``, innermost last.
_LOCAL = threading.local()


def _scopes() -> list[list[str]]:
    if not hasattr(_LOCAL, "scopes"):
        _LOCAL.scopes = []
    return _LOCAL.scopes


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/chartlake/{label}-{uuid.uuid4().hex[:12]}"
    if _scopes():
        _scopes()[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove, on exit, the scratch folders created inside the block.

    For jobs whose results are published (written and read back from their own folders),
    so nothing returned depends on the scratch tables. Only folders this process created
    in the block are removed.
    """
    created: list[str] = []
    _scopes().append(created)
    try:
        yield
    finally:
        _scopes().pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in created:
            p = jvm.org.apache.hadoop.fs.Path(path)
            fs = p.getFileSystem(conf)
            if fs.exists(p):
                fs.delete(p, True)


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, jobs hand Python workers at most ``rows`` rows at a time.

    Every worker holds a batch and its results, so long texts need small batches.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, label: str = "stage", batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, cutting its lineage.

    Used where later steps must all see one fixed evaluation of a plan, such as
    row numbers taken from partition positions. ``batch_rows`` bounds the rows that a Python
    worker gets at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with nullcontext() if batch_rows is None else python_batches(spark, batch_rows):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
