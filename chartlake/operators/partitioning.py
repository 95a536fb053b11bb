"""Spreading work over the cluster before a step that multiplies rows or CPU per row."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """How many tasks hold ``df`` at about ``rows_per_task`` rows each: one per core, or more."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))


def spread(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Deal the rows of ``df`` over the cores, and over more tasks once these would hold too many.

    How many partitions a table scans as says little: rows are read by row group, so a well
    compressed file gives all of them to a few tasks and leaves the others empty. Rows are dealt by
    a hash, which needs no sort.
    """
    return df.repartition(tasks_for(df, rows_per_task), F.xxhash64(*df.columns))
