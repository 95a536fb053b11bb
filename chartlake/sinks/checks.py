"""Pre-load checks: keys that a keyed table would reject, and text too long for its column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows or having a null component, with ``rows``.

    Null components group together (Spark grouping is null-safe); exact repeats count
    separately. The aggregate combines partially before its shuffle, so a hot key costs
    one row per map task.
    """
    keys = list(key_cols)
    any_null = None
    for c in keys:
        term = F.col(c).isNull()
        any_null = term if any_null is None else any_null | term
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | any_null)


def width_violations(df: DataFrame, columns: Sequence[str], limit: int = 255,
                     id_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) whose value exceeds ``limit`` code points: ids, column_name, length."""
    lengths = F.array(*[F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).cast("int").alias("length"))
                        for c in columns])
    return df.select(*id_cols, F.inline(F.filter(lengths, lambda x: x.length > limit)))


class CheckFailed(RuntimeError):
    """A pre-load check found rows the target table would reject; ``column`` names a too long one."""

    def __init__(self, message: str, column: str | None = None):
        super().__init__(message)
        self.column = column


def assert_primary_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``CheckFailed`` when a key value repeats or has a null part."""
    bad = primary_key_violations(df, key_cols).limit(1).collect()
    if bad:
        raise CheckFailed(f"key {list(key_cols)} not unique or null: {bad[0].asDict()}")


def assert_widths(df: DataFrame, columns: Sequence[str], limit: int = 255) -> None:
    """Raise ``CheckFailed`` naming the first column that holds a value longer than ``limit``."""
    if not columns:
        return
    longest = df.agg(*[F.max(F.char_length(F.col(c))).alias(c) for c in columns]).first()
    for c in columns:
        if longest[c] is not None and longest[c] > limit:
            raise CheckFailed(f"column {c} holds a value of {longest[c]} characters, over {limit}", c)


def load_profile(df: DataFrame, key_cols: Sequence[str], text_cols: Sequence[str]) -> dict:
    """One pass over ``df`` answering both pre-load questions of a keyed table.

    Returns ``rows`` (total), ``max_per_key`` (most rows sharing a key value),
    ``null_keys`` (rows with a null key part) and ``longest`` (code points per text column).
    Per-key counts and per-key maxima are combined map-side, so the shuffle carries one
    row per key and map task.
    """
    keys = list(key_cols)
    any_null = F.lit(False)
    for c in keys:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(any_null.cast("int")).alias("__null"),
        *[F.max(F.char_length(F.col(c))).alias(f"__len_{i}") for i, c in enumerate(text_cols)],
    )
    row = per_key.agg(
        F.sum("__n").alias("rows"), F.max("__n").alias("max_per_key"),
        F.sum(F.col("__null") * F.col("__n")).alias("null_keys"),
        *[F.max(f"__len_{i}").alias(f"len_{i}") for i in range(len(text_cols))],
    ).first()
    return {
        "rows": int(row["rows"] or 0),
        "max_per_key": int(row["max_per_key"] or 0),
        "null_keys": int(row["null_keys"] or 0),
        "longest": {c: row[f"len_{i}"] for i, c in enumerate(text_cols)},
    }
