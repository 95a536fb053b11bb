"""Change data and history across snapshots.

Snapshots are ordered by id. Their sequence is a small table (one row per daily run), so
it is numbered with a window over that table alone and broadcast. Comparisons between a
snapshot and its predecessor are a full outer join on (sequence number, key), with the
earlier side shifted by one, so all consecutive pairs are compared in one shuffle.
Keys compare null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQ = "__seq"


def snapshot_sequence(df: DataFrame, col: str = "snapshot_id") -> DataFrame:
    """``(col, __seq)``: the distinct snapshot ids of ``df`` numbered 0.. in id order."""
    ids = df.select(col).distinct()
    return ids.select(col, (F.row_number().over(Window.orderBy(col)) - 1).alias(SEQ))


def with_sequence(df: DataFrame, seq: DataFrame, col: str = "snapshot_id") -> DataFrame:
    """Attach each row's snapshot sequence number (a broadcast join with the small sequence table)."""
    return df.join(F.broadcast(seq), col)


def diff_consecutive(rows: DataFrame, seq: DataFrame, key_cols: Sequence[str],
                     compare_cols: Sequence[str], col: str = "snapshot_id") -> DataFrame:
    """Keys added, removed or changed between each snapshot and its predecessor.

    ``rows`` must hold at most one row per (snapshot, key). Output: ``snapshot_id``,
    ``prev_snapshot_id``, keys, ``change`` ('added', 'removed', 'changed'), the list of
    changed columns, and both sides' compared values (``__new_<c>``, ``__old_<c>``).
    """
    cur = with_sequence(rows, seq, col)
    last = seq.agg(F.max(SEQ).alias("m"))
    new = cur.select(F.col(SEQ), *[F.col(k).alias(f"__k_{k}") for k in key_cols],
                     *[F.col(c).alias(f"__new_{c}") for c in compare_cols], F.lit(True).alias("__in_new"))
    old = cur.join(F.broadcast(last), F.col(SEQ) < F.col("m")).select(
        (F.col(SEQ) + 1).alias(SEQ), *[F.col(k).alias(f"__o_{k}") for k in key_cols],
        *[F.col(c).alias(f"__old_{c}") for c in compare_cols], F.lit(True).alias("__in_old"))
    old = old.withColumnRenamed(SEQ, "__oseq")
    cond = new[SEQ] == old["__oseq"]
    for k in key_cols:
        cond = cond & new[f"__k_{k}"].eqNullSafe(old[f"__o_{k}"])
    joined = new.join(old, cond, "full_outer").where(F.col(SEQ).isNull() | (F.col(SEQ) > 0))
    seq_col = F.coalesce(F.col(SEQ), F.col("__oseq"))
    differs = [(c, ~F.col(f"__new_{c}").eqNullSafe(F.col(f"__old_{c}"))) for c in compare_cols]
    change = (
        F.when(F.col("__in_old").isNull(), F.lit("added"))
        .when(F.col("__in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    changed_cols = F.when(
        F.col("__in_new").isNotNull() & F.col("__in_old").isNotNull(),
        F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in differs]),
    ).otherwise(F.lit(""))
    out = joined.select(
        seq_col.alias(SEQ),
        *[F.when(F.col("__in_new").isNotNull(), F.col(f"__k_{k}")).otherwise(F.col(f"__o_{k}")).alias(k)
          for k in key_cols],
        change.alias("change"), changed_cols.alias("changed_columns"),
        *[F.col(f"__new_{c}") for c in compare_cols], *[F.col(f"__old_{c}") for c in compare_cols],
    )
    out = out.where((F.col("change") != "changed") | (F.col("changed_columns") != ""))
    names = seq.select(F.col(SEQ), F.col(col).alias(col))
    prev = seq.select((F.col(SEQ) + 1).alias(SEQ), F.col(col).alias("prev_" + col))
    return out.join(F.broadcast(names), SEQ).join(F.broadcast(prev), SEQ).drop(SEQ)


def validity_intervals(rows: DataFrame, seq: DataFrame, key_cols: Sequence[str], value_col: str,
                       col: str = "snapshot_id") -> DataFrame:
    """Maximal runs of consecutive snapshots in which a key is present with the same value.

    ``rows`` holds at most one row per (snapshot, key). Gaps-and-islands: a run starts
    where the previous sighting of the key is not the previous snapshot or had another
    value (null equals null). The window per key holds at most one row per snapshot.
    """
    cur = with_sequence(rows, seq, col)
    w = Window.partitionBy(*key_cols).orderBy(SEQ)
    prev_seq = F.lag(SEQ).over(w)
    prev_val = F.lag(value_col).over(w)
    starts = (prev_seq.isNull() | (prev_seq != F.col(SEQ) - 1) | ~prev_val.eqNullSafe(F.col(value_col)))
    flagged = cur.withColumn("__start", starts.cast("int"))
    run = F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    islands = flagged.withColumn("__run", run)
    return islands.groupBy(*key_cols, "__run").agg(
        F.min(col).alias("valid_from"), F.max(col).alias("valid_to"), F.first(value_col).alias(value_col)
    ).drop("__run")
