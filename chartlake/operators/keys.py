"""Dense surrogate keys that follow a total order, without a window over the whole table.

A global ``row_number()`` sends every row to one task; ``monotonically_increasing_id`` leaves gaps.
Here rows are numbered within each value of the first order column (a page, for rows in source
order), and a running sum over the pages' row counts says how many rows come before each page.
That sum is taken in blocks of consecutive page numbers, so no task sees more than one row per page of a
block, or one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.session import materialize

#: Consecutive page numbers whose counts are summed together.
BLOCK = 10_000


def rows_before(df: DataFrame, group: str) -> DataFrame:
    """``__group, __before``: per value of ``group``, the rows of all smaller values (null first).

    Values of other than integer types share one block.
    """
    integral = isinstance(df.schema[group].dataType, (T.LongType, T.IntegerType))
    block = F.floor(F.col("__group") / BLOCK) if integral else F.lit(0)
    sizes = df.groupBy(F.col(group).alias("__group")).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__block", F.coalesce(block, F.lit(-(2**62))))
    earlier = (Window.unboundedPreceding, -1)
    inside = F.sum("__n").over(Window.partitionBy("__block").orderBy("__group").rowsBetween(*earlier))
    blocks = sizes.groupBy("__block").agg(F.sum("__n").alias("__n")).select(
        "__block", F.sum("__n").over(Window.orderBy("__block").rowsBetween(*earlier)).alias("__blocks"))
    return sizes.withColumn("__inside", inside).join(blocks, "__block").select(
        "__group", (F.coalesce("__inside", F.lit(0)) + F.coalesce("__blocks", F.lit(0))).alias("__before"))


def number_in_order(df: DataFrame, order_cols: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ascending ``order_cols`` order (nulls first).

    ``order_cols`` must be a total order over ``df`` (no two rows equal in all of them), otherwise
    the numbering among ties may differ between runs. ``df`` is evaluated once, into a scratch
    table. All rows with the same first order column are numbered by one task.
    """
    page = order_cols[0]
    df = materialize(df, "unnumbered")
    before = rows_before(df, page)
    position = F.row_number().over(Window.partitionBy(page).orderBy(*order_cols))
    numbered = df.withColumn("__position", position)
    numbered = numbered.join(before, numbered[page].eqNullSafe(before["__group"]))
    return numbered.withColumn(id_col, (F.col("__before") + F.col("__position") + F.lit(start - 1)).cast("long")).drop(
        "__position", "__group", "__before")


def continue_numbering(df: DataFrame, order_cols: Sequence[str], id_col: str, after: DataFrame,
                       after_col: str) -> DataFrame:
    """Number ``df`` in order, continuing from the greatest ``after_col`` value of ``after``.

    The greatest existing key is a one-row aggregate; an empty ``after`` starts at 1.
    """
    start_row = after.agg(F.max(after_col).alias("m")).first()
    start = int(start_row["m"] or 0) + 1 if start_row is not None else 1
    return number_in_order(df, order_cols, id_col, start=start)
