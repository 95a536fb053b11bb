"""Order over a whole table without a task that sees it whole.

Keys are cut into chunks of ``CHUNK`` consecutive values. Windows run inside a chunk; what
crosses chunk borders is worked out on one row per chunk, and above that on one row per
``CHUNK`` chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Consecutive key values per chunk: enough rows to share a sort, few enough to spread.
CHUNK = 512


def chunk_of(key: Column, size: int = CHUNK) -> Column:
    """The chunk a key falls in; null keys share the lowest chunk."""
    return F.coalesce(F.floor(key / size), F.lit(-(2**53)))


def next_chunk(chunks: DataFrame) -> DataFrame:
    """For distinct ``chunk`` numbers, the next greater one; the last is followed by the first.

    Only one row per ``CHUNK`` ** 2 keys reaches the task that closes the ring.
    """
    chunks = chunks.select("chunk", F.floor(F.col("chunk") / CHUNK).alias("part"))
    inner = chunks.withColumn("after", F.lead("chunk").over(Window.partitionBy("part").orderBy("chunk")))
    everything = Window.orderBy("part")
    parts = chunks.groupBy("part").agg(F.min("chunk").alias("first")).select(
        "part", F.coalesce(
            F.lead("first").over(everything),
            F.first("first").over(everything.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        ).alias("part_after"))
    return inner.join(parts, "part").select("chunk", F.coalesce("after", "part_after").alias("next_chunk"))


def with_next_row(df: DataFrame, key: str, payload: list[str], into: str) -> DataFrame:
    """Add the ``payload`` columns of the row that follows by ascending ``key`` as struct ``into``.

    The last row is followed by the first. Rows with equal keys follow each other by payload;
    null keys come first. The table is shuffled once, by chunk.
    """
    rows = df.withColumn("chunk", chunk_of(F.col(key)))
    order = Window.partitionBy("chunk").orderBy(F.col(key), *payload)
    rows = (rows.withColumn("_here", F.struct(*payload))
            .withColumn("_next", F.lead("_here").over(order))
            .withColumn("_before", F.lag("chunk").over(order)))
    ring = next_chunk(df.select(chunk_of(F.col(key)).alias("chunk")).distinct())
    heads = (rows.filter(F.col("_before").isNull())
             .select(F.col("chunk").alias("next_chunk"), F.col("_here").alias("_head"))
             .join(ring, "next_chunk").select("chunk", "_head"))
    return (rows.join(heads, "chunk")
            .withColumn(into, F.coalesce("_next", "_head"))
            .drop("chunk", "_here", "_next", "_before", "_head"))


def running_total(df: DataFrame, key: str, value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before this one by ascending ``key``.

    Rows with equal keys are taken in an arbitrary but fixed order of their values.
    """
    def before(*by):
        return lambda part: (Window.partitionBy(*part) if part else Window).orderBy(*by).rowsBetween(
            Window.unboundedPreceding, -1)

    rows = df.withColumn("_c1", chunk_of(F.col(key))).withColumn("_c2", F.floor(F.col("_c1") / CHUNK))
    first = rows.groupBy("_c1", "_c2").agg(F.sum(value).alias("_t1"))
    second = first.groupBy("_c2").agg(F.sum("_t1").alias("_t2"))
    first = first.select("_c1", F.sum("_t1").over(before("_c1")(["_c2"])).alias("_b1"))
    second = second.select("_c2", F.sum("_t2").over(before("_c2")([])).alias("_b2"))
    own = F.sum(value).over(before(key, value)(["_c1"]))
    total = F.coalesce(F.col("_own"), F.lit(0)) + F.coalesce("_b1", F.lit(0)) + F.coalesce("_b2", F.lit(0))
    return (rows.withColumn("_own", own).join(first, "_c1").join(second, "_c2")
            .withColumn(into, total.cast("long")).drop("_c1", "_c2", "_own", "_b1", "_b2"))
