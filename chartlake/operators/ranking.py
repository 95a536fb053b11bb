"""Top-k with ties, without a global window over all groups.

``rank`` is SQL ``RANK()`` over a descending score: 1 plus the number of items with a
strictly greater score. An item has rank <= k exactly when its score is at least the k-th
largest score, so: take the k largest scores (a distributed ``TakeOrderedAndProject``),
keep items at or above the smallest of them, and rank the survivors through a table of
their distinct scores, which has at most k rows (so broadcasting it is bounded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(scored: DataFrame, score_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``scored`` whose rank by descending ``score_col`` is at most ``k``, with that rank."""
    if k <= 0:
        return scored.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    top = scored.select(score_col).orderBy(F.col(score_col).desc()).limit(k)
    threshold = top.agg(F.min(score_col).alias("t"))
    survivors = scored.join(F.broadcast(threshold), F.col(score_col) >= F.col("t")).drop("t")
    per_score = survivors.groupBy(score_col).agg(F.count(F.lit(1)).alias("__n"))
    higher = Window.orderBy(F.col(score_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(
        score_col, (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1).cast("int").alias(rank_col))
    return survivors.join(F.broadcast(ranks), score_col)
