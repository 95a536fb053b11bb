"""Exact and approximate distribution statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, group_col: str, value_col: str,
                             percents: Sequence[int]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    The p-th percentile is the smallest value v with at least p% of the group's values <= v.
    Values are first counted per (group, value) with a partial aggregate, so the running
    sum works on a histogram whose size is the number of distinct values, not rows.
    Integer arithmetic (``100 * cumulative >= p * n``) keeps the boundary exact.
    """
    hist = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("__c"))
    w_cum = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(group_col)
    cum = hist.select(
        group_col, value_col,
        F.sum("__c").over(w_cum).alias("__cum"),
        F.sum("__c").over(w_all).alias("__n"),
    )
    aggs = [
        F.min(F.when(F.col("__cum") * 100 >= F.col("__n") * p, F.col(value_col))).alias(f"p{p}")
        for p in percents
    ]
    return cum.groupBy(group_col).agg(*aggs)


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, quantiles: Sequence[float],
                     accuracy: int = 1000) -> DataFrame:
    """One-pass approximate quantiles per group (Greenwald-Khanna via ``percentile_approx``).

    Rank error is at most 1/accuracy of the group's size; returned values occur in the data.
    """
    arr = F.percentile_approx(value_col, list(quantiles), accuracy).alias("__q")
    out = df.groupBy(group_col).agg(arr)
    return out.select(group_col, *[F.col("__q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)])


def approx_distinct(col: str, lg_k: int = 14):
    """Distinct-count estimate from a mergeable HLL sketch (exact for small counts).

    Relative standard error is about 1.04 / sqrt(2^lg_k): 0.8% at 14, 0.4% at 16.
    The sketch skips empty strings, so values get a fixed prefix first: ``''`` is a value
    like any other, and only null is left out.
    """
    tagged = F.concat(F.lit("v"), F.col(col).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("double")
