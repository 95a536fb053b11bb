"""Entry tokens read as (chart, peak position), linked to the chart catalogue.

A raw entry token such as ``' ZQ Indie 12'`` names a chart and the best position the album
reached on it. Parsing strips the token, then splits at the last run of whitespace before
a trailing number: ``chart = 'ZQ Indie'``, ``peak = 12``. A token without a trailing
number (``''``, ``'KRV'``) has a null chart and peak. Chart names are matched exactly to
the catalogue's stripped ``name``.

Of charts listed twice under one name the one with the lowest id counts. Spark broadcasts
the catalogue if it measures small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.text import WHITESPACE, strip_ws
from chartlake.plans.gold import chart_catalogue, chart_rows, complete_charts
from chartlake.sources.tables import Tables

# A chart name, white space, then the position digits at the end of the stripped token.
TOKEN_PATTERN = rf"(?s)^(.*[^{WHITESPACE}])[{WHITESPACE}]+([0-9]+)$"


def chart_of(token_col: str = "Entrada_Parada"):
    """The chart named by a raw entry token, or null when the token does not end in a position."""
    return F.nullif(F.regexp_extract(strip_ws(token_col), TOKEN_PATTERN, 1), F.lit(""))


def peak_digits(token_col: str = "Entrada_Parada"):
    """The digits at the end of a raw entry token, however many, or null."""
    return F.nullif(F.regexp_extract(strip_ws(token_col), TOKEN_PATTERN, 2), F.lit(""))


def peak_of(token_col: str = "Entrada_Parada"):
    """The position at the end of a raw entry token, or null."""
    return peak_digits(token_col).try_cast("bigint")


def parse_entry_tokens(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per distinct raw token: its chart, peak, silver rows and whether the catalogue lists the chart."""
    counted = silver.groupBy(F.col("Entrada_Parada").alias("token")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = counted.select("token", chart_of("token").alias("chart"), peak_of("token").alias("peak"), "rows")
    names = catalogue.select(F.col("name").alias("__name")).distinct()
    joined = parsed.join(names, parsed["chart"] == names["__name"], "left")
    return joined.select("token", "chart", "peak", "rows", F.col("__name").isNotNull().alias("in_catalogue"))


def number_one_albums(silver: DataFrame) -> DataFrame:
    """Per snapshot, albums with at least one entry at position 1, and the charts they topped."""
    tops = silver.where(peak_of() == 1).select(
        "snapshot_id", "Artista", "Album", "Ano", chart_of().alias("chart"))
    out = tops.groupBy("snapshot_id", "Artista", "Album", "Ano").agg(
        F.countDistinct("chart").alias("number_one_charts"),
        F.array_join(F.array_sort(F.collect_set("chart")), ", ").alias("charts"),
    )
    return out


def entries_by_chart_region(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per snapshot, catalogue region and chart type: entry rows, distinct charts and albums.

    Entries whose chart the catalogue does not list fall under a null region and type.
    """
    parsed = silver.select("snapshot_id", "Artista", "Album", "Ano", chart_of().alias("chart"))
    cat = catalogue.groupBy("name").agg(
        F.min_by("region", "chart_id").alias("region"), F.min_by("type", "chart_id").alias("type"))
    joined = parsed.join(cat, parsed["chart"] == cat["name"], "left")
    return joined.groupBy("snapshot_id", "region", "type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("chart").alias("charts"),
        F.countDistinct(F.struct("Artista", "Album", "Ano")).alias("albums"),
    )


def heavy_hitters(silver: DataFrame, min_share: float = 0.005, candidate_share: float = 0.004) -> DataFrame:
    """Raw tokens holding at least ``min_share`` of all rows, with exact row counts.

    Pass 1 finds candidates with Spark's frequent-items sketch (Misra-Gries, at most
    1/candidate_share counters per partition, so memory is bounded whatever the data size);
    every token above ``candidate_share`` is among them. Pass 2 counts only the candidates
    exactly (a filter against a list of at most 1/candidate_share values).
    """
    total = silver.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return silver.select(F.col("Entrada_Parada").alias("token"), F.lit(0).cast("long").alias("rows")).limit(0)
    freq = silver.select("Entrada_Parada").stat.freqItems(["Entrada_Parada"], support=candidate_share).first()[0]
    candidates = [c for c in freq if c is not None]
    counted = silver.where(F.col("Entrada_Parada").isin(candidates)).groupBy(
        F.col("Entrada_Parada").alias("token")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") >= F.lit(min_share * total))


def chart_peak_history(silver: DataFrame) -> DataFrame:
    """Per album and chart: the best (lowest) peak over all silver snapshots, the first snapshot
    that reached it, and how many snapshots list the album on that chart."""
    parsed = silver.select("snapshot_id", "Artista", "Album", "Ano", chart_of().alias("chart"),
                           peak_of().alias("peak")).where(F.col("chart").isNotNull() & F.col("peak").isNotNull())
    out = parsed.groupBy("Artista", "Album", "Ano", "chart").agg(
        F.min(F.struct("peak", "snapshot_id")).alias("__b"), F.countDistinct("snapshot_id").alias("snapshots"))
    return out.select("Artista", "Album", "Ano", "chart", F.col("__b.peak").alias("best_peak"),
                      F.col("__b.snapshot_id").alias("first_reached"), "snapshots")


def catalogue_coverage(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per silver snapshot: entry rows, rows whose token parses to a chart, and rows whose chart
    the catalogue lists, to catch chart names that drift from the catalogue."""
    parsed = silver.select("snapshot_id", chart_of().alias("chart"))
    names = catalogue.select(F.col("name").alias("__name")).distinct()
    joined = parsed.join(names, parsed["chart"] == names["__name"], "left")
    out = joined.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count("chart").alias("parsed"), F.count("__name").alias("listed"))
    return out.withColumn("listed_share", F.round(F.col("listed") / F.col("entries"), 6))


def artist_chart_reach(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per artist: entry rows, distinct charts entered and distinct catalogue regions reached."""
    parsed = silver.select("Artista", chart_of().alias("chart"))
    regions = catalogue.groupBy("name").agg(F.min_by("region", "chart_id").alias("region"))
    joined = parsed.join(regions, parsed["chart"] == regions["name"], "left")
    return joined.groupBy("Artista").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("chart").alias("charts"),
        F.countDistinct("region").alias("regions"))


def chart_region_trend(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogue region and silver snapshot: entry rows and distinct albums, with the
    previous snapshot's figures, to see which regions grow: 0 if the region was absent then,
    null for the first snapshot of all.

    Entries whose chart the catalogue lacks fall under a null region. The window holds one
    row per snapshot.
    """
    parsed = silver.select("snapshot_id", "Artista", "Album", "Ano", chart_of().alias("chart"))
    regions = catalogue.groupBy("name").agg(F.min_by("region", "chart_id").alias("region"))
    joined = parsed.join(regions, parsed["chart"] == regions["name"], "left")
    per = joined.groupBy("region", "snapshot_id").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct(F.struct("Artista", "Album", "Ano")).alias("albums"))
    before = per.select("snapshot_id").distinct().withColumn(
        "__previous", F.lag("snapshot_id").over(Window.orderBy("snapshot_id")))
    previous = per.select(F.col("region").alias("__region"), F.col("snapshot_id").alias("__id"),
                          F.col("entries").alias("__entries"), F.col("albums").alias("__albums"))
    joined = per.join(before, "snapshot_id").join(
        previous, F.col("region").eqNullSafe(F.col("__region")) & (F.col("__previous") == F.col("__id")), "left")

    def known(column: str):
        return F.when(F.col("__previous").isNotNull(), F.coalesce(F.col(column), F.lit(0)))

    return joined.select("region", "snapshot_id", "entries", "albums",
                         known("__entries").alias("prev_entries"), known("__albums").alias("prev_albums"))


def newest_catalogue(spark, tables_dir: str) -> DataFrame:
    """The chart catalogue of the newest fetch that lists any chart.

    A failed fetch, or a page without a chart table, does not hide the one before it.
    """
    pages = Tables(spark, tables_dir).catalogue_pages
    newest = complete_charts(chart_rows(pages)).agg(F.max(F.struct("run_id", "page_id")).alias("n")).first()["n"]
    run_id, page_id = newest or (None, None)
    return chart_catalogue(pages.where(F.col("page_id") == F.lit(page_id)), run_id)


def run_parse_entry_tokens(spark, tables_dir: str) -> DataFrame:
    """Every distinct raw token of all silver rows, parsed, with whether the newest catalogue lists
    its chart.
    """
    return parse_entry_tokens(Tables(spark, tables_dir).silver_entries, newest_catalogue(spark, tables_dir))


def run_number_one_albums(spark, tables_dir: str) -> DataFrame:
    """Albums at position 1 on at least one chart, per silver snapshot."""
    return number_one_albums(Tables(spark, tables_dir).silver_entries)


def run_entries_by_chart_region(spark, tables_dir: str) -> DataFrame:
    """Entry rows per silver snapshot, catalogue region and chart type."""
    return entries_by_chart_region(Tables(spark, tables_dir).silver_entries, newest_catalogue(spark, tables_dir))


def run_heavy_hitter_entries(spark, tables_dir: str) -> DataFrame:
    """Raw tokens holding at least 0.5% of all silver rows."""
    return heavy_hitters(Tables(spark, tables_dir).silver_entries)


def run_chart_peak_history(spark, tables_dir: str) -> DataFrame:
    """Best peak per album and chart over all silver snapshots."""
    return chart_peak_history(Tables(spark, tables_dir).silver_entries)


def run_catalogue_coverage(spark, tables_dir: str) -> DataFrame:
    """Per silver snapshot, how many entry rows name a chart the newest catalogue lists."""
    return catalogue_coverage(Tables(spark, tables_dir).silver_entries, newest_catalogue(spark, tables_dir))


def run_artist_chart_reach(spark, tables_dir: str) -> DataFrame:
    """Charts and regions per artist of the newest complete silver snapshot."""
    from chartlake.plans.common import newest_silver

    return artist_chart_reach(newest_silver(spark, tables_dir)[1], newest_catalogue(spark, tables_dir))


def run_chart_region_trend(spark, tables_dir: str) -> DataFrame:
    """Entry rows and albums per catalogue region across consecutive silver snapshots."""
    return chart_region_trend(Tables(spark, tables_dir).silver_entries, newest_catalogue(spark, tables_dir))
