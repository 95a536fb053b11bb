"""Tables made for dashboards: one spelling per artist and album, charts compared, totals at every level.

Charts are read from the entry tokens (see ``plans.charts``); tokens that name no chart are left out.
An album is an (artist, title, year) value throughout, compared exactly, null equal to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import casefold, is_year, strip_ws
from chartlake.operators.lookup import lookup
from chartlake.plans.charts import chart_of, newest_catalogue, peak_digits
from chartlake.plans.common import newest_silver
from chartlake.schemas import ORD, SILVER_CELLS
from chartlake.session import materialize, scratch_path
from chartlake.sinks.snapshots import replace_snapshot, snapshot_dir
from chartlake.sinks.sql import scratch_target


def usual_spelling(counted: DataFrame, name: str, within: list[str], into: str) -> DataFrame:
    """Each spelling of ``name`` with the most frequent one that equals it but for case, as ``into``.

    ``counted`` has the rows per spelling in ``n``. Names are compared within equal ``within`` columns;
    ties go to the least spelling by code points. Only distinct spellings are case-folded.
    """
    spellings = counted.groupBy(*within, name).agg(F.sum("n").alias("n")).withColumn("_folded", casefold(name))
    best = spellings.groupBy(*within, "_folded").agg(F.min(F.struct(-F.col("n"), name))[name].alias(into))
    return lookup(spellings, best, [(c, c) for c in [*within, "_folded"]], [into]).select(*within, name, into)


def unify_entries(silver: DataFrame) -> DataFrame:
    """Silver with artists, albums and entries merged that differ only in case or outer white space.

    Artists are the same if their folded names are; albums if artist, year and folded title are. Each is
    shown in its most frequent spelling. Of merged rows the first in source order gives the rank;
    ``merged_rows`` counts them. Rows are first combined per exact spelling, so a frequent artist
    reaches the joins as one row per entry.
    """
    rows = silver.select(*ORD, *[strip_ws(c).alias(c) for c in SILVER_CELLS])
    entry = ["Artista", "Album", "Ano", "Entrada_Parada"]
    spelled = materialize(rows.groupBy(*entry).agg(
        F.min(F.struct(*ORD, "Posicao")).alias("first"), F.count(F.lit(1)).alias("n")), "spellings")
    artists = usual_spelling(spelled, "Artista", [], "artista_")
    spelled = lookup(spelled, artists, [("Artista", "Artista")], ["artista_"])
    albums = usual_spelling(spelled, "Album", ["artista_", "Ano"], "album_")
    spelled = lookup(spelled, albums, [(c, c) for c in ("artista_", "Ano", "Album")], ["album_"])
    return spelled.groupBy(
        F.col("artista_").alias("artista"), F.col("album_").alias("album"), F.col("Ano").alias("ano"),
        F.col("Entrada_Parada").alias("entrada_parada")).agg(
        F.min("first")["Posicao"].alias("posicao"), F.sum("n").alias("merged_rows"))


def chart_overlap(silver: DataFrame) -> DataFrame:
    """For every two charts that share an album: albums on each and on both, and their similarity.

    Each album's charts are collected once (there are a few hundred charts at most) and its pairs are
    counted where they arise, so what is shuffled is one row per pair and task.
    """
    albums = silver.select("Artista", "Album", "Ano", chart_of().alias("chart")).where("chart is not null").groupBy(
        "Artista", "Album", "Ano").agg(F.sort_array(F.collect_set("chart")).alias("charts"))
    albums = materialize(albums.select("charts"), "album-charts")
    sizes = albums.select(F.explode("charts").alias("chart")).groupBy("chart").agg(F.count(F.lit(1)).alias("albums"))
    pairs = albums.select(F.posexplode("charts").alias("at", "chart_a"), "charts").select(
        "chart_a", F.explode(F.slice("charts", F.col("at") + 2, F.size("charts"))).alias("chart_b")).groupBy(
        "chart_a", "chart_b").agg(F.count(F.lit(1)).alias("albums_both"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("chart").alias(f"chart_{side}"), F.col("albums").alias(f"albums_{side}")),
                           f"chart_{side}")
    either = F.col("albums_a") + F.col("albums_b") - F.col("albums_both")
    return pairs.select("chart_a", "chart_b", "albums_a", "albums_b", "albums_both",
                        (F.col("albums_both") / either).alias("similarity"))


def _greater(a: Column, b: Column) -> Column:
    """Whether the number in digits ``a`` exceeds ``b``, however long they are; false if either is null."""
    a, b = (F.ltrim(c, F.lit("0")) for c in (a, b))
    longer = F.length(a) - F.length(b)
    return F.coalesce((longer > 0) | ((longer == 0) & (a > b)), F.lit(False))


def audit_catalogue(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every chart that the catalogue lists or an entry names, with its record and what was scraped for it.

    ``beyond_max`` counts entries whose peak exceeds the record's lowest rank, ``after_end`` those of
    albums released after the chart's last year. Unreadable records count as no bound.
    """
    record = ["period_covered", "max_pos", "num_entries"]
    listed = catalogue.groupBy("name").agg(F.min(F.struct("chart_id", *record)).alias("r")).select(
        "name", F.lit(True).alias("listed"), *[F.col(f"r.{c}").alias(c) for c in record])
    lowest = F.nullif(F.regexp_extract(F.replace("max_pos", F.lit(","), F.lit("")), r"^[0-9]+\z", 0), F.lit(""))
    end = F.nullif(F.regexp_extract("period_covered", r"[0-9]{4}\z", 0), F.lit(""))
    entries = silver.select("Artista", "Album", "Ano", chart_of().alias("name"), peak_digits().alias("peak")).where(
        "name is not null")
    found = entries.join(listed, "name", "left").groupBy("name").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct(F.struct("Artista", "Album", "Ano")).alias("albums"),
        F.count_if(_greater(F.col("peak"), lowest)).alias("beyond_max"),
        F.count_if(is_year("Ano") & _greater(F.col("Ano"), end)).alias("after_end"))
    counts = ["entries", "albums", "beyond_max", "after_end"]
    return listed.join(found, "name", "full").select(
        "name", F.coalesce("listed", F.lit(False)).alias("listed"), *record,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


LEVELS = ["region", "type", "Ano"]


def dashboard_totals(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Entries, charts, albums and artists by region, chart type and year, for every subset of the three.

    ``level`` names the subset; the other columns are null. Distinct counts cannot be added up, so each
    level is counted by itself, from one row per album and chart.
    """
    regions = catalogue.groupBy("name").agg(F.min(F.struct("chart_id", "region", "type")).alias("r")).select(
        "name", "r.region", "r.type")
    rows = silver.select("Artista", "Album", "Ano", chart_of().alias("name")).where("name is not null").groupBy(
        "Artista", "Album", "Ano", "name").agg(F.count(F.lit(1)).alias("n")).join(regions, "name", "left")
    rows = rows.select(*LEVELS, "name", "n", F.struct("Artista", "Album", "Ano").alias("album"),
                       F.struct("Artista").alias("artist"))
    totals = rows.cube(*LEVELS).agg(
        F.grouping_id().alias("without"), F.sum("n").alias("entries"), F.countDistinct("name").alias("charts"),
        F.countDistinct("album").alias("albums"), F.countDistinct("artist").alias("artists")).where("entries > 0")
    names = [F.when(F.col("without").bitwiseAND(4 >> i) == 0, F.lit(name)) for i, name in enumerate(LEVELS)]
    return totals.select(F.concat_ws(",", *names).alias("level"), *LEVELS, "entries", "charts", "albums", "artists")


def run_unify_entries(spark, tables_dir: str) -> DataFrame:
    """The newest complete silver snapshot with one spelling per artist and album."""
    return unify_entries(newest_silver(spark, tables_dir)[1])


def run_chart_overlap(spark, tables_dir: str) -> DataFrame:
    """Albums shared by every two charts in the newest complete silver snapshot."""
    return chart_overlap(newest_silver(spark, tables_dir)[1])


def run_audit_catalogue(spark, tables_dir: str) -> DataFrame:
    """The newest chart catalogue held against the newest complete silver snapshot."""
    return audit_catalogue(newest_silver(spark, tables_dir)[1], newest_catalogue(spark, tables_dir))


def run_dashboard_totals(spark, tables_dir: str, lake_root: str | None = None, sql_target=None) -> DataFrame:
    """Totals of the newest complete silver snapshot at every level, published as a gold snapshot and a SQL table."""
    s, silver = newest_silver(spark, tables_dir)
    lake = lake_root or scratch_path(spark, "lake")
    totals = dashboard_totals(silver, newest_catalogue(spark, tables_dir))
    replace_snapshot(totals, lake, "gold/dashboard_totals", s)
    target = sql_target if sql_target is not None else scratch_target(spark, "dashboards")
    folder = snapshot_dir(lake, "gold/dashboard_totals", s)
    totals = spark.read.schema(totals.schema).parquet(folder)
    target.replace(totals, "dashboard_totals", [(f.name, "INT" if f.dataType.typeName() == "long" else "TEXT")
                                                for f in totals.schema], key=None, folder=folder)
    return totals
