"""Gold: the star schema of one silver snapshot, plus the chart catalogue.

Keys are dense (1..N) and follow source order: a dimension value is numbered by the
position of its first silver row in (page_ord, row_ord, tok_ord) order, and fact rows by
(silver order, album key). Numbering uses ``number_in_order`` (positions within a page plus
the rows of earlier pages), never a single-task window over the data.

The fact joins silver to albums on title and artist only (the published convention), so a title
listed under k release years yields k fact rows per silver row; ``match_year=True`` gives
exactly one per silver row.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.dedupe import first_seen
from chartlake.operators.keys import continue_numbering, number_in_order
from chartlake.operators.lookup import lookup
from chartlake.plans.common import newest_silver
from chartlake.schemas import CHARTS_DATA, DIM_ALBUM, DIM_ARTISTA, DIM_PARADA, FACT_ALBUM_PARADA, ORD, PUBLISHED_ALBUMS
from chartlake.session import materialize, scratch_path, scratch_scope
from chartlake.sinks.snapshots import (
    is_complete_snapshot,
    read_snapshot,
    replace_snapshot,
    snapshot_dir,
    write_snapshot,
)
from chartlake.sinks.sql import replace_keyed, scratch_target
from chartlake.sources.html import CHART_TABLE, extract_rows, is_complete, missing_cells
from chartlake.sources.tables import Tables


def dim_artist(silver: DataFrame) -> DataFrame:
    """``artista_id, nome_artista``: one row per distinct artist, numbered by first appearance."""
    first = first_seen(silver, ["Artista"], ORD)
    return number_in_order(first, ORD, "artista_id").select(
        "artista_id", F.col("Artista").alias("nome_artista"))


def dim_album(silver: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per distinct (album, artist, year), numbered by first appearance, with the artist key."""
    first = first_seen(silver, ["Album", "Artista", "Ano"], ORD)
    numbered = number_in_order(first, ORD, "album_id")
    keyed = lookup(numbered, artists, [("Artista", "nome_artista")], ["artista_id"])
    return keyed.select(
        "album_id", F.col("Album").alias("nome_album"), "artista_id",
        F.col("Artista").alias("artista"), F.col("Ano").alias("ano_lancamento"))


def dim_entry(silver: DataFrame) -> DataFrame:
    """``parada_id, entrada_parada``: one key per raw token text (untrimmed; '' is a value)."""
    first = first_seen(silver, ["Entrada_Parada"], ORD)
    return number_in_order(first, ORD, "parada_id").select(
        "parada_id", F.col("Entrada_Parada").alias("entrada_parada"))


def fact_album_entry(silver: DataFrame, albums: DataFrame, entries: DataFrame,
                     match_year: bool = False) -> DataFrame:
    """``fact_id, album_id, parada_id, posicao``: silver rows linked to album and entry keys."""
    pairs = [("Album", "nome_album"), ("Artista", "artista")]
    if match_year:
        pairs.append(("Ano", "ano_lancamento"))
    rows = silver.select(*ORD, "Album", "Artista", "Ano", "Entrada_Parada", "Posicao")
    with_album = lookup(rows, albums, pairs, ["album_id"])
    with_entry = lookup(with_album, entries, [("Entrada_Parada", "entrada_parada")], ["parada_id"])
    numbered = number_in_order(with_entry.select(*ORD, "album_id", "parada_id", "Posicao"),
                               [*ORD, "album_id"], "fact_id")
    return numbered.select("fact_id", "album_id", "parada_id", F.col("Posicao").alias("posicao"))


def star(facts: DataFrame, albums: DataFrame, artists: DataFrame, entries: DataFrame) -> DataFrame:
    """The fact joined to its dimensions by key; a missing key leaves the joined columns null."""
    out = lookup(facts, albums, [("album_id", "album_id")], ["nome_album", "artista_id", "ano_lancamento"])
    out = lookup(out, artists, [("artista_id", "artista_id")], ["nome_artista"])
    out = lookup(out, entries, [("parada_id", "parada_id")], ["entrada_parada"])
    return out.select("fact_id", "album_id", "parada_id", "posicao", "nome_album", "artista_id",
                      "nome_artista", "ano_lancamento", "entrada_parada")


def usable(pages: DataFrame) -> DataFrame:
    """Fetches that can be parsed: status 200 and no connection error."""
    return pages.where((F.col("status") == 200) & F.col("error").isNull())


def chart_rows(catalogue_pages: DataFrame) -> DataFrame:
    """Every row of the first chart table of each usable catalogue fetch, header included (row_ord 0)."""
    return extract_rows(usable(catalogue_pages), CHART_TABLE, carry=["run_id"])


def complete_charts(rows: DataFrame) -> DataFrame:
    """Catalogue data rows with all seven cells; an empty cell counts as present."""
    return rows.where((F.col("row_ord") > 0) & is_complete(CHART_TABLE))


def chart_catalogue(catalogue_pages: DataFrame, run_id: str) -> DataFrame:
    """The keyed chart catalogue of one run's catalogue fetch.

    Header row dropped, rows lacking any of the seven cells dropped (an empty cell counts
    as present), ``chart_id`` 1..N in page order. A failed fetch or a page without a chart
    table gives an empty result with all columns. The catalogue is one page, so the
    numbering window covers that page's rows only.
    """
    rows = chart_rows(catalogue_pages.where(F.col("run_id") == F.lit(run_id)))
    w = Window.orderBy("page_id", "row_ord")
    numbered = complete_charts(rows).withColumn("chart_id", F.row_number().over(w).cast("long"))
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in CHARTS_DATA.fields])


def catalogue_rejects(catalogue_pages: DataFrame) -> DataFrame:
    """Catalogue data rows dropped for lacking a cell, with the classes they lack."""
    rows = chart_rows(catalogue_pages).where(F.col("row_ord") > 0)
    return rows.where(~is_complete(CHART_TABLE)).select(
        "page_id", "run_id", F.col("row_ord").cast("int"), "name",
        missing_cells(CHART_TABLE).alias("missing"))


# ---------------------------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------------------------

GOLD_TABLES = {"dim_artista": DIM_ARTISTA, "dim_album": DIM_ALBUM, "dim_parada": DIM_PARADA,
               "fact_album_parada": FACT_ALBUM_PARADA, "charts_data": CHARTS_DATA}


def newest_catalogue_run(catalogue_pages: DataFrame) -> str | None:
    """The greatest run id of the catalogue fetches, or None when there are none."""
    row = catalogue_pages.agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def run_dim_artist(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Artist dimension of the newest complete silver snapshot, landed as its gold snapshot."""
    s, silver = newest_silver(spark, tables_dir)
    return land_gold(spark, lake_root or scratch_path(spark, "lake"), "dim_artista", s, lambda: dim_artist(silver))


def run_dim_album(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Album dimension of the newest complete silver snapshot, landed as its gold snapshot."""
    s, silver = newest_silver(spark, tables_dir)
    return land_gold(spark, lake_root or scratch_path(spark, "lake"), "dim_album", s,
                     lambda: dim_album(silver, dim_artist(silver)))


def run_dim_entry(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Entry-token dimension of the newest complete silver snapshot, landed as its gold snapshot."""
    s, silver = newest_silver(spark, tables_dir)
    return land_gold(spark, lake_root or scratch_path(spark, "lake"), "dim_parada", s, lambda: dim_entry(silver))


def run_fact_album_entry(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fact rows of the newest complete silver snapshot, matching albums by title and artist; landed with the dimensions."""
    s, silver = newest_silver(spark, tables_dir)
    return land_star(spark, silver, s, lake_root or scratch_path(spark, "lake"))["fact_album_parada"]


def run_fact_album_entry_by_year(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fact rows of the newest complete silver snapshot, matching title, artist and year; landed with the dimensions."""
    s, silver = newest_silver(spark, tables_dir)
    return land_star(spark, silver, s, lake_root or scratch_path(spark, "lake"), match_year=True)["fact_album_parada"]


def run_chart_catalogue(spark, tables_dir: str, run_id: str | None = None, lake_root: str | None = None) -> DataFrame:
    """The keyed chart catalogue of one run (default: the newest), landed as a gold snapshot unless it is empty."""
    pages = Tables(spark, tables_dir).catalogue_pages
    run = run_id or newest_catalogue_run(pages)
    charts = materialize(chart_catalogue(pages, run), "charts")
    if charts.limit(1).count() == 0:
        return charts
    return land_gold(spark, lake_root or scratch_path(spark, "lake"), "charts_data", run, lambda: charts)


def run_extract_chart_rows(spark, tables_dir: str) -> DataFrame:
    """Raw cell rows of the first chart table of every usable catalogue fetch."""
    return chart_rows(Tables(spark, tables_dir).catalogue_pages).drop("run_id")


def run_catalogue_rejects(spark, tables_dir: str) -> DataFrame:
    """Catalogue rows dropped for lacking a cell, with the classes they lack."""
    return catalogue_rejects(Tables(spark, tables_dir).catalogue_pages)


def land_gold(spark, lake_root: str, table: str, snapshot_id: str, build: Callable[[], DataFrame]) -> DataFrame:
    """One gold table of a silver snapshot, read from its snapshot folder, which is built if missing."""
    layer = f"gold/{table}"
    if not is_complete_snapshot(spark, lake_root, layer, snapshot_id):
        with scratch_scope(spark):
            write_snapshot(build(), lake_root, layer, snapshot_id)
    return read_snapshot(spark, lake_root, layer, snapshot_id, GOLD_TABLES[table])


def land_star(spark, silver: DataFrame, snapshot_id: str, lake_root: str, match_year: bool = False) -> dict[str, DataFrame]:
    """The dimensions and the fact of one silver snapshot, by table name.

    Dimensions are written first and read back, so the fact is keyed against exactly the published keys.
    The entry dimension needs no other and is built beside them.
    """
    def land(table: str, build: Callable[[], DataFrame]) -> DataFrame:
        return land_gold(spark, lake_root, table, snapshot_id, build)

    with ThreadPoolExecutor(1) as beside:
        entries = beside.submit(land, "dim_parada", lambda: dim_entry(silver))
        artists = land("dim_artista", lambda: dim_artist(silver))
        albums = land("dim_album", lambda: dim_album(silver, artists))
    entries = entries.result()
    facts = land("fact_album_parada", lambda: fact_album_entry(silver, albums, entries, match_year=match_year))
    return {"dim_artista": artists, "dim_album": albums, "dim_parada": entries, "fact_album_parada": facts}


def serve_gold(spark, tables: dict[str, DataFrame], snapshot_id: str, lake_root: str, target) -> None:
    """Replace the SQL tables by those of a snapshot, each keyed by its first column.

    Text of any length is served whole; columns with values over 255 characters are reported in the
    lake under ``reports/long_text``.
    """
    def serve(table: str) -> list[tuple[str, str, int]]:
        found = replace_keyed(target, tables[table], table, refuse_empty=table == "charts_data", widen_long_text=True,
                              folder=snapshot_dir(lake_root, f"gold/{table}", snapshot_id))
        return [(table, column, length) for column, length in found.items()]

    with ThreadPoolExecutor(len(tables)) as pool:
        long = [row for rows in pool.map(serve, tables) for row in rows]
    report = spark.createDataFrame(long, "table_name string, column_name string, longest int")
    replace_snapshot(report, lake_root, "reports/long_text", snapshot_id)


def publish(spark, silver: DataFrame, snapshot_id: str, catalogue: DataFrame, lake_root: str,
            sql_target=None) -> DataFrame:
    """Build, write and serve the five gold tables of one silver snapshot; return the joined star.

    An empty catalogue is never published (the previous one stays). Publishing a snapshot again
    builds only what is missing.
    """
    def land_charts() -> dict[str, DataFrame]:
        known = is_complete_snapshot(spark, lake_root, "gold/charts_data", snapshot_id)
        if not known and catalogue.limit(1).count() == 0:
            return {}
        return {"charts_data": land_gold(spark, lake_root, "charts_data", snapshot_id, lambda: catalogue)}

    with ThreadPoolExecutor(1) as beside:
        charts = beside.submit(land_charts)
        tables = land_star(spark, silver, snapshot_id, lake_root)
    served = tables | charts.result()
    if sql_target is not None:
        serve_gold(spark, served, snapshot_id, lake_root, sql_target)
    return star(tables["fact_album_parada"], tables["dim_album"], tables["dim_artista"], tables["dim_parada"])


def run_publish_gold(spark, tables_dir: str, lake_root: str | None = None, sql_target=None) -> DataFrame:
    """Publish the star schema of the newest complete silver snapshot and the newest catalogue."""
    s, silver = newest_silver(spark, tables_dir)
    pages = Tables(spark, tables_dir).catalogue_pages
    catalogue = chart_catalogue(pages, newest_catalogue_run(pages))
    target = sql_target if sql_target is not None else scratch_target(spark, "gold")
    return publish(spark, silver, s, catalogue, lake_root or scratch_path(spark, "lake"), target)


def fact_rows_per_artist(silver: DataFrame) -> DataFrame:
    """Per artist of the star built from ``silver``: fact rows, albums and entries, without building it.

    The fact has one row per silver row and release year of its title, so a title with r rows under
    y years gives r * y.
    """
    years = silver.groupBy("Artista", "Album", "Ano").agg(F.count(F.lit(1)).alias("r"))
    titles = years.groupBy("Artista", "Album").agg(F.sum("r").alias("r"), F.count(F.lit(1)).alias("y"))
    albums = titles.groupBy("Artista").agg(F.sum(F.col("r") * F.col("y")).alias("fact_rows"), F.sum("y").alias("albums"))
    entries = silver.select("Artista", "Entrada_Parada").distinct().groupBy("Artista").agg(
        F.count(F.lit(1)).alias("entries"))
    return lookup(albums, entries, [("Artista", "Artista")], ["entries"]).withColumnRenamed("Artista", "nome_artista")


def run_fact_rows_per_artist(spark, tables_dir: str) -> DataFrame:
    """Fact rows, albums and entries per artist, from the star of the newest silver snapshot."""
    return fact_rows_per_artist(newest_silver(spark, tables_dir)[1])


# ---------------------------------------------------------------------------------------------
# Incremental dimensions: keep published keys, append new members with new keys
# ---------------------------------------------------------------------------------------------

def _snapshot_time(snapshot_id: str):
    # The trailing 'Z' is read as the UTC offset, so the instant does not depend on the
    # session time zone.
    return F.to_timestamp(F.lit(snapshot_id), "yyyyMMdd'T'HHmmssX")


def upsert_dim_artist(published: DataFrame, silver: DataFrame) -> DataFrame:
    """Published artist keys plus new artists of ``silver`` numbered after the greatest key.

    New artists are names equal to no published ``artista``; each is numbered by its first
    silver row. A rerun with the same snapshot gives the same rows.
    """
    existing = published.where(F.col("artista_id").isNotNull()).select(
        "artista_id", F.col("artista").alias("nome_artista")).distinct()
    firsts = first_seen(silver, ["Artista"], ORD)
    known = published.select(F.col("artista").alias("__a")).distinct()
    new = firsts.join(known, firsts["Artista"].eqNullSafe(known["__a"]), "left_anti")
    numbered = continue_numbering(new, ORD, "artista_id", published, "artista_id")
    return existing.unionByName(numbered.select("artista_id", F.col("Artista").alias("nome_artista")))


def upsert_dim_album(published: DataFrame, silver: DataFrame, snapshot_id: str) -> DataFrame:
    """Published albums unchanged, plus the snapshot's new (album, artist, year) triples.

    New album keys continue after the greatest ``album_id`` in first-row order. A new
    row's artist key is the smallest key published for that artist; artists without one
    get keys after the greatest ``artista_id``, numbered by the artist's first silver row.
    """
    pub = published.select("album_id", "nome_album", "artista_id", "artista", "ano_lancamento", "published_at")
    triples = first_seen(silver, ["Album", "Artista", "Ano"], ORD)
    cond = (triples["Album"].eqNullSafe(pub["nome_album"]) & triples["Artista"].eqNullSafe(pub["artista"])
            & triples["Ano"].eqNullSafe(pub["ano_lancamento"]))
    new = triples.join(pub, cond, "left_anti")
    new_ids = continue_numbering(new, ORD, "album_id", pub, "album_id")

    known_keys = pub.where(F.col("artista_id").isNotNull()).groupBy("artista").agg(
        F.min("artista_id").alias("artista_id"))
    new_artists = first_seen(silver, ["Artista"], ORD).join(
        new.select("Artista").distinct().withColumnRenamed("Artista", "__na"),
        F.col("Artista").eqNullSafe(F.col("__na"))).drop("__na")
    unkeyed = new_artists.join(known_keys, new_artists["Artista"].eqNullSafe(known_keys["artista"]), "left_anti")
    fresh = continue_numbering(unkeyed, ORD, "artista_id", pub, "artista_id").select("Artista", "artista_id")
    artist_keys = known_keys.select(F.col("artista").alias("Artista"), "artista_id").unionByName(fresh)
    keyed = lookup(new_ids, artist_keys, [("Artista", "Artista")], ["artista_id"])
    added = keyed.select(
        "album_id", F.col("Album").alias("nome_album"), "artista_id", F.col("Artista").alias("artista"),
        F.col("Ano").alias("ano_lancamento"), _snapshot_time(snapshot_id).alias("published_at"))
    return pub.unionByName(added)


def run_upsert_dim_artist(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Published artist keys plus the newest silver snapshot's new artists, rewritten as one folder.

    The merged dimension replaces the folder for snapshot S as a whole, so a rerun with the
    same S leaves the same rows.
    """
    s, silver = newest_silver(spark, tables_dir)
    merged = upsert_dim_artist(Tables(spark, tables_dir).published_albums, silver)
    lake = lake_root or scratch_path(spark, "lake")
    replace_snapshot(merged, lake, "published/dim_artista", s)
    return read_snapshot(spark, lake, "published/dim_artista", s, DIM_ARTISTA)


def run_upsert_dim_album(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Published albums plus the newest silver snapshot's new albums, rewritten as one folder.

    The merged dimension replaces the folder for snapshot S as a whole, so a rerun with the
    same S leaves the same rows.
    """
    s, silver = newest_silver(spark, tables_dir)
    merged = upsert_dim_album(Tables(spark, tables_dir).published_albums, silver, s)
    lake = lake_root or scratch_path(spark, "lake")
    replace_snapshot(merged, lake, "published/dim_album", s)
    return read_snapshot(spark, lake, "published/dim_album", s, PUBLISHED_ALBUMS)
