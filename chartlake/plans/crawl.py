"""A run that starts by fetching: request every page, keep every answer, then read rows from the answers.

Requests are made by Spark tasks. What comes back, errors included, is written as a page table first, so
each address is requested once and later steps read the same answers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.keys import number_in_order
from chartlake.plans import bronze, gold
from chartlake.schemas import FETCHED_PAGES
from chartlake.session import scratch_path
from chartlake.sinks.snapshots import is_complete_snapshot, read_snapshot, replace_snapshot, write_snapshot
from chartlake.sources.http import fetch_pages
from chartlake.sources.tables import Tables


def new_run_id() -> str:
    """The present time as a run id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def album_manifest(pages: DataFrame) -> DataFrame:
    """``page_ord, list_year, url``: every distinct address of a page table, by year and then address."""
    urls = pages.groupBy("url").agg(F.min("list_year").alias("list_year"))
    return number_in_order(urls, ["list_year", "url"], "page_ord")


def catalogue_manifest(pages: DataFrame) -> DataFrame:
    """``page_ord, list_year, url``: every distinct address of a catalogue page table."""
    urls = pages.select(F.lit(None).cast("int").alias("list_year"), "url").distinct()
    return number_in_order(urls, ["list_year", "url"], "page_ord")


def land_answers(spark: SparkSession, manifest: DataFrame, layer: str, run_id: str, lake: str, transport=None,
                 partitions: int = 8) -> DataFrame:
    """Request every address and land the answers as snapshot ``run_id`` of a layer.

    Answers that an earlier attempt landed are kept, and nothing is requested again.
    """
    if not is_complete_snapshot(spark, lake, layer, run_id):
        write_snapshot(fetch_pages(manifest, run_id, transport, partitions=partitions), lake, layer, run_id)
    return read_snapshot(spark, lake, layer, run_id, FETCHED_PAGES).withColumn("run_id", F.lit(run_id))


def crawl(spark: SparkSession, albums: DataFrame, catalogue: DataFrame, run_id: str, lake: str,
          transport=None, sql_target=None) -> DataFrame:
    """Fetch two manifests and land what they give; return ``kind, url, status, error, rows`` per address.

    Album rows become bronze snapshot ``run_id``; a data row lacking a cell fails the run, with the answers
    kept. Chart rows become ``charts_data``, unless there are none: then the last one stays. Failed
    fetches are reported with their reasons under ``rejects/fetch`` and ``rejects/catalogue``.
    """
    answers = {kind: land_answers(spark, manifest, f"pages/{kind}", run_id, lake, transport)
               for kind, manifest in (("album", albums), ("catalogue", catalogue))}
    landed = bronze.land(spark, answers["album"], run_id, lake, strict=True, sql_target=sql_target, resume=True)
    replace_snapshot(bronze.fetch_rejects(answers["catalogue"]), lake, "rejects/catalogue", run_id)
    charts = gold.complete_charts(gold.chart_rows(answers["catalogue"]))
    counts = {"album": landed.groupBy("page_ord"), "catalogue": charts.groupBy(F.col("page_id").alias("page_ord"))}
    if charts.limit(1).count() > 0:
        served = gold.land_gold(spark, lake, "charts_data", run_id,
                                lambda: gold.chart_catalogue(answers["catalogue"], run_id))
        if sql_target is not None:
            gold.serve_gold(spark, {"charts_data": served}, run_id, lake, sql_target)
    out = None
    for kind, pages in answers.items():
        rows = counts[kind].agg(F.count(F.lit(1)).alias("rows"))
        one = pages.join(rows, pages["page_id"] == rows["page_ord"], "left").select(
            F.lit(kind).alias("kind"), "url", "status", "error", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        out = one if out is None else out.unionAll(one)
    return out


def run_crawl(spark: SparkSession, tables_dir: str, lake_root: str | None = None, run_id: str | None = None,
              transport=None, sql_target=None) -> DataFrame:
    """Request every known album page and the chart catalogue anew, and land the answers as a new run."""
    t = Tables(spark, tables_dir)
    return crawl(spark, album_manifest(t.album_pages), catalogue_manifest(t.catalogue_pages), run_id or new_run_id(),
                 lake_root or scratch_path(spark, "lake"), transport, sql_target)


def run_fetch_pages(spark: SparkSession, tables_dir: str, lake_root: str | None = None, run_id: str | None = None,
                    transport=None) -> DataFrame:
    """Request every known album page over HTTP; return the landed page table, one row per address."""
    return land_answers(spark, album_manifest(Tables(spark, tables_dir).album_pages), "pages/album",
                        run_id or new_run_id(), lake_root or scratch_path(spark, "lake"), transport)
