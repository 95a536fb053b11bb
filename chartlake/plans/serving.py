"""Loading the layers into SQL serving tables.

* bronze: appended as text to ``albums_bronze`` on every run (history accumulates);
* silver: appended with schema-derived types to ``albums_silver``;
* gold: each of the five tables dropped and recreated, keyed by its first column.

The jobs below load into a Spark SQL database created for the run (``CatalogTarget``);
a ``JdbcTarget`` takes its place for an external database.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.plans.common import newest_bronze, newest_silver
from chartlake.plans.gold import GOLD_TABLES, chart_catalogue, newest_catalogue_run, publish
from chartlake.plans.silver import refine_newest
from chartlake.schemas import BRONZE_CELLS, SILVER_CELLS
from chartlake.session import materialize, scratch_path
from chartlake.sinks.checks import CheckFailed
from chartlake.sinks.sql import append_text, append_typed, row_count, scratch_target
from chartlake.sources.tables import Tables


log = logging.getLogger(__name__)


def run_sql_append_bronze(spark, tables_dir: str, target=None) -> DataFrame:
    """Append the newest complete bronze snapshot twice to the bronze text table; return its contents."""
    target = target or scratch_target(spark, "bronze")
    _, rows = newest_bronze(spark, tables_dir)
    for _ in range(2):
        append_text(target, rows.select(*BRONZE_CELLS), "albums_bronze")
    return target.read("albums_bronze")


def run_sql_append_silver(spark, tables_dir: str, target=None) -> DataFrame:
    """Append silver of the newest complete bronze snapshot to the typed silver table; return its contents.

    A value over 255 characters fails the load before anything is written, so the
    table stays as it was (empty on a first run); the failure is logged.
    """
    target = target or scratch_target(spark, "silver")
    # The rows are read twice, to be measured and to be loaded.
    rows = materialize(refine_newest(spark, tables_dir)[1], "silver")
    cells = rows.select(*SILVER_CELLS)
    target.ensure("albums_silver", [(f.name, "VARCHAR(255)") for f in cells.schema.fields])
    try:
        append_typed(target, cells, "albums_silver")
    except CheckFailed as err:
        log.warning("silver load refused: %s", err)
    return target.read("albums_silver")


def run_sql_replace_gold(spark, tables_dir: str, target=None) -> DataFrame:
    """Load the five gold tables twice by drop-and-replace; report each table's row count."""
    target = target or scratch_target(spark, "gold")
    s, silver = newest_silver(spark, tables_dir)
    pages = Tables(spark, tables_dir).catalogue_pages
    lake = scratch_path(spark, "lake")
    for _ in range(2):
        publish(spark, silver, s, chart_catalogue(pages, newest_catalogue_run(pages)), lake, target)
    # An empty catalogue is never published.
    counts = [(table, row_count(target, table)) for table in GOLD_TABLES if target.exists(table)]
    return spark.createDataFrame(counts, "table_name string, rows bigint").select(
        "table_name", F.col("rows").cast("long"))
