"""Bronze: album rows extracted from fetched year pages, and reports over landed bronze.

Landing one run: usable fetches (status 200, no connection error) are parsed by the
distributed HTML table function; the first row of each page's album tables is its header
and is dropped; each remaining row's five cells become a bronze row keyed by
(page_ord = page_id, row_ord = 1-based position). A row lacking a cell either fails the run
(``land_bronze``, the strict default) or goes to quarantine (``land_bronze_lenient``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import is_ascii_digits, is_year, list_length
from chartlake.operators.dedupe import keep_first
from chartlake.operators.history import diff_consecutive, snapshot_sequence, validity_intervals
from chartlake.operators.stats import approx_distinct, approx_quantiles, nearest_rank_percentiles
from chartlake.plans.common import newest_bronze
from chartlake.schemas import BRONZE, BRONZE_CELLS, ROW_ORD
from chartlake.session import materialize, scratch_path, scratch_scope
from chartlake.sinks.checks import primary_key_violations
from chartlake.sinks.snapshots import (
    is_complete_snapshot,
    publish_partitions,
    read_snapshot,
    replace_snapshot,
    write_snapshot,
)
from chartlake.sinks.sql import append_text, scratch_target
from chartlake.sources.html import ALBUM_TABLE, extract_rows, is_complete, missing_cells
from chartlake.sources.tables import Tables


BRONZE_COLUMNS = BRONZE.fieldNames()
# Extracted cell column -> bronze column.
CELL_TO_BRONZE = dict(zip(ALBUM_TABLE.columns, BRONZE_CELLS))


class MalformedRow(RuntimeError):
    """A data row of an album page lacks one of its five cells."""

    def __init__(self, message: str, page_id: int, row_ord: int):
        super().__init__(message)
        self.page_id, self.row_ord = page_id, row_ord


def usable(pages: DataFrame) -> DataFrame:
    """Fetches that can be parsed: status 200 and no connection error."""
    return pages.where((F.col("status") == 200) & F.col("error").isNull())


def album_rows(pages: DataFrame) -> DataFrame:
    """Raw rows of every album table of every usable page: page_id, row_ord (header 0), five cells."""
    return extract_rows(usable(pages), ALBUM_TABLE)


def fetch_rejects(pages: DataFrame) -> DataFrame:
    """Fetches that cannot be used, with the reason: the error text, else ``status <n>``."""
    bad = pages.where((F.col("status") != 200) | F.col("error").isNotNull())
    reason = F.coalesce(F.col("error"), F.concat(F.lit("status "), F.col("status").cast("string")))
    return bad.select("page_id", "run_id", "url", "status", reason.alias("reason"))


def _as_bronze(rows: DataFrame, run_id_col) -> DataFrame:
    return rows.select(
        run_id_col.alias("snapshot_id"), F.col("page_id").cast("long").alias("page_ord"),
        F.col("row_ord").cast("int"), *[F.col(src).alias(dst) for src, dst in CELL_TO_BRONZE.items()])


def bronze_from_rows(rows: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, quarantined rows) from raw extracted rows of one run's pages."""
    data = rows.where(F.col("row_ord") > 0)
    complete = is_complete(ALBUM_TABLE)
    bronze = _as_bronze(data.where(complete), F.lit(run_id))
    quarantine = data.where(~complete).select(
        "page_id", F.col("row_ord").cast("int"), missing_cells(ALBUM_TABLE).alias("missing"))
    return bronze, quarantine


def newest_run(pages: DataFrame) -> str:
    """The greatest run id of a page table (run ids are fixed-width UTC times)."""
    return pages.agg(F.max("run_id").alias("r")).first()["r"]


def land(spark, pages: DataFrame, run_id: str, lake_root: str, strict: bool = True,
         sql_target=None, resume: bool = False) -> DataFrame:
    """Land one run's pages as bronze snapshot ``run_id``; return the landed rows.

    A run that has landed before is refused, unless ``resume``: then its snapshot stays as it is and
    only a missing SQL load is made up for. A run stopped before its snapshot was complete is landed
    anew. The SQL table takes each run once.

    Pages are parsed once into a scratch table; the completeness check, the bronze write,
    the rejects and the quarantine all read that table. In strict mode an incomplete row
    fails the run before anything is written. The landed rows are read back from the
    snapshot folder, so the scratch table is removed when the job ends.
    """
    if not (resume and is_complete_snapshot(spark, lake_root, "bronze", run_id)):
        _land_snapshot(spark, pages, run_id, lake_root, strict)
    landed = read_snapshot(spark, lake_root, "bronze", run_id, BRONZE)
    if sql_target is not None:
        append_text(sql_target, landed.select(*BRONZE_CELLS), "albums_bronze", load_id=run_id)
    return landed


def _land_snapshot(spark, pages: DataFrame, run_id: str, lake_root: str, strict: bool) -> None:
    with scratch_scope(spark):
        run_pages = pages.where(F.col("run_id") == F.lit(run_id))
        rows = materialize(album_rows(run_pages), "album-rows")
        bronze, quarantine = bronze_from_rows(rows, run_id)
        if strict:
            bad = quarantine.orderBy("page_id", "row_ord").limit(5).collect()
            if bad:
                first = bad[0]
                raise MalformedRow(
                    f"page {first['page_id']} row {first['row_ord']} lacks cells {first['missing']}"
                    + (f" (and {len(bad) - 1}+ more)" if len(bad) > 1 else ""), first["page_id"], first["row_ord"])
        replace_snapshot(fetch_rejects(run_pages), lake_root, "rejects/fetch", run_id)
        if not strict:
            replace_snapshot(quarantine, lake_root, "rejects/rows", run_id)
        write_snapshot(bronze, lake_root, "bronze", run_id)


def quarantine_report(pages: DataFrame) -> DataFrame:
    """Data rows of usable pages that lack a cell, over all runs, with the page address."""
    rows = album_rows(pages).where(F.col("row_ord") > 0).where(~is_complete(ALBUM_TABLE))
    meta = pages.select("page_id", "run_id", "url")
    return rows.join(meta, "page_id").select(
        "page_id", "run_id", "url", F.col("row_ord").cast("int"), missing_cells(ALBUM_TABLE).alias("missing"))


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per snapshot: rows and the kinds of dirty rows later steps must tolerate."""
    long_value = None
    for c in ["Posicao", "Artista", "Album", "Ano"]:
        term = F.coalesce(F.char_length(c) > 255, F.lit(False))
        long_value = term if long_value is None else long_value | term
    return bronze.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Entradas_nas_Paradas").isNull()).alias("null_lists"),
        F.count_if(F.col("Entradas_nas_Paradas") == "").alias("empty_lists"),
        F.count_if(~is_ascii_digits("Posicao")).alias("odd_rank"),
        F.count_if(~is_year("Ano")).alias("odd_year"),
        F.count_if(long_value).alias("long_values"),
        (F.count(F.lit(1)) - F.countDistinct(F.struct(*BRONZE_COLUMNS))).alias("repeated_rows"),
        F.countDistinct("page_ord").alias("pages"),
    )


def repeated_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows stored two or more times (all columns equal, null equal to null), with their copies."""
    counted = bronze.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("snapshot_id", "page_ord", "row_ord", "copies")


def lengths(bronze: DataFrame) -> DataFrame:
    """Per bronze row with a list, its snapshot and the number of pieces refining makes of it."""
    return bronze.where(F.col("Entradas_nas_Paradas").isNotNull()).select(
        "snapshot_id", list_length("Entradas_nas_Paradas").alias("len"))


def list_length_percentiles(bronze: DataFrame) -> DataFrame:
    """Per snapshot: lists, exact nearest-rank p50/p90/p99 of list length, the longest list and all pieces."""
    ls = lengths(bronze)
    pct = nearest_rank_percentiles(ls, "snapshot_id", "len", [50, 90, 99])
    totals = ls.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("lists"), F.max("len").alias("max_len"), F.sum("len").cast("long").alias("total_tokens"))
    return totals.join(pct, "snapshot_id").select(
        "snapshot_id", "lists", F.col("p50").cast("int"), F.col("p90").cast("int"), F.col("p99").cast("int"),
        F.col("max_len").cast("int"), "total_tokens")


def approx_list_length_quantiles(bronze: DataFrame) -> DataFrame:
    """Per snapshot: one-pass approximate p50/p90/p99 of list length (rank error at most 0.1%)."""
    q = approx_quantiles(lengths(bronze), "snapshot_id", "len", [0.5, 0.9, 0.99])
    return q.select("snapshot_id", *[F.col(c).cast("int") for c in ["p50", "p90", "p99"]])


def approx_distinct_artists(bronze: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per snapshot: estimated number of distinct non-null artist names (HLL, about 0.4% error)."""
    return bronze.groupBy("snapshot_id").agg(approx_distinct("Artista", lg_k).alias("artists"))


def album_page_repeats(bronze_s: DataFrame) -> DataFrame:
    """Albums on two or more pages of one snapshot; repeats of a row count once."""
    rows = bronze_s.distinct()
    digits = F.when(is_ascii_digits("Posicao"), F.col("Posicao"))
    significant = F.regexp_replace(digits, "^0+(?=.)", "")
    best = F.min(F.when(digits.isNotNull(), F.struct(F.length(significant).alias("l"), significant.alias("v"),
                                                     F.col("Posicao").alias("p"))))
    out = rows.groupBy("Artista", "Album", "Ano").agg(
        F.countDistinct("page_ord").alias("pages"), F.count(F.lit(1)).alias("rows"), best.alias("__b"))
    return out.where(F.col("pages") >= 2).select(
        "Artista", "Album", "Ano", "pages", "rows", F.col("__b.p").alias("best_rank"))


def album_rank_history(bronze: DataFrame) -> DataFrame:
    """Validity intervals of each album's page rank across all bronze snapshots."""
    seq = snapshot_sequence(bronze)
    firsts = keep_first(bronze, ["snapshot_id", "Artista", "Album", "Ano"], ROW_ORD, ["Posicao"])
    hist = validity_intervals(firsts.select("snapshot_id", "Artista", "Album", "Ano", "Posicao"),
                              seq, ["Artista", "Album", "Ano"], "Posicao")
    return hist.select("Artista", "Album", "Ano", "valid_from", "valid_to", F.col("Posicao").alias("rank"))


def bronze_snapshot_diff(bronze: DataFrame) -> DataFrame:
    """Rows added, removed or changed between consecutive bronze snapshots, keyed by page and row."""
    rows = bronze.distinct()
    seq = snapshot_sequence(rows)
    diff = diff_consecutive(rows, seq, ROW_ORD, BRONZE_CELLS)
    return diff.select("snapshot_id", "prev_snapshot_id", "page_ord", "row_ord", "change", "changed_columns")


def page_row_drift(bronze: DataFrame, min_change: float = 0.2) -> DataFrame:
    """Pages whose distinct row count changed by at least ``min_change`` (relative) from the
    previous bronze snapshot; a page missing from the later snapshot counts as 0 rows, so
    partial scrapes show up with a share of 1.0. Pages new in the later snapshot have no
    previous count and are left to the snapshot diff."""
    seq = snapshot_sequence(bronze)
    last = seq.agg(F.max("__seq").alias("__last"))
    counts = bronze.distinct().groupBy("snapshot_id", "page_ord").agg(F.count(F.lit(1)).alias("rows"))
    cur = counts.join(F.broadcast(seq), "snapshot_id")
    prev = (cur.join(F.broadcast(last), F.col("__seq") < F.col("__last"))
            .select((F.col("__seq") + 1).alias("__seq"), "page_ord", F.col("rows").alias("prev_rows")))
    both = prev.join(cur.select("__seq", "page_ord", "rows"), ["__seq", "page_ord"], "left")
    both = both.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    names = seq.select("__seq", "snapshot_id")
    prev_names = seq.select((F.col("__seq") + 1).alias("__seq"), F.col("snapshot_id").alias("prev_snapshot_id"))
    share = F.abs(F.col("rows") - F.col("prev_rows")) / F.col("prev_rows")
    out = both.join(F.broadcast(names), "__seq").join(F.broadcast(prev_names), "__seq")
    return out.where(share >= min_change).select(
        "snapshot_id", "prev_snapshot_id", "page_ord", "rows", "prev_rows", F.round(share, 6).alias("change_share"))


def late_landed_pages(pages: DataFrame, hours: float = 6) -> DataFrame:
    """Fetches that landed more than ``hours`` after they were fetched, with the delay in seconds."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    limit = int(hours * 3600 * 1_000_000)
    return pages.where(delay > limit).select(
        "page_id", "run_id", "url", "status", F.floor(delay / 1_000_000).cast("long").alias("delay_seconds"))


def fetch_status_by_run(pages: DataFrame, hours: float = 6) -> DataFrame:
    """Per run: fetches by outcome (ok, 404, 5xx, connection error, other), late landings, distinct
    addresses.
    """
    ok = (F.col("status") == 200) & F.col("error").isNull()
    not_found = F.col("status") == 404
    server = F.col("status").between(500, 599)
    conn = F.col("error").isNotNull()
    late = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) > int(hours * 3600 * 1_000_000)
    return pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok).alias("ok"),
        F.count_if(not_found).alias("not_found"),
        F.count_if(server).alias("server_error"),
        F.count_if(conn).alias("connection_error"),
        F.count_if(~(ok | not_found | server | conn)).alias("other"),
        F.count_if(late).alias("late"),
        F.countDistinct("url").alias("distinct_urls"),
    )


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Per address, its most recent successful fetch (ties to the greatest page id)."""
    best = F.max(F.struct("fetched_at", "page_id", "run_id")).alias("__b")
    return usable(pages).groupBy("url").agg(best).select(
        "url", "__b.page_id", "__b.run_id", "__b.fetched_at")


# ---------------------------------------------------------------------------------------------
# Runners over a tables folder
# ---------------------------------------------------------------------------------------------

def run_extract_album_rows(spark, tables_dir: str) -> DataFrame:
    """Raw cell rows of every album table of every usable page, header rows included."""
    return album_rows(Tables(spark, tables_dir).album_pages)


def run_land_bronze(spark, tables_dir: str, run_id: str | None = None, lake_root: str | None = None,
                    sql_target=None) -> DataFrame:
    """Land one run (default: the newest) as bronze, failing on a malformed row; also loads the
    bronze SQL table.
    """
    pages = Tables(spark, tables_dir).album_pages
    r = run_id or newest_run(pages)
    target = sql_target if sql_target is not None else scratch_target(spark, "bronze")
    return land(spark, pages, r, lake_root or scratch_path(spark, "lake"), strict=True, sql_target=target)


def run_land_bronze_lenient(spark, tables_dir: str, run_id: str | None = None,
                            lake_root: str | None = None) -> DataFrame:
    """Land one run (default: the newest) as bronze, quarantining rows that lack a cell."""
    pages = Tables(spark, tables_dir).album_pages
    r = run_id or newest_run(pages)
    return land(spark, pages, r, lake_root or scratch_path(spark, "lake"), strict=False)


def run_page_fetch_rejects(spark, tables_dir: str) -> DataFrame:
    """Fetches that cannot be used, with the reason."""
    return fetch_rejects(Tables(spark, tables_dir).album_pages)


def run_late_landed_pages(spark, tables_dir: str, hours: float = 6) -> DataFrame:
    """Fetches that landed more than six hours late."""
    return late_landed_pages(Tables(spark, tables_dir).album_pages, hours)


def run_page_fetch_status_by_run(spark, tables_dir: str, hours: float = 6) -> DataFrame:
    """Fetch outcomes per run."""
    return fetch_status_by_run(Tables(spark, tables_dir).album_pages, hours)


def run_latest_page_per_url(spark, tables_dir: str) -> DataFrame:
    """The newest successful fetch of every address."""
    return latest_page_per_url(Tables(spark, tables_dir).album_pages)


def run_bronze_quality_report(spark, tables_dir: str) -> DataFrame:
    """Dirty-row counts per bronze snapshot."""
    return quality_report(Tables(spark, tables_dir).bronze_albums)


def run_bronze_repeated_rows(spark, tables_dir: str) -> DataFrame:
    """Bronze rows landed more than once within a snapshot."""
    return repeated_rows(Tables(spark, tables_dir).bronze_albums)


def run_dedupe_bronze(spark, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Exact distinct bronze rows, written back as one folder per snapshot (rerun-safe)."""
    rows = Tables(spark, tables_dir).bronze_albums.distinct()
    lake = lake_root or scratch_path(spark, "lake")
    staging = scratch_path(spark, "dedupe")
    rows.write.partitionBy("snapshot_id").parquet(staging)
    publish_partitions(spark, staging, lake, "bronze")
    return spark.read.schema(BRONZE).parquet(f"{lake.rstrip('/')}/bronze").select(*BRONZE_COLUMNS)


def run_check_primary_key(spark, tables_dir: str) -> DataFrame:
    """Bronze keys (snapshot, page, row) that repeat or have a null part."""
    return primary_key_violations(Tables(spark, tables_dir).bronze_albums, ["snapshot_id", "page_ord", "row_ord"])


def run_list_length_percentiles(spark, tables_dir: str) -> DataFrame:
    """Exact list-length distribution per bronze snapshot."""
    return list_length_percentiles(Tables(spark, tables_dir).bronze_albums)


def run_approx_list_length_quantiles(spark, tables_dir: str) -> DataFrame:
    """Approximate list-length quantiles per bronze snapshot."""
    return approx_list_length_quantiles(Tables(spark, tables_dir).bronze_albums)


def run_approx_distinct_artists_per_snapshot(spark, tables_dir: str) -> DataFrame:
    """Approximate distinct artists per bronze snapshot."""
    return approx_distinct_artists(Tables(spark, tables_dir).bronze_albums)


def run_album_page_repeats(spark, tables_dir: str) -> DataFrame:
    """Albums listed on several pages of the newest complete bronze snapshot."""
    return album_page_repeats(newest_bronze(spark, tables_dir)[1])


def run_album_rank_history(spark, tables_dir: str) -> DataFrame:
    """Validity intervals of each album's page rank across all bronze snapshots."""
    return album_rank_history(Tables(spark, tables_dir).bronze_albums)


def run_bronze_snapshot_diff(spark, tables_dir: str) -> DataFrame:
    """Change data between consecutive bronze snapshots."""
    return bronze_snapshot_diff(Tables(spark, tables_dir).bronze_albums)


def run_quarantine_report(spark, tables_dir: str) -> DataFrame:
    """Data rows of usable pages that lack a cell, over all runs."""
    return quarantine_report(Tables(spark, tables_dir).album_pages)


def run_page_row_drift(spark, tables_dir: str) -> DataFrame:
    """Pages whose row count changed or vanished between consecutive bronze snapshots."""
    return page_row_drift(Tables(spark, tables_dir).bronze_albums)
