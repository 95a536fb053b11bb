"""Jobs without a SQL statement: checked against brute force, exact results or round trips."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartlake.plans import bronze, charts, gold, history, reports
from chartlake.plans.common import newest_silver
from chartlake.session import checkpoint_root
from chartlake.sources.http import fetch_pages, url_manifest
from chartlake.sources.tables import Tables
from tests.conftest import data_root, duck

# Invented year page: header, two rows, then a second header-only album table.
GOOD = ('<table class="albumlist"><tr><th>#</th></tr>'
        '<tr><td class="pos">1</td><td class="aat">A</td><td class="att">T</td><td class="ayr">1990</td>'
        '<td class="ach">X 1, Y 2</td></tr>'
        '<tr><td class="pos">2</td><td class="aat">B</td><td class="att">U</td><td class="ayr">1991</td>'
        '<td class="ach"></td></tr></table>')
BAD = GOOD + '<table class="albumlist"><tr><th>#</th></tr></table>'


def _pages(spark, rows):
    pdf = pd.DataFrame(rows, columns=["page_id", "run_id", "url", "list_year", "status", "html", "error"])
    pdf["fetched_at"] = pd.Timestamp("2026-11-01 02:00:00")
    pdf["landed_at"] = pd.Timestamp("2026-11-01 03:00:00")
    return spark.createDataFrame(pdf, "page_id long, run_id string, url string, list_year int, status int, "
                                      "html string, error string, fetched_at timestamp, landed_at timestamp")


def test_land_bronze_strict_fails_naming_page_and_row(spark):
    pages = _pages(spark, [(1, "R", "u1", 1990, 200, GOOD, None), (2, "R", "u2", 1991, 200, BAD, None)])
    lake = tempfile.mkdtemp(dir="/tmp")
    with pytest.raises(bronze.MalformedRow, match="page 2 row 3"):
        bronze.land(spark, pages, "R", lake, strict=True)
    from chartlake.sinks.snapshots import path_exists, snapshot_dir

    assert not path_exists(spark, snapshot_dir(lake, "bronze", "R"))


def test_land_bronze_lenient_quarantines_and_keeps_row_numbers(spark):
    pages = _pages(spark, [(1, "R", "u1", 1990, 200, GOOD, None), (2, "R", "u2", 1991, 200, BAD, None),
                           (3, "R", "u3", 1992, 404, "nope", None), (4, "R", "u4", 1993, 0, None, "SSLError: x")])
    lake = tempfile.mkdtemp(dir="/tmp")
    landed = bronze.land(spark, pages, "R", lake, strict=False)
    got = sorted((r.page_ord, r.row_ord, r.Artista, r.Entradas_nas_Paradas) for r in landed.collect())
    assert got == [(1, 1, "A", "X 1, Y 2"), (1, 2, "B", ""), (2, 1, "A", "X 1, Y 2"), (2, 2, "B", "")]
    from chartlake.sinks.snapshots import read_snapshot
    from pyspark.sql import types as T

    q = read_snapshot(spark, lake, "rejects/rows", "R",
                      T.StructType.fromJson({"type": "struct", "fields": [
                          {"name": "page_id", "type": "long", "nullable": True, "metadata": {}},
                          {"name": "row_ord", "type": "integer", "nullable": True, "metadata": {}},
                          {"name": "missing", "type": "string", "nullable": True, "metadata": {}}]}))
    assert [tuple(r) for r in q.collect()] == [(2, 3, "pos,aat,att,ayr,ach")]
    rejects = bronze.fetch_rejects(pages).collect()
    assert sorted((r.page_id, r.reason) for r in rejects) == [(3, "status 404"), (4, "SSLError: x")]


def test_strict_and_lenient_agree_on_a_run_without_malformed_rows(spark):
    pages = Tables(spark, str(data_root() / "sf0.01")).album_pages
    rows = bronze.album_rows(pages)
    bad_runs = {r.run_id for r in rows.where("row_ord > 0 AND pos IS NULL").join(
        pages.select("page_id", "run_id"), "page_id").select("run_id").distinct().collect()}
    clean = [r.run_id for r in pages.select("run_id").distinct().collect() if r.run_id not in bad_runs]
    if not clean:
        pytest.skip("every run holds a malformed row")
    run = sorted(clean)[-1]
    strict = bronze.land(spark, pages, run, tempfile.mkdtemp(dir="/tmp"), strict=True)
    lenient = bronze.land(spark, pages, run, tempfile.mkdtemp(dir="/tmp"), strict=False)
    assert sorted(map(tuple, strict.collect()), key=repr) == sorted(map(tuple, lenient.collect()), key=repr)


def test_approximate_reports_are_within_bounds(spark):
    tables = str(data_root() / "sf0.01")
    t = Tables(spark, tables)
    exact_artists = {r.snapshot_id: r.n for r in t.bronze_albums.groupBy("snapshot_id").agg(
        F.countDistinct("Artista").alias("n")).collect()}
    for r in bronze.run_approx_distinct_artists_per_snapshot(spark, tables).collect():
        assert abs(r.artists - exact_artists[r.snapshot_id]) <= 0.02 * exact_artists[r.snapshot_id]
    s_rows = newest_silver(spark, tables)[1]
    exact_entries = {r.Ano: r.n for r in s_rows.groupBy("Ano").agg(F.countDistinct("Entrada_Parada").alias("n")).collect()}
    approx = {r.Ano: r.distinct_entries for r in reports.run_approx_distinct_entries_per_year(spark, tables).collect()}
    assert set(approx) == set(exact_entries)
    close = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact_entries.items())
    assert close >= 0.95 * len(exact_entries)
    exact = {r.snapshot_id: (r.p50, r.p90, r.p99, r.lists) for r in bronze.run_list_length_percentiles(spark, tables).collect()}
    lengths = bronze.lengths(t.bronze_albums)
    for r in bronze.run_approx_list_length_quantiles(spark, tables).collect():
        n = exact[r.snapshot_id][3]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = lengths.where((F.col("snapshot_id") == r.snapshot_id) & (F.col("len") < v)).count()
            at_or_below = lengths.where((F.col("snapshot_id") == r.snapshot_id) & (F.col("len") <= v)).count()
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_hitters_equal_exact_shares(spark):
    tables = str(data_root() / "sf0.01")
    con = duck(tables)
    n = con.execute("SELECT count(*) FROM silver_entries").fetchone()[0]
    exact = dict(con.execute("SELECT Entrada_Parada, count(*) FROM silver_entries GROUP BY 1").fetchall())
    got = {r.token: r.rows for r in charts.run_heavy_hitter_entries(spark, tables).collect()}
    assert {k for k, v in exact.items() if v >= 0.005 * n} <= set(got)
    assert all(exact[k] >= 0.004 * n and exact[k] == v for k, v in got.items())


def test_history_fold_equals_one_pass(spark):
    tables = str(data_root() / "odd")
    s = Tables(spark, tables).silver_entries
    ids = sorted(r.snapshot_id for r in s.select("snapshot_id").distinct().collect())
    hist = history.entry_history(s.where(F.col("snapshot_id") == ids[0]))
    for sid in ids[1:] + ids[-1:]:  # the last snapshot is merged twice
        hist = history.merge_snapshot(hist, s.where(F.col("snapshot_id") == sid))
    one_pass = history.entry_history(s)
    assert sorted(map(tuple, hist.collect()), key=repr) == sorted(map(tuple, one_pass.collect()), key=repr)


def test_entry_token_parsing(spark):
    # Made-up tokens covering the shapes of the entry lists.
    rows = [(" ZQ Indie 12",), ("KRV 3",), ("",), ("KRV",), ("  HB 1 ",)]
    silver_df = spark.createDataFrame(rows, "Entrada_Parada string").withColumn("snapshot_id", F.lit("s"))
    cat = spark.createDataFrame([("KRV",), ("HB",)], "name string")
    got = {r.token: (r.chart, r.peak, r.in_catalogue) for r in charts.parse_entry_tokens(silver_df, cat).collect()}
    assert got == {" ZQ Indie 12": ("ZQ Indie", 12, False), "KRV 3": ("KRV", 3, True), "": (None, None, False),
                   "KRV": (None, None, False), "  HB 1 ": ("HB", 1, True)}


class FakeTransport:
    """Answers made up for the test: one page, one 404, one TLS failure, one crash."""

    def __call__(self, url):
        if url.endswith("ay1951.htm"):
            return 404, "missing", None
        if url.endswith("ay1952.htm"):
            return 0, None, "SSLError: certificate verify failed"
        if url.endswith("ay1953.htm"):
            raise ConnectionError("reset")
        return 200, GOOD, None


def test_fetch_pages_keeps_every_url(spark):
    manifest = url_manifest(spark, "https://example.test/charts", 1950, 1953)
    urls = [r.url for r in manifest.orderBy("page_ord").collect()]
    assert urls[0].endswith("/da1950.htm") and urls[1].endswith("/ay1951.htm")
    pages = fetch_pages(manifest, "R", FakeTransport(), partitions=2).collect()
    got = sorted((r.page_id, r.status, r.error) for r in pages)
    assert got == [(1950, 200, None), (1951, 404, None), (1952, 0, "SSLError: certificate verify failed"),
                   (1953, 0, "ConnectionError: reset")]


def test_artist_chart_reach(spark):
    # Made-up entries and catalogue rows.
    silver_df = spark.createDataFrame(
        [("A", " KRV 3"), ("A", "KRV 1"), ("A", "HB 2"), ("A", ""), ("B", "ZZ 4"), (None, "HB 9")],
        "Artista string, Entrada_Parada string")
    cat = spark.createDataFrame([(1, "KRV", "Europe"), (2, "HB", "Asia")], "chart_id long, name string, region string")
    got = {r.Artista: (r.entries, r.charts, r.regions) for r in charts.artist_chart_reach(silver_df, cat).collect()}
    assert got == {"A": (4, 2, 2), "B": (1, 1, 0), None: (1, 1, 1)}


def test_publish_removes_its_scratch_and_stays_readable(spark):
    root = checkpoint_root(spark).removeprefix("file:") + "/chartlake"
    before = set(os.listdir(root)) if os.path.exists(root) else set()
    tables = str(data_root() / "sf0.001")
    star = gold.run_publish_gold(spark, tables, lake_root=tempfile.mkdtemp(dir="/tmp"))
    after = set(os.listdir(root))
    assert not any(name.startswith("ordered-") for name in after - before)
    assert star.count() > 0


def test_landing_a_run_whose_fetches_all_failed_keeps_the_schema(spark):
    pages = _pages(spark, [(1, "R", "u1", 1990, 404, "gone", None), (2, "R", "u2", 1991, 0, None, "SSLError: x")])
    lake = tempfile.mkdtemp(dir="/tmp")
    landed = bronze.land(spark, pages, "R", lake, strict=True)
    assert landed.count() == 0
    assert landed.columns == ["snapshot_id", "page_ord", "row_ord", "Posicao", "Artista", "Album", "Ano",
                              "Entradas_nas_Paradas"]


def test_chart_region_trend(spark):
    # Made-up entries of two snapshots and a two-chart catalogue.
    rows = [("s1", "A", "X", "1971", "KRV 3"), ("s1", "B", "Y", "1972", "HB 1"), ("s2", "A", "X", "1971", "KRV 1"),
            ("s2", "A", "X", "1971", " KRV 2"), ("s2", "C", "Z", None, "QQ 9")]
    silver_df = spark.createDataFrame(rows, "snapshot_id string, Artista string, Album string, Ano string, "
                                            "Entrada_Parada string")
    cat = spark.createDataFrame([(1, "KRV", "Europe"), (2, "HB", "Asia")], "chart_id long, name string, region string")
    got = sorted((tuple(r) for r in charts.chart_region_trend(silver_df, cat).collect()), key=repr)
    assert got == sorted([("Asia", "s1", 1, 1, None, None), ("Europe", "s1", 1, 1, None, None),
                          ("Europe", "s2", 2, 1, 1, 1), (None, "s2", 1, 1, 0, 0)], key=repr)


def test_history_fold_is_rerun_safe(spark):
    silver_rows_all = Tables(spark, str(data_root() / "sf0.001")).silver_entries
    lake = tempfile.mkdtemp(dir="/tmp")
    first = sorted(map(tuple, history.fold_history(spark, silver_rows_all, lake).collect()), key=repr)
    again = sorted(map(tuple, history.fold_history(spark, silver_rows_all, lake).collect()), key=repr)
    assert first == again
    assert first == sorted(map(tuple, history.entry_history(silver_rows_all).collect()), key=repr)
