"""HTML table extraction: goldens for the album and chart tables, and a check of the
distributed extractor against an independent regular-expression reading of real pages."""

from __future__ import annotations

import html
import re

import pandas as pd

from chartlake.functions.text import WHITESPACE
from chartlake.plans import bronze, gold
from chartlake.sources import html as source
from chartlake.sources.html import ALBUM_TABLE, CHART_TABLE, extract_rows, parse_rows
from tests.conftest import data_root

# Invented page markup for the tests.
ALBUM_PAGE = """
<table class="albumlist">
  <tr><th>#</th><th>Artist</th><th>Title</th><th>Year</th><th>Entries</th></tr>
  <tr><td class="pos">1</td><td class="aat"><a href="a.htm">Ava &amp; Bo</a></td>
      <td class="att">&nbsp;Aurora Fria </td><td class="ayr">1971</td>
      <td class="ach"><a href="u.htm">UK</a> 1, US 2</td></tr>
  <tr><td class="odd pos">2</td><td class="aat">Zoë</td>
      <td class="att">Echo</td><td class="ayr">1971</td><td class="ach"></td></tr>
</table>
"""

CHART_PAGE = """
<table class="chartlist">
  <tr><th>Name</th></tr>
  <tr><td class="nam">UK</td><td class="sta">1956-2020</td><td class="max">40</td>
      <td class="ent">1,200</td><td class="reg">Europe</td><td class="typ">Weekly</td>
      <td class="des">Album sales</td></tr>
  <tr><td class="nam">Incomplete</td><td class="sta">1990</td></tr>
  <tr><td class="nam">US</td><td class="sta">1950-2020</td><td class="max">100</td>
      <td class="ent">900</td><td class="reg">America</td><td class="typ">Annual</td>
      <td class="des"></td></tr>
</table>
<table class="chartlist"><tr><td class="nam">Ignored</td></tr></table>
"""


def test_album_page_golden():
    rows = parse_rows(ALBUM_PAGE, ALBUM_TABLE)
    assert rows == [
        [None] * 5,
        ["1", "Ava & Bo", "Aurora Fria", "1971", "UK 1, US 2"],
        ["2", "Zoë", "Echo", "1971", ""],
    ]


def test_no_table_and_missing_cell():
    assert parse_rows("<p>no table</p>", ALBUM_TABLE) == []
    assert parse_rows(None, ALBUM_TABLE) == []
    page = '<table class="albumlist"><tr><th>h</th></tr><tr><td class="pos">3</td></tr></table>'
    assert parse_rows(page, ALBUM_TABLE)[1] == ["3", None, None, None, None]


def test_second_album_table_adds_its_header_as_a_row():
    page = ALBUM_PAGE + '<table class="x albumlist"><tr><th>#</th></tr></table>'
    rows = parse_rows(page, ALBUM_TABLE)
    assert len(rows) == 4 and rows[3] == [None] * 5


def test_first_chart_table_only():
    rows = parse_rows(CHART_PAGE, CHART_TABLE)
    assert [r[0] for r in rows] == [None, "UK", "Incomplete", "US"]


def test_chart_catalogue_drops_incomplete_rows_and_numbers_the_rest(spark):
    pages = spark.createDataFrame(
        pd.DataFrame({"page_id": [1], "run_id": ["r1"], "url": ["u"], "status": [200], "html": [CHART_PAGE],
                      "error": [None], "fetched_at": [pd.Timestamp("2026-11-01")]}))
    got = [tuple(r) for r in gold.chart_catalogue(pages, "r1").orderBy("chart_id").collect()]
    assert got == [
        (1, "UK", "1956-2020", "40", "1,200", "Europe", "Weekly", "Album sales"),
        (2, "US", "1950-2020", "100", "900", "America", "Annual", ""),
    ]
    rejects = gold.catalogue_rejects(pages).collect()
    assert [(r["row_ord"], r["name"], r["missing"]) for r in rejects] == [(2, "Incomplete", "max,ent,reg,typ,des")]


def test_failed_catalogue_fetch_gives_empty_table_with_all_columns(spark):
    pages = spark.createDataFrame(
        pd.DataFrame({"page_id": [1], "run_id": ["r1"], "url": ["u"], "status": [503], "html": ["busy"],
                      "error": [None], "fetched_at": [pd.Timestamp("2026-11-01")]}))
    out = gold.chart_catalogue(pages, "r1")
    assert out.count() == 0 and len(out.columns) == 8


_TR = re.compile(r"<tr\b[^>]*>(.*?)</tr>", re.S)
_TD = re.compile(r'<td class="([^"]*)">(.*?)</td>', re.S)
_TAG = re.compile(r"<[^>]+>")


def _regex_rows(page: str) -> list[list[str | None]]:
    """Independent reading for the tests: regular expressions over the known markup."""
    out = []
    for table in re.findall(r'<table class="[^"]*\balbumlist\b[^"]*">(.*?)</table>', page, re.S):
        for tr in _TR.findall(table):
            cells = {}
            for classes, inner in _TD.findall(tr):
                text = html.unescape(_TAG.sub("", inner)).strip(WHITESPACE)
                for c in classes.split():
                    cells.setdefault(c, text)
            out.append([cells.get(c) for c, _ in ALBUM_TABLE.cells])
    return out


def test_extractor_matches_independent_reading_of_real_pages(spark):
    pages = spark.read.parquet(str(data_root() / "sf0.001" / "album_pages.parquet"))
    got = {(r["page_id"], r["row_ord"]): [r[c] for c in ALBUM_TABLE.columns]
           for r in bronze.album_rows(pages).collect()}
    expected = {}
    for r in bronze.usable(pages).select("page_id", "html").collect():
        for i, cells in enumerate(_regex_rows(r["html"] or "")):
            expected[(r["page_id"], i)] = cells
    assert got == expected
    assert len(got) > 0


def test_extract_rows_keeps_carried_columns(spark):
    df = spark.createDataFrame([(7, "run-a", ALBUM_PAGE)], "page_id long, run_id string, html string")
    rows = extract_rows(df, ALBUM_TABLE, carry=["run_id"]).collect()
    assert [(r["page_id"], r["run_id"], r["row_ord"]) for r in rows] == [(7, "run-a", 0), (7, "run-a", 1), (7, "run-a", 2)]


def test_batches_without_tables_are_fine(spark):
    df = spark.createDataFrame([(1, "<p>none</p>"), (2, None), (3, ALBUM_PAGE)], "page_id long, html string")
    rows = extract_rows(df.repartition(3), ALBUM_TABLE).collect()
    assert sorted((r.page_id, r.row_ord) for r in rows) == [(3, 0), (3, 1), (3, 2)]


def test_a_table_inside_a_cell_does_not_end_the_outer_row():
    cell = "<td class='{}'>{}</td>".format
    inner = "<table><tr><td>x</td></tr></table>"
    page = ("<table class='albumlist'><tr>" + cell("pos", "1") + cell("aat", f"Ava {inner}") + cell("att", "Dawn")
            + cell("ayr", "1971") + cell("ach", "KRV 3") + "</tr><tr>" + cell("pos", "2") + "</tr></table>")
    assert parse_rows(page, ALBUM_TABLE) == [
        ["1", "Ava x", "Dawn", "1971", "KRV 3"], [None] * 5, ["2", None, None, None, None]]


def test_pages_of_one_file_are_parsed_by_many_tasks_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(source, "PAGES_PER_TASK", 10)
    monkeypatch.setattr(source, "PAGES_AT_ONCE", 3)
    page = '<table class="albumlist"><tr><td class="pos">1</td></tr><tr></tr></table>'
    df = spark.createDataFrame([(i, page if i % 2 else None) for i in range(100)], "page_id long, html string").coalesce(1)
    rows = extract_rows(df, ALBUM_TABLE)
    assert rows.rdd.getNumPartitions() == 10
    assert sorted((r["page_id"], r["row_ord"], r["pos"]) for r in rows.collect()) == [
        (i, n, pos) for i in range(1, 100, 2) for n, pos in ((0, "1"), (1, None))]
