"""Jobs over fetched pages, checked against an independent reading of the same pages with
regular expressions and plain Python (the markup of these tables is regular)."""

from __future__ import annotations

import html
import re

from chartlake.functions.text import WHITESPACE
from chartlake.plans import bronze, gold, history
from chartlake.sources.tables import Tables
from tests.conftest import data_root

CHART_CLASSES = ["nam", "sta", "max", "ent", "reg", "typ", "des"]
CHART_FIELDS = ["name", "period_covered", "max_pos", "num_entries", "region", "type", "description"]
ALBUM_CLASSES = ["pos", "aat", "att", "ayr", "ach"]

_TABLE = r'<table class="([^"]*)">(.*?)</table>'
_TR = re.compile(r"<tr\b[^>]*>(.*?)</tr>", re.S)
_TD = re.compile(r'<td class="([^"]*)">(.*?)</td>', re.S)
_TAG = re.compile(r"<[^>]+>")


def _rows(page: str, table_class: str, classes: list[str], first_only: bool) -> list[list[str | None]]:
    out = []
    for cls, body in re.findall(_TABLE, page or "", re.S):
        if table_class not in cls.split():
            continue
        for tr in _TR.findall(body):
            cells = {}
            for tcls, inner in _TD.findall(tr):
                text = html.unescape(_TAG.sub("", inner)).strip(WHITESPACE)
                for c in tcls.split():
                    cells.setdefault(c, text)
            out.append([cells.get(c) for c in classes])
        if first_only:
            break
    return out


def _usable(rows):
    return [r for r in rows if r["status"] == 200 and r["error"] is None]


def _tables(spark, scale="sf0.01"):
    return Tables(spark, str(data_root() / scale))


def test_chart_rows_rejects_and_catalogue(spark):
    pages = _tables(spark).catalogue_pages
    fetched = _usable(pages.collect())
    expected_rows, expected_rejects = set(), set()
    for p in fetched:
        for i, cells in enumerate(_rows(p["html"], "chartlist", CHART_CLASSES, True)):
            expected_rows.add((p["page_id"], i, *cells))
            if i > 0 and any(c is None for c in cells):
                missing = ",".join(c for c, v in zip(CHART_CLASSES, cells) if v is None)
                expected_rejects.add((p["page_id"], p["run_id"], i, cells[0], missing))
    got_rows = {tuple(r) for r in gold.chart_rows(pages).drop("run_id").collect()}
    assert got_rows == expected_rows
    assert {tuple(r) for r in gold.catalogue_rejects(pages).collect()} == expected_rejects

    newest = max(p["run_id"] for p in pages.collect())
    page = [p for p in fetched if p["run_id"] == newest]
    kept = [c for p in page for i, c in enumerate(_rows(p["html"], "chartlist", CHART_CLASSES, True))
            if i > 0 and all(v is not None for v in c)]
    expected_cat = [(i + 1, *c) for i, c in enumerate(kept)]
    got_cat = [tuple(r) for r in gold.chart_catalogue(pages, newest).orderBy("chart_id").collect()]
    assert got_cat == expected_cat


def test_catalogue_changes(spark):
    pages = _tables(spark).catalogue_pages
    records = {}
    for p in _usable(pages.collect()):
        seen = {}
        for i, cells in enumerate(_rows(p["html"], "chartlist", CHART_CLASSES, True)):
            if i == 0 or any(v is None for v in cells):
                continue
            seen.setdefault(cells[0], cells[1:])
        for name, fields in seen.items():
            records.setdefault(name, []).append((p["run_id"], p["page_id"], fields))
    expected = set()
    for name, recs in records.items():
        recs.sort()
        prev = None
        for run, _, fields in recs:
            if prev is None:
                expected.add((name, run, None, ""))
            else:
                changed = [f for f, a, b in zip(CHART_FIELDS[1:], fields, prev[2]) if a != b]
                if changed:
                    expected.add((name, run, prev[0], ",".join(changed)))
            prev = (run, None, fields)
    got = {tuple(r) for r in history.catalogue_changes(pages).collect()}
    assert got == expected


def test_lenient_landing_and_quarantine(spark):
    t = _tables(spark)
    pages = t.album_pages
    newest = bronze.newest_run(pages)
    expected_rows, expected_quarantine = set(), set()
    for p in _usable(pages.where(f"run_id = '{newest}'").collect()):
        for i, cells in enumerate(_rows(p["html"], "albumlist", ALBUM_CLASSES, False)):
            if i == 0:
                continue
            if any(c is None for c in cells):
                missing = ",".join(c for c, v in zip(ALBUM_CLASSES, cells) if v is None)
                expected_quarantine.add((p["page_id"], i, missing))
            else:
                expected_rows.add((newest, p["page_id"], i, *cells))
    raw = bronze.album_rows(pages.where(f"run_id = '{newest}'"))
    rows, quarantine = bronze.bronze_from_rows(raw, newest)
    assert {tuple(r) for r in rows.collect()} == expected_rows
    assert {tuple(r) for r in quarantine.collect()} == expected_quarantine
    report = {(r.page_id, r.row_ord, r.missing) for r in bronze.quarantine_report(pages).where(
        f"run_id = '{newest}'").collect()}
    assert report == expected_quarantine
