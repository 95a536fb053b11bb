"""Dashboard tables and the lasting star schema against plain counts in memory."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from chartlake.functions.text import WHITESPACE
from chartlake.plans import dashboards, lasting
from chartlake.schemas import CHARTS_DATA, SILVER

#: Made up for the test: spellings, ties, nulls, odd white space, repeated charts, long numbers.
ROWS = [
    ("1", "Zoë", "Dawn", "1971", "KRV 3"), ("2", "ZOË ", " dawn", "1971", "KRV 3"), ("3", "ZOË", "DAWN", "1971", " KRV 7"),
    ("4", "zoë", "Dawn", "1972", "ZQ Top 40 12"), (None, None, None, None, "KRV 1"), ("6", "", "", "", "12"),
    ("7", "Straße", "A", "1980", "ZQ Top 40 " + "9" * 30), ("8", "STRASSE", "a", "1980", "ZQ Top 40 2"),
    ("9", "Straße", "a", "1980", "KRV 10"), ("9", "x", "b", "19801", "KRV 　 0009"), (" 5\u0085", "x", "b", "1981", ""),
    ("1", "x", "b", "1981", "Lost 4"), ("1", "x", "B", "1981", "Lost 4"), ("1", None, None, None, "ZQ Top 40 1"),
]
CHARTS = [(1, "KRV", "1950-1979", "9", "5", "north", "air"), (2, "ZQ Top 40", "1950-", "1,000", "x", None, "sale"),
          (3, "KRV", "1950-1999", "1", "1", "south", "air"), (4, "Idle", None, None, None, "north", "air")]


@pytest.fixture(scope="module")
def silver(spark):
    return spark.createDataFrame([("S1", i // 4, i % 4, 0, *r) for i, r in enumerate(ROWS)], SILVER)


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame([(*c, None) for c in CHARTS], CHARTS_DATA)


def strip(v):
    return None if v is None else v.strip(WHITESPACE)


def fold(v):
    return None if v is None else v.casefold()


def chart(token):
    """(chart, peak digits) of a token, or None."""
    t = token.strip(WHITESPACE)
    name = t.rstrip("0123456789")
    digits = t[len(name):]
    return (name.strip(WHITESPACE), digits) if digits and name and name[-1] in WHITESPACE else None


NAMED = [(r, *chart(r[4])) for r in ROWS if chart(r[4])]


def test_one_spelling_per_artist_and_album(silver):
    rows = [tuple(strip(v) for v in r) for r in ROWS]
    artists, albums, merged = defaultdict(Counter), defaultdict(Counter), defaultdict(list)
    for pos, artist, album, year, entry in rows:
        artists[fold(artist)][artist] += 1
        albums[fold(artist), year, fold(album)][album] += 1
        merged[fold(artist), fold(album), year, entry].append(pos)

    def usual(counts):
        return min(counts, key=lambda v: (-counts[v], v or ""))

    want = {(usual(artists[a]), usual(albums[a, y, t]), y, e, p[0], len(p)) for (a, t, y, e), p in merged.items()}
    got = [tuple(r) for r in dashboards.unify_entries(silver).collect()]
    assert set(got) == want and len(got) == len(want) and sum(r[5] for r in got) == len(ROWS)


def test_catalogue_held_against_entries(silver, catalogue):
    got = {r.name: tuple(r)[1:] for r in dashboards.audit_catalogue(silver, catalogue).collect()}
    assert got == {
        "KRV": (True, "1950-1979", "9", "5", 6, 6, 1, 1), "ZQ Top 40": (True, "1950-", "1,000", "x", 4, 4, 1, 0),
        "Idle": (True, None, None, None, 0, 0, 0, 0), "Lost": (False, None, None, None, 2, 2, 0, 0)}


def test_totals_at_every_level(silver, catalogue):
    home = {"KRV": ("north", "air"), "ZQ Top 40": (None, "sale")}
    want = set()
    for size in range(4):
        for level in itertools.combinations(range(3), size):
            groups = defaultdict(list)
            for r, name, _ in NAMED:
                keys = (*home.get(name, (None, None)), r[3])
                groups[tuple(k if i in level else None for i, k in enumerate(keys))].append((name, r))
            for keys, found in groups.items():
                want.add((",".join(dashboards.LEVELS[i] for i in level), *keys, len(found), len({n for n, _ in found}),
                          len({r[1:4] for _, r in found}), len({r[1] for _, r in found})))
    got = [tuple(r) for r in dashboards.dashboard_totals(silver, catalogue).collect()]
    assert set(got) == want and len(got) == len(want)
    assert dashboards.dashboard_totals(silver.limit(0), catalogue).count() == 0
