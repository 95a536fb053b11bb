"""Operators checked against brute-force Python on small tables built here."""

from __future__ import annotations

import random

import pytest

from chartlake.functions.text import WHITESPACE, list_length, strip_ws
from chartlake.operators.keys import number_in_order
from chartlake.operators.ranking import top_k_with_ties
from chartlake.operators.stats import nearest_rank_percentiles
from chartlake.plans import reports
from tests.conftest import data_root


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_number_in_order_is_dense_and_ordered(spark, partitions):
    rng = random.Random(partitions)
    keys = rng.sample(range(100_000), 500)
    rows = [(k // 100, k % 100, f"v{k}") for k in keys]
    df = spark.createDataFrame(rows, "a long, b int, v string").repartition(partitions)
    numbered = number_in_order(df, ["a", "b"], "id")
    got = sorted((r.id, r.a, r.b) for r in numbered.collect())
    expected = [(i + 1, a, b) for i, (a, b, _) in enumerate(sorted(rows))]
    assert got == expected


def test_number_in_order_start_and_empty(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    got = number_in_order(df, ["k"], "id", start=11)
    assert [r.id for r in got.orderBy("k").collect()] == [11, 12, 13]
    assert number_in_order(df.limit(0), ["k"], "id").count() == 0


def test_top_k_with_ties(spark):
    scores = {"a": 9, "b": 7, "c": 7, "d": 7, "e": 5, "f": 1}
    df = spark.createDataFrame(list(scores.items()), "item string, score long")
    got = sorted((r.item, r.rank) for r in top_k_with_ties(df, "score", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 2)]
    got5 = sorted((r.item, r.rank) for r in top_k_with_ties(df, "score", 5).collect())
    assert got5 == [("a", 1), ("b", 2), ("c", 2), ("d", 2), ("e", 5)]


def test_nearest_rank_percentiles(spark):
    rng = random.Random(7)
    rows = [("g1", rng.randint(1, 40)) for _ in range(997)] + [("g2", 5)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.p50, r.p90, r.p99) for r in nearest_rank_percentiles(df, "g", "v", [50, 90, 99]).collect()}
    for g in ("g1", "g2"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)

        def pct(p):
            return next(v for i, v in enumerate(vals, 1) if i * 100 >= p * n)

        assert got[g] == (pct(50), pct(90), pct(99))


def test_strip_and_list_length_follow_python(spark):
    # Made-up list cells with every kind of edge whitespace.
    values = [WHITESPACE + "a, b" + WHITESPACE, "", ",", "x,", " ,, ", "　y ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_ws("s").alias("t"), list_length("s").alias("n")).collect()
    for v, r in zip(values, got):
        if v is None:
            assert r.t is None and r.n is None
        else:
            assert r.t == v.strip()
            assert r.n == len(v.strip().split(","))


def test_artist_name_variants_against_python(spark):
    tables = str(data_root() / "odd")
    from chartlake.plans.common import newest_silver

    rows = newest_silver(spark, tables)[1].select("Artista").collect()
    groups: dict[str, dict[str, int]] = {}
    for r in rows:
        if r.Artista is None:
            continue
        groups.setdefault(r.Artista.strip(WHITESPACE).casefold(), {}).setdefault(r.Artista, 0)
        groups[r.Artista.strip(WHITESPACE).casefold()][r.Artista] += 1
    expected = sorted((k, len(v), sum(v.values())) for k, v in groups.items() if len(v) >= 2)
    got = sorted(tuple(r) for r in reports.run_artist_name_variants(spark, tables).collect())
    assert got == expected
