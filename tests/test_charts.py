"""Chart reports on small hand-made tables."""

from chartlake.functions.text import is_ascii_digits, is_year
from chartlake.plans.charts import (
    catalogue_coverage,
    chart_region_trend,
    entries_by_chart_region,
    number_one_albums,
    peak_of,
)

SILVER = "snapshot_id string, Artista string, Album string, Ano string, Entrada_Parada string"
CATALOGUE = "chart_id long, name string, region string, type string"


def tables(spark):
    silver = spark.createDataFrame([
        ("s1", "a", "x", "1971", "UK 1"), ("s1", "a", "x", "1971", " FR 2"), ("s2", "a", "x", "1971", "FR 2"),
        ("s3", "a", "y", "1972", "UK 1"), ("s3", "a", "y", "1972", "odd")], SILVER)
    # One chart is listed twice; the lower id counts.
    charts = spark.createDataFrame([
        (3, "UK", "Wrong", "album"), (1, "UK", "Britain", "song"), (2, "FR", "France", "song")], CATALOGUE)
    return silver, charts


def test_trend_compares_with_the_snapshot_before(spark):
    rows = {(r.region, r.snapshot_id): (r.entries, r.prev_entries, r.prev_albums)
            for r in chart_region_trend(*tables(spark)).collect()}
    assert rows == {("Britain", "s1"): (1, None, None), ("France", "s1"): (1, None, None), ("France", "s2"): (1, 1, 1),
                    ("Britain", "s3"): (1, 0, 0), (None, "s3"): (1, 0, 0)}


def test_region_number_one_and_coverage_reports(spark):
    silver, charts = tables(spark)
    assert {(r.snapshot_id, r.region, r.type): r.entries for r in entries_by_chart_region(silver, charts).collect()} == {
        ("s1", "Britain", "song"): 1, ("s1", "France", "song"): 1, ("s2", "France", "song"): 1,
        ("s3", "Britain", "song"): 1, ("s3", None, None): 1}
    assert {(r.snapshot_id, r.Album, r.charts) for r in number_one_albums(silver).collect()} == {
        ("s1", "x", "UK"), ("s3", "y", "UK")}
    assert {r.snapshot_id: (r.entries, r.parsed, r.listed) for r in catalogue_coverage(silver, charts).collect()} == {
        "s1": (2, 2, 2), "s2": (1, 1, 1), "s3": (2, 1, 1)}


def test_digits_end_where_the_value_ends_and_long_positions_count(spark):
    df = spark.createDataFrame([("1971",), ("1971\n",), ("1971\u2028",)], "v string")
    assert [tuple(r) for r in df.select(is_year("v"), is_ascii_digits("v")).collect()] == [
        (True, True), (False, False), (False, False)]
    assert spark.createDataFrame([("UK 12345678901",)], "t string").select(peak_of("t")).first()[0] == 12345678901
