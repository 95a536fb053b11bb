"""Reports over one silver snapshot: per artist, per year, top tokens and albums, data-quality views.

Values compare exactly (case, accents and spaces matter) and null is one value:
distinct counts over possibly-null columns use ``countDistinct(struct(...))``, because a
struct of nulls is itself not null, where a plain ``countDistinct`` would skip the row.
Distinct counts are planned by Spark as two aggregation levels keyed by (group, value),
so a hot artist is spread over many reducers before its final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import casefold, is_year, strip_ws
from chartlake.operators.ranking import top_k_with_ties
from chartlake.operators.stats import approx_distinct
from chartlake.plans.common import newest_silver
from chartlake.schemas import ORD


def distinct_count(*cols: str):
    """Null-safe distinct count of a column tuple (null counts as a value)."""
    return F.countDistinct(F.struct(*[F.col(c) for c in cols]))


def entries_per_artist(silver: DataFrame) -> DataFrame:
    """Per artist: distinct (album, year) pairs, entry rows and distinct raw entry tokens."""
    return silver.groupBy("Artista").agg(
        distinct_count("Album", "Ano").alias("albums"),
        F.count(F.lit(1)).alias("entries"),
        distinct_count("Entrada_Parada").alias("distinct_entries"),
    )


def albums_per_release_year(silver: DataFrame) -> DataFrame:
    """Per printed year: distinct (album, artist) pairs, distinct artists and entry rows."""
    return silver.groupBy("Ano").agg(
        distinct_count("Album", "Artista").alias("albums"),
        distinct_count("Artista").alias("artists"),
        F.count(F.lit(1)).alias("entries"),
    )


def top_entry_tokens(silver: DataFrame, k: int = 20) -> DataFrame:
    """The raw entry tokens with rank at most ``k`` by row count, ties kept."""
    counts = silver.groupBy(F.col("Entrada_Parada").alias("token")).agg(F.count(F.lit(1)).alias("rows"))
    return top_k_with_ties(counts, "rows", k).select("token", "rows", "rank")


def most_charted_albums(silver: DataFrame, k: int = 50) -> DataFrame:
    """The albums with rank at most ``k`` by distinct raw entry tokens, ties kept."""
    scored = silver.groupBy("Artista", "Album", "Ano").agg(distinct_count("Entrada_Parada").alias("entries"))
    return top_k_with_ties(scored, "entries", k).select("Artista", "Album", "Ano", "entries", "rank")


def artist_year_span(silver: DataFrame) -> DataFrame:
    """Per artist: first and last four-digit year, and how many distinct such years."""
    year = F.when(is_year("Ano"), F.col("Ano"))
    return silver.groupBy("Artista").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.countDistinct(year).alias("years"),
    )


def rank_conflicts(silver: DataFrame) -> DataFrame:
    """Albums with two or more distinct page ranks, with the rank of their first row."""
    out = silver.groupBy("Artista", "Album", "Ano").agg(
        distinct_count("Posicao").alias("ranks"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct(*ORD, "Posicao")).alias("__first"),
    )
    return out.where(F.col("ranks") >= 2).select(
        "Artista", "Album", "Ano", "ranks", "rows", F.col("__first.Posicao").alias("first_rank"))


def entry_token_variants(silver: DataFrame) -> DataFrame:
    """Stripped tokens shared by two or more raw token texts, with the rows they cover."""
    per_raw = silver.groupBy("Entrada_Parada").agg(F.count(F.lit(1)).alias("__n"))
    out = per_raw.groupBy(strip_ws("Entrada_Parada").alias("token")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("__n").alias("rows"))
    return out.where(F.col("variants") >= 2).select("token", "variants", F.col("rows").cast("long"))


def artist_name_variants(silver: DataFrame) -> DataFrame:
    """Artist names equal after stripping and Unicode case folding (accents kept).

    Folding runs on the distinct names only (after a partial count per name).
    """
    per_raw = silver.where(F.col("Artista").isNotNull()).groupBy("Artista").agg(F.count(F.lit(1)).alias("__n"))
    folded = per_raw.withColumn("folded_name", casefold(strip_ws("Artista")))
    out = folded.groupBy("folded_name").agg(F.count(F.lit(1)).alias("variants"), F.sum("__n").alias("rows"))
    return out.where(F.col("variants") >= 2).select("folded_name", "variants", F.col("rows").cast("long"))


def album_year_fanout(silver: DataFrame) -> DataFrame:
    """Titles by one artist under several years, and the fact rows the year-blind match adds."""
    out = silver.groupBy("Album", "Artista").agg(
        distinct_count("Ano").alias("years"), F.count(F.lit(1)).alias("silver_rows"))
    out = out.where(F.col("years") >= 2)
    fact = F.col("silver_rows") * F.col("years")
    return out.select("Album", "Artista", "years", "silver_rows", fact.alias("fact_rows"),
                      (fact - F.col("silver_rows")).alias("extra_rows"))


def approx_distinct_entries_per_year(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per printed year, the estimated number of distinct raw entry tokens (HLL)."""
    return silver.groupBy("Ano").agg(approx_distinct("Entrada_Parada", lg_k).alias("distinct_entries"))


# ---------------------------------------------------------------------------------------------
# Runners over the newest complete silver snapshot of a tables folder
# ---------------------------------------------------------------------------------------------

def _silver(spark, tables_dir):
    return newest_silver(spark, tables_dir)[1]


def run_entries_per_artist(spark, tables_dir: str) -> DataFrame:
    """Albums and entries per artist of the newest complete silver snapshot."""
    return entries_per_artist(_silver(spark, tables_dir))


def run_albums_per_release_year(spark, tables_dir: str) -> DataFrame:
    """Albums, artists and entries per printed year of the newest complete silver snapshot."""
    return albums_per_release_year(_silver(spark, tables_dir))


def run_top_entry_tokens(spark, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent raw entry tokens of the newest complete silver snapshot."""
    return top_entry_tokens(_silver(spark, tables_dir), k)


def run_most_charted_albums(spark, tables_dir: str, k: int = 50) -> DataFrame:
    """The albums with the most distinct entries in the newest complete silver snapshot."""
    return most_charted_albums(_silver(spark, tables_dir), k)


def run_artist_year_span(spark, tables_dir: str) -> DataFrame:
    """Year span per artist of the newest complete silver snapshot."""
    return artist_year_span(_silver(spark, tables_dir))


def run_rank_conflicts(spark, tables_dir: str) -> DataFrame:
    """Albums with several page ranks in the newest complete silver snapshot."""
    return rank_conflicts(_silver(spark, tables_dir))


def run_entry_token_variants(spark, tables_dir: str) -> DataFrame:
    """Tokens that differ only by surrounding whitespace in the newest complete silver snapshot."""
    return entry_token_variants(_silver(spark, tables_dir))


def run_artist_name_variants(spark, tables_dir: str) -> DataFrame:
    """Artist names equal up to case and surrounding whitespace in the newest complete silver snapshot."""
    return artist_name_variants(_silver(spark, tables_dir))


def run_album_year_fanout(spark, tables_dir: str) -> DataFrame:
    """Titles listed under several years in the newest complete silver snapshot."""
    return album_year_fanout(_silver(spark, tables_dir))


def run_approx_distinct_entries_per_year(spark, tables_dir: str) -> DataFrame:
    """Estimated distinct entries per printed year of the newest complete silver snapshot."""
    return approx_distinct_entries_per_year(_silver(spark, tables_dir))
