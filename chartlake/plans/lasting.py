"""A star schema that lasts: every silver snapshot extends it, and no key ever changes.

Each snapshot adds its new artists, albums and entries, numbered after the greatest key so far, and its
facts. What a snapshot adds to a table is one load named after it, so publishing it again, also after
a stop half-way, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.dedupe import first_seen
from chartlake.operators.keys import continue_numbering
from chartlake.operators.lookup import lookup
from chartlake.schemas import ORD
from chartlake.session import materialize, scratch_scope
from chartlake.sinks.checks import assert_primary_key
from chartlake.sinks.sql import scratch_target
from chartlake.sources.snapshots import complete_ids
from chartlake.sources.tables import Tables

#: Lasting tables, their key and their value columns.
DIMENSIONS = {
    "artists": ("artista_id", ["Artista"]),
    "albums": ("album_id", ["Album", "Artista", "Ano"]),
    "entries": ("parada_id", ["Entrada_Parada"]),
}
FACTS = [("page_ord", "INT"), ("row_ord", "INT"), ("tok_ord", "INT"), ("album_id", "INT"), ("artista_id", "INT"),
         ("parada_id", "INT"), ("posicao", "TEXT"), ("snapshot_id", "TEXT")]


def _extend(silver: DataFrame, table: str, snapshot_id: str, target) -> DataFrame:
    """The snapshot's values of one dimension with their lasting keys; new values are added first."""
    key, values = DIMENSIONS[table]
    pairs = [(v, v) for v in values]
    columns = [(key, "INT"), *[(v, "TEXT") for v in values]]
    target.ensure(table, columns)
    seen = first_seen(silver, values, ORD)
    if not target.has_load(table, snapshot_id):
        known = target.read(table)
        new = lookup(seen, known, pairs, [key]).where(F.col(key).isNull()).drop(key)
        numbered = materialize(continue_numbering(new, ORD, key, known, key).select(key, *values), table)
        assert_primary_key(known.select(key).unionAll(numbered.select(key)), [key])
        target.append(numbered, table, columns, load_id=snapshot_id)
    return lookup(seen, target.read(table), pairs, [key])


def publish_snapshot(silver: DataFrame, snapshot_id: str, target) -> None:
    """Extend the lasting tables by one silver snapshot, unless they hold it.

    Facts link each silver row to every album of the snapshot with its title and artist.
    """
    target.ensure("facts", FACTS)
    if target.has_load("facts", snapshot_id):
        return
    with scratch_scope(silver.sparkSession):
        artists, albums, entries = (_extend(silver, table, snapshot_id, target) for table in DIMENSIONS)
        rows = silver.select(*ORD, "Album", "Artista", "Entrada_Parada", F.col("Posicao").alias("posicao"))
        rows = lookup(rows, albums, [("Album", "Album"), ("Artista", "Artista")], ["album_id"])
        rows = lookup(rows, artists, [("Artista", "Artista")], ["artista_id"])
        rows = lookup(rows, entries, [("Entrada_Parada", "Entrada_Parada")], ["parada_id"])
        facts = rows.withColumn("snapshot_id", F.lit(snapshot_id))
        target.append(facts.select(*[c for c, _ in FACTS]), "facts", FACTS, load_id=snapshot_id)


def accumulate(silver: DataFrame, snapshot_ids: list[str], target) -> DataFrame:
    """Publish silver snapshots, oldest first; return all facts with their lasting keys."""
    target.ensure("facts", FACTS)
    for s in sorted(snapshot_ids):
        publish_snapshot(silver.where(F.col("snapshot_id") == F.lit(s)), s, target)
    return target.read("facts").select(
        "snapshot_id", "page_ord", F.col("row_ord").cast("int"), F.col("tok_ord").cast("int"), "album_id", "artista_id",
        "parada_id", "posicao")


def run_accumulate_gold(spark: SparkSession, tables_dir: str, sql_target=None) -> DataFrame:
    """Publish every complete silver snapshot into one lasting star schema; return its facts."""
    t = Tables(spark, tables_dir)
    complete = complete_ids(t.snapshot_files, "silver", t.silver_entries.select("snapshot_id"))
    return accumulate(t.silver_entries, complete, sql_target if sql_target is not None else scratch_target(spark, "lasting"))
