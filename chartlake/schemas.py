"""Declared schemas of every table the warehouse reads or writes.

Column names keep the scraped pages' Portuguese names (posicao rank, artista artist, album,
ano year, entradas nas paradas chart entries, parada chart).
"""

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The five cell columns of a bronze row, in page order.
BRONZE_CELLS = ["Posicao", "Artista", "Album", "Ano", "Entradas_nas_Paradas"]
# Silver payload columns, in output order.
SILVER_CELLS = ["Posicao", "Artista", "Album", "Ano", "Entrada_Parada"]
# Source order of a silver row: page, row on the page, piece in the list.
ORD = ["page_ord", "row_ord", "tok_ord"]
ROW_ORD = ["page_ord", "row_ord"]

ALBUM_PAGES = _schema(
    ("page_id", L), ("run_id", S), ("url", S), ("list_year", I), ("status", I), ("html", S),
    ("error", S), ("fetched_at", TS), ("landed_at", TS),
)
# A landed page table written by the fetch job (the run id is its snapshot id).
FETCHED_PAGES = _schema(
    ("page_id", L), ("run_id", S), ("url", S), ("list_year", I), ("status", I), ("html", S),
    ("error", S), ("fetched_at", TS),
)
CATALOGUE_PAGES = _schema(
    ("page_id", L), ("run_id", S), ("url", S), ("status", I), ("html", S), ("error", S), ("fetched_at", TS),
)
BRONZE = _schema(
    ("snapshot_id", S), ("page_ord", L), ("row_ord", I),
    *[(c, S) for c in BRONZE_CELLS],
)
SILVER = _schema(
    ("snapshot_id", S), ("page_ord", L), ("row_ord", I), ("tok_ord", I),
    *[(c, S) for c in SILVER_CELLS],
)
SNAPSHOT_FILES = _schema(
    ("path", S), ("layer", S), ("snapshot_id", S), ("modification_time", TS), ("size_bytes", L),
)
PUBLISHED_ALBUMS = _schema(
    ("album_id", L), ("nome_album", S), ("artista_id", L), ("artista", S), ("ano_lancamento", S),
    ("published_at", TS),
)
DIM_ARTISTA = _schema(("artista_id", L), ("nome_artista", S))
DIM_ALBUM = _schema(("album_id", L), ("nome_album", S), ("artista_id", L), ("artista", S), ("ano_lancamento", S))
DIM_PARADA = _schema(("parada_id", L), ("entrada_parada", S))
FACT_ALBUM_PARADA = _schema(("fact_id", L), ("album_id", L), ("parada_id", L), ("posicao", S))
CHARTS_DATA = _schema(
    ("chart_id", L), ("name", S), ("period_covered", S), ("max_pos", S), ("num_entries", S),
    ("region", S), ("type", S), ("description", S),
)

TABLE_SCHEMAS = {
    "album_pages": ALBUM_PAGES,
    "archive_pages": ALBUM_PAGES,
    "catalogue_pages": CATALOGUE_PAGES,
    "bronze_albums": BRONZE,
    "silver_entries": SILVER,
    "snapshot_files": SNAPSHOT_FILES,
    "published_albums": PUBLISHED_ALBUMS,
}
