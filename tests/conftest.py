"""Shared fixtures: one local Spark session and the test tables folder.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from chartlake.session import local_session

SQL_TABLES = [
    "album_pages", "catalogue_pages", "bronze_albums", "silver_entries", "snapshot_files", "published_albums",
]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="chartlake-tests", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(data_root() / "sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SQL_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, tables_dir: str):
    """The Spark result equals the SQL result as a multiset, with equal column names."""
    con = duck(tables_dir)
    rel = con.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = norm_rows(rel.fetchall())
    assert spark_df.columns == expected_cols
    got = norm_rows(spark_df.collect())
    assert len(got) == len(expected)
    assert got == expected
