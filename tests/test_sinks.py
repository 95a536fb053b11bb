"""Snapshot folders, SQL serving tables and pre-load checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from chartlake.sinks import snapshots as snap
from chartlake.sinks.checks import primary_key_violations, width_violations
from chartlake.sources.snapshots import (
    NoCompleteSnapshot,
    complete_ids_in_lake,
    latest_complete_snapshot,
    list_lake,
    newest_complete_id,
    newest_complete_in_lake,
)

DDL = "snapshot_id string, page_ord long, row_ord int, Posicao string, Artista string"


def _lake():
    return tempfile.mkdtemp(prefix="lake-", dir="/tmp")


def test_write_snapshot_refuses_existing_and_keeps_the_first(spark):
    lake = _lake()
    df = spark.createDataFrame([("x", 1, 1, "1", "Zoë"), ("x", 1, 2, None, "Ava")], DDL)
    snap.write_snapshot(df, lake, "bronze", "20261101T000000Z")
    with pytest.raises(snap.SnapshotExists):
        snap.write_snapshot(df.limit(1), lake, "bronze", "20261101T000000Z")
    back = snap.read_snapshot(spark, lake, "bronze", "20261101T000000Z", df.schema)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(
        [("20261101T000000Z", 1, 1, "1", "Zoë"), ("20261101T000000Z", 1, 2, None, "Ava")], key=repr)
    assert os.path.exists(os.path.join(snap.snapshot_dir(lake, "bronze", "20261101T000000Z"), "_SUCCESS"))


def test_replace_snapshot_keeps_one_copy(spark):
    lake = _lake()
    df = spark.createDataFrame([("x", 1, 1, "1", "A")], DDL)
    for _ in range(2):
        snap.replace_snapshot(df, lake, "silver", "S1")
    assert snap.read_snapshot(spark, lake, "silver", "S1", df.schema).count() == 1


def test_listing_picks_newest_complete_snapshot(spark):
    lake = _lake()
    df = spark.createDataFrame([("x", 1, 1, "1", "A")], DDL)
    snap.write_snapshot(df, lake, "bronze", "20261101T000000Z")
    snap.write_snapshot(df, lake, "bronze", "20261102T000000Z")
    # An interrupted newer write: data but no marker.
    partial = snap.snapshot_dir(lake, "bronze", "20261103T000000Z")
    df.write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    listing = list_lake(spark, lake)
    assert newest_complete_id(listing, "bronze") == "20261102T000000Z"
    assert [tuple(r) for r in latest_complete_snapshot(listing).collect()] == [("bronze", "20261102T000000Z")]
    with pytest.raises(NoCompleteSnapshot):
        newest_complete_id(listing, "silver")
    assert complete_ids_in_lake(spark, lake, "bronze") == ["20261102T000000Z", "20261101T000000Z"]
    assert newest_complete_in_lake(spark, lake, "bronze") == "20261102T000000Z"
    with pytest.raises(NoCompleteSnapshot):
        newest_complete_in_lake(spark, lake, "silver")


def test_primary_key_and_width_reports(spark):
    df = spark.createDataFrame([("s", 1, 1), ("s", 1, 1), ("s", None, 2), ("s", 2, 3)], "s string, p long, r int")
    got = sorted((tuple(r) for r in primary_key_violations(df, ["s", "p", "r"]).collect()), key=repr)
    assert got == sorted([("s", 1, 1, 2), ("s", None, 2, 1)], key=repr)
    wide = spark.createDataFrame([(1, "é" * 256, "x"), (2, "b" * 255, None)], "id int, a string, b string")
    assert [tuple(r) for r in width_violations(wide, ["a", "b"], 255, ["id"]).collect()] == [(1, "a", 256)]


def test_a_snapshot_left_half_written_is_written_again(spark):
    lake = _lake()
    df = spark.createDataFrame([("x", 1, 1, "1", "A")], DDL)
    partial = snap.snapshot_dir(lake, "bronze", "S1")
    df.write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    snap.write_snapshot(df, lake, "bronze", "S1")
    assert snap.read_snapshot(spark, lake, "bronze", "S1", df.schema).count() == 1


def test_failed_publication_puts_the_old_folder_back():
    class Folders:
        """Folders by name; the move of one of them fails."""

        def __init__(self):
            self.there = {"new": "n", "lake/s1": "old"}

        def exists(self, path):
            return str(path) in self.there

        def mkdirs(self, path):
            return True

        def rename(self, a, b):
            if str(a) == "new":
                return False
            self.there[str(b)] = self.there.pop(str(a))
            return True

    class Folder(str):
        def getParent(self):
            return self

    fs = Folders()
    with pytest.raises(RuntimeError):
        snap.swap_folder(fs, Folder("new"), Folder("lake/s1"), Folder("aside/s1"))
    assert fs.there == {"new": "n", "lake/s1": "old"}
