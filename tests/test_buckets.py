"""Histories stored in buckets: a merge writes only what it changes, and days may come in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import uuid

import pytest
from ledgerlake.schemas import TableSpec
from ledgerlake.sources import tables

SPEC = TableSpec("levels", ("id",), ("level",), ("note",))
DAY = lambda n: dt.date(2026, 1, n)


def _batches(spark, rows):
    return spark.createDataFrame([(i, level, "n", DAY(d)) for i, level, d in rows], "id int, level int, note string, file_day date")


def _rows(df):
    return sorted(((r["id"], r["level"], r["rec_start"].day, r["rec_end"].isoformat(), r["is_active"]) for r in df.collect()), key=repr)


def _folders(spark, path):
    return set(tables.read_list(spark, path, tables.versions(spark, path)[-1])["folders"])


def test_shuffle_files_are_freed_with_each_written_table(spark):
    before = spark.conf.get(tables.FREE_SHUFFLES)
    with tables.freeing_shuffles(spark), tables.freeing_shuffles(spark):
        assert spark.conf.get(tables.FREE_SHUFFLES) == "true"
    assert spark.conf.get(tables.FREE_SHUFFLES) == before
