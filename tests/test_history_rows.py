"""Type 2 history on small hand-built batches with nulls, repeats, case and
blank changes, returning old values and keys that vanish and come back."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.dates import OPEN_END
from ledgerlake.operators import scd2
from ledgerlake.schemas import TableSpec

SPEC = TableSpec("things", ("k1", "k2"), ("status", "score"))
SCHEMA = "k1 string, k2 string, status string, score long, file_day date"
DAY0 = dt.date(2026, 6, 16)


def _batches(seed: int, days: int = 6, keys: int = 5):
    rnd = random.Random(seed)
    statuses = ["Active", "active", "Active ", "Dormant", None]
    rows = []
    for d in range(days):
        for k in range(keys):
            if rnd.random() < 0.25:  # the key is missing that day
                continue
            status = rnd.choice(statuses)
            score = rnd.choice([1, 2, None])
            rows.append((f"K{k}", "x" if k % 2 else None, status, score, DAY0 + dt.timedelta(days=d)))
    return rows


def _history_rows(df):
    cols = ["k1", "k2", "status", "score", "hash_pk", "hash_diff", "rec_start", "rec_end", "is_active"]
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_merges_equal_batch_build(spark, seed):
    rows = _batches(seed)
    batches = spark.createDataFrame(rows, SCHEMA)
    whole = scd2.history_from_batches(batches, SPEC)

    days = sorted({r[-1] for r in rows})
    first = batches.where(F.col("file_day") == F.lit(days[0]))
    hist = scd2.history_from_batches(first, SPEC)
    for day in days[1:]:
        batch = batches.where(F.col("file_day") == F.lit(day)).drop("file_day")
        hist = spark.createDataFrame(scd2.merge_day(hist, batch, SPEC, day).collect(), hist.schema)
    assert _history_rows(hist) == _history_rows(whole)
    assert scd2.integrity_problems(whole, SPEC).count() == 0


def test_case_blank_and_returning_values_open_versions(spark):
    rows = [
        ("A", "x", "Active", 1, DAY0),
        ("A", "x", "active", 1, DAY0 + dt.timedelta(days=1)),
        ("A", "x", "active", 1, DAY0 + dt.timedelta(days=2)),  # unchanged: nothing new
        ("A", "x", "Active", 1, DAY0 + dt.timedelta(days=3)),  # old value returns
        ("B", None, None, None, DAY0),
        ("B", None, None, None, DAY0 + dt.timedelta(days=3)),  # NULL equals NULL
    ]
    hist = scd2.history_from_batches(spark.createDataFrame(rows, SCHEMA), SPEC)
    a = sorted((r["rec_start"], r["rec_end"], r["is_active"]) for r in hist.where("k1 = 'A'").collect())
    assert a == [
        (DAY0, DAY0, False),
        (DAY0 + dt.timedelta(days=1), DAY0 + dt.timedelta(days=2), False),
        (DAY0 + dt.timedelta(days=3), OPEN_END, True),
    ]
    b = hist.where("k1 = 'B'").collect()
    assert len(b) == 1 and b[0]["is_active"] and b[0]["rec_end"] == OPEN_END


def test_digests_join_text_and_skip_nulls(spark):
    df = spark.createDataFrame([("A", "x", None, 7, DAY0)], SCHEMA)
    row = scd2.stamp(df.drop("file_day"), SPEC, DAY0).first()
    assert row["hash_pk"] == hashlib.md5(b"A,x").hexdigest()
    assert row["hash_diff"] == hashlib.md5(b"7").hexdigest()
    assert row["rec_start"] == DAY0 and row["rec_end"] == OPEN_END and row["is_active"] is True


def test_merge_refuses_a_batch_older_than_the_active_version(spark):
    hist = scd2.history_from_batches(spark.createDataFrame([("A", "x", "Active", 1, DAY0)], SCHEMA), SPEC)
    older = spark.createDataFrame([("A", "x", "Closed", 1)], "k1 string, k2 string, status string, score long")
    with pytest.raises(Exception, match="older than an active version"):
        scd2.merge_day(hist, older, SPEC, DAY0 - dt.timedelta(days=1)).collect()


def test_expire_and_new_versions_on_one_day(spark):
    hist = scd2.history_from_batches(
        spark.createDataFrame([("A", "x", "Active", 1, DAY0), ("B", "x", "Active", 1, DAY0)], SCHEMA), SPEC
    )
    day = DAY0 + dt.timedelta(days=1)
    batch = spark.createDataFrame(
        [("A", "x", "Active", 1), ("B", "x", "Dormant", 1), ("C", "x", None, None)],
        "k1 string, k2 string, status string, score long",
    )
    expired = scd2.expire_changed(hist, batch, SPEC, day).collect()
    assert [(r["k1"], r["rec_end"]) for r in expired] == [("B", DAY0)]
    fresh = sorted(r["k1"] for r in scd2.new_versions(hist, batch, SPEC, day).collect())
    assert fresh == ["B", "C"]


def test_integrity_check_names_each_problem(spark):
    end = OPEN_END
    rows = [
        ("A", "x", "s", 1, "h", "d", DAY0, end, True),
        ("A", "x", "s", 2, "h", "d", DAY0 + dt.timedelta(days=2), end, True),  # two active, overlapping
        ("B", "x", "s", 1, "h", "d", DAY0, DAY0, False),  # no active version
        ("C", "x", "s", 1, "h", "d", DAY0, DAY0 + dt.timedelta(days=3), True),  # active but closed end
    ]
    hist = spark.createDataFrame(
        rows,
        "k1 string, k2 string, status string, score long, hash_pk string, hash_diff string, "
        "rec_start date, rec_end date, is_active boolean",
    )
    found = {(r["k1"], r["problem"]) for r in scd2.integrity_problems(hist, SPEC).collect()}
    assert found == {("A", "several_active"), ("A", "overlap"), ("B", "no_active"), ("C", "open_not_last")}


def test_add_missing_columns_keeps_existing_values(spark):
    df = spark.createDataFrame([("A", "h1")], "k1 string, hash_pk string")
    out = scd2.add_missing_columns(df)
    assert out.columns[:2] == ["k1", "hash_pk"]
    assert {"hash_diff", "rec_start", "rec_end", "is_active"} <= set(out.columns)
    row = out.first()
    assert row["hash_pk"] == "h1" and row["rec_start"] is None
    assert scd2.add_missing_columns(out).columns == out.columns


def test_status_changes_ignore_case_and_blanks(spark):
    rows = [
        ("A", "Active", DAY0),
        ("A", " active", DAY0 + dt.timedelta(days=1)),
        ("A", None, DAY0 + dt.timedelta(days=2)),
        ("A", "Dormant ", DAY0 + dt.timedelta(days=3)),
    ]
    hist = spark.createDataFrame(rows, "account_id string, status string, rec_start date")
    out = [(r["old_status"], r["new_status"], r["change_date"]) for r in scd2.status_changes(hist).collect()]
    assert out == [("active", "dormant", DAY0 + dt.timedelta(days=3))]


def test_status_on_day_picks_the_version_valid_that_day(spark):
    from ledgerlake.plans import history

    hist = spark.createDataFrame(
        [
            ("A", "Active", DAY0, DAY0 + dt.timedelta(days=1)),
            ("A", " dormant", DAY0 + dt.timedelta(days=2), DAY0 + dt.timedelta(days=3)),
            ("A", "CLOSED", DAY0 + dt.timedelta(days=4), OPEN_END),
        ],
        "account_id string, status string, rec_start date, rec_end date",
    )
    events = spark.createDataFrame(
        [(f"T{i}", "A", DAY0 + dt.timedelta(days=i)) for i in range(-1, 7)] + [("TB", "B", DAY0)],
        "transaction_id string, account_id string, transaction_date date",
    )
    got = {r["transaction_id"]: r["h_status"] for r in history.status_on_day(events, hist, "account_id", "transaction_date").collect()}
    assert got == {"T0": "Active", "T1": "Active", "T2": " dormant", "T3": " dormant", "T4": "CLOSED", "T5": "CLOSED", "T6": "CLOSED"}

    tx = spark.createDataFrame(
        [("T2", DAY0 + dt.timedelta(days=2), "A", "B", 12.345), ("T5", DAY0 + dt.timedelta(days=5), "C", "A", 1.0),
         ("T1", DAY0 + dt.timedelta(days=1), "A", "A", 5.0)],
        "transaction_id string, transaction_date date, account_from string, account_to string, amount double",
    )
    out = {(r["transaction_id"], r["role"]): (r["status_on_day"], str(r["amount"])) for r in history.inactive_account_activity(tx, hist).collect()}
    assert out == {("T2", "sender"): ("dormant", "12.35"), ("T5", "receiver"): ("closed", "1.00")}


def test_untracked_columns_are_kept_but_never_open_a_version(spark):
    spec = TableSpec("things", ("k1", "k2"), ("status", "score"), untracked=("seen",))
    schema = "k1 string, k2 string, status string, score long, seen string, file_day date"
    rows = [
        ("A", "x", "Active", 1, "d0", DAY0),
        ("A", "x", "Active", 1, "d1", DAY0 + dt.timedelta(days=1)),  # only the untracked column moves
        ("A", "x", "Dormant", 1, "d2", DAY0 + dt.timedelta(days=2)),
        ("B", "x", None, None, "d0", DAY0),
    ]
    batches = spark.createDataFrame(rows, schema)
    whole = scd2.history_from_batches(batches, spec)
    a = sorted((r["rec_start"], r["seen"], r["is_active"]) for r in whole.where("k1 = 'A'").collect())
    assert a == [(DAY0, "d0", False), (DAY0 + dt.timedelta(days=2), "d2", True)]

    hist = scd2.history_from_batches(batches.where(F.col("file_day") == F.lit(DAY0)), spec)
    for offset in (1, 2):
        day = DAY0 + dt.timedelta(days=offset)
        batch = batches.where(F.col("file_day") == F.lit(day)).drop("file_day")
        hist = spark.createDataFrame(scd2.merge_day(hist, batch, spec, day).collect(), hist.schema)
    assert sorted(map(repr, hist.select(*whole.columns).collect())) == sorted(map(repr, whole.collect()))


_day_rows = st.dictionaries(
    keys=st.sampled_from(["K1", "K2", "K3"]),
    values=st.tuples(st.sampled_from(["Active", "active", "Dormant", None]), st.sampled_from([1, 2, None])),
    max_size=3,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(_day_rows, min_size=2, max_size=4))
def test_merging_day_by_day_always_equals_the_batch_build(spark, days):
    rows = [
        (k, "x", status, score, DAY0 + dt.timedelta(days=i))
        for i, day in enumerate(days)
        for k, (status, score) in day.items()
    ]
    if not rows:
        return
    batches = spark.createDataFrame(rows, SCHEMA)
    whole = scd2.history_from_batches(batches, SPEC)
    present = sorted({r[-1] for r in rows})
    hist = scd2.history_from_batches(batches.where(F.col("file_day") == F.lit(present[0])), SPEC)
    for day in present[1:]:
        batch = batches.where(F.col("file_day") == F.lit(day)).drop("file_day")
        hist = spark.createDataFrame(scd2.merge_day(hist, batch, SPEC, day).collect(), hist.schema)
    assert _history_rows(hist) == _history_rows(whole)
    assert scd2.integrity_problems(whole, SPEC).count() == 0
