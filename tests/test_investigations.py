"""Rule trials, cases, group totals and checks on small made-up rows, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import expectations, risk
from ledgerlake.plans import marts

ABROAD = "International Transfer"
TRANSACTIONS = [
    ("T1", "2026-06-15", "A1", "A2", "60000.00", ABROAD),
    ("T2", "2026-06-16", "A1", "A3", "100000.00", " international transfer "),
    ("T3", "2026-06-10", "A3", "A1", "50000.00", "Rent Payment"),  # sender with a score of 80
    ("T4", "2026-06-11", "A2", "X9", "50000.00", None),
    ("T5", "2026-05-01", "A2", "A1", "900000.00", ABROAD),  # before the window
    ("T6", "2026-06-12", "A4", "A3", "250000.00", "Rent Payment"),  # nobody is known to own A4's customer
]
OWNERS = {"A1": "C1", "A2": "C2", "A3": "C3", "A4": "C4"}
SCORES = {"C1": 39, "C2": 60, "C3": 80}


@pytest.fixture()
def inputs(spark):
    rows = [(i, dt.date.fromisoformat(d), a, b, Decimal(n), t) for i, d, a, b, n, t in TRANSACTIONS]
    return marts.MartInputs(
        as_of=dt.date(2026, 6, 16),
        tx=spark.createDataFrame(rows, "transaction_id string, transaction_date date, account_from string, account_to string, amount decimal(28,10), description string"),
        owners=spark.createDataFrame(list(OWNERS.items()), "account_id string, customer_id string"),
        customers=spark.createDataFrame([(c, f"Name {c}", s) for c, s in SCORES.items()], "customer_id string, full_name string, risk_score int"),
        accounts=spark.createDataFrame([(a, "Checking") for a in OWNERS], "account_id string, account_type string"),
        loaded_at=F.localtimestamp(),
    )


def test_marts_count_by_free_conditions_as_by_amounts(inputs):
    """The default rules written as conditions give the same marts."""
    same = marts.MartInputs(**{
        **vars(inputs),
        "rules": (risk.ConditionRule("HIGH_VALUE", "amount >= 100000"), risk.ConditionRule("HIGH_RISK_SENDER", "amount >= 50000 AND sender_risk_score >= 80")),
    })
    for build in (marts.customer_risk_profile, marts.account_exposure_30d, marts.high_risk_entities, lambda i: marts.daily_account_summary(i, dt.date(2026, 6, 10))):
        a, b = (build(i) for i in (inputs, same))
        a, b = a.drop("loaded_at"), b.drop("loaded_at")
        assert not a.isEmpty() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_expectations_skip_nulls_and_name_what_fails(spark):
    rows = spark.createDataFrame([("f", "ok", 5), ("f", "OK", None), ("f", None, 11), ("g", "ok", 1)], "file_name string, label string, n int")
    checked = [expectations.filled("label"), expectations.accepted("label", ["ok"]), expectations.within("n", 1, 10)]
    got = {tuple(r) for r in expectations.failures_per_file(rows, checked).collect()}
    assert got == {
        ("f", "label", "filled", 3, 1, False), ("f", "label", "accepted", 2, 1, False), ("f", "n", "range", 2, 1, False),
        ("g", "label", "filled", 1, 0, True), ("g", "label", "accepted", 1, 0, True), ("g", "n", "range", 1, 0, True),
    }
    failed = {(r["label"], r["n"]): r["failed"] for r in expectations.failing_rows(rows, checked).collect()}
    assert failed == {("OK", None): ["label: accepted"], (None, 11): ["label: filled", "n: range"]}
