"""Marts and pending files on small made-up rows, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import control, risk
from ledgerlake.plans import history, marts
from ledgerlake.streaming.activity import AlertRecorder

TRANSACTIONS = [
    ("T1", "2026-06-15", "A1", "A2", "50000.00"),
    ("T2", "2026-06-15", "A1", "A3", "100000.00"),
    ("T3", "2026-06-15", "A1", "A2", "0.01"),
    ("T4", "2026-05-17", "A2", "A1", "200.00"),  # first day of the trailing window
    ("T5", "2026-05-16", "A2", "A1", "300.00"),
    ("T6", "2025-12-01", "A2", "A3", "400.00"),  # first day of the monthly window
    ("T7", "2025-11-30", "A2", "A3", "500.00"),
]
SCORES = {"C1": 39, "C2": 60, "C3": 80}


def _inputs(spark, transactions, scores):
    rows = [(i, dt.date.fromisoformat(d), a, b, amount and Decimal(amount)) for i, d, a, b, amount in transactions]
    tx = spark.createDataFrame(rows, "transaction_id string, transaction_date date, account_from string, account_to string, amount decimal(28,10)")
    return marts.MartInputs(
        as_of=dt.date(2026, 6, 16),
        tx=tx.withColumn("transaction_type", F.lit("transfer")),
        owners=spark.createDataFrame([(c.replace("C", "A"), c) for c in scores], "account_id string, customer_id string"),
        customers=spark.createDataFrame([(c, f"Name {c}", s) for c, s in scores.items()], "customer_id string, full_name string, risk_score int"),
        accounts=spark.createDataFrame([(c.replace("C", "A"), "Checking") for c in scores], "account_id string, account_type string"),
        loaded_at=F.localtimestamp(),
    )


@pytest.fixture()
def inputs(spark):
    return _inputs(spark, TRANSACTIONS, SCORES)


def _rows(df, *columns):
    return {tuple(str(v) if isinstance(v, (Decimal, dt.date)) else v for v in r) for r in df.select(*columns).collect()}


def test_daily_account_summary(inputs):
    got = _rows(
        marts.daily_account_summary(inputs),
        "account_id", "total_transactions", "total_amount", "avg_amount", "max_amount", "suspicious_count", "high_value_count", "distinct_counterparties",
    )
    assert got == {("A1", 3, "150000.01", "50000.00", "100000.00", 1, 1, 2)}


def test_customer_risk_profile(inputs):
    got = _rows(marts.customer_risk_profile(inputs), "customer_id", "total_txn_count", "total_volume", "high_risk_txn_ratio", "risk_category")
    assert got == {("C1", 3, "150000.01", "33.33", "Low"), ("C2", 1, "200.00", "0.00", "High")}


def test_monthly_customer_metrics(inputs):
    got = _rows(marts.monthly_customer_metrics(inputs), "customer_id", "year_month", "total_transactions", "total_volume", "high_value_transactions", "txn_frequency")
    assert got == {
        ("C1", "2026-06", 3, "150000.01", 2, "3.00"),
        ("C2", "2026-05", 2, "500.00", 0, "1.00"),
        ("C2", "2025-12", 1, "400.00", 0, "1.00"),
    }


def test_high_risk_entities(inputs):
    got = _rows(marts.high_risk_entities(inputs), "entity_id", "entity_type", "risk_category", "total_volume_30d", "first_flagged_date")
    assert got == {
        ("C1", "Customer", "High", "150000.01", "2026-06-15"),
        ("A1", "Account", "High", "150200.01", "2026-05-17"),
        ("A3", "Account", "High", "100000.00", "2026-06-15"),
    }


def test_null_amounts_self_transfers_and_null_scores(spark):
    odd = _inputs(spark, [("T1", "2026-06-15", "A1", "A1", None), ("T2", "2026-06-15", "A1", "A1", "60000.00")], {"C1": None})
    got = _rows(marts.daily_account_summary(odd), "account_id", "total_transactions", "total_amount", "avg_amount", "suspicious_count", "high_value_count", "distinct_counterparties")
    assert got == {("A1", 2, "60000.00", "60000.00", 0, 1, 1)}
    got = _rows(marts.customer_risk_profile(odd), "customer_id", "total_txn_count", "suspicious_txn_count", "risk_category")
    assert got == {("C1", 2, 0, "Low")}


def test_an_added_rule_changes_marts_and_alerts_alike(inputs):
    inputs.rules = (*risk.DEFAULT_RULES, risk.Rule("SMALL_BY_RISKY", "Low", "Score of 60 or more moved 200 or more", min_amount=200, min_score=60))
    alerts = _rows(marts.monitoring_alerts(inputs), "transaction_id", "alert_type", "severity")
    assert alerts == {("T2", "HIGH_VALUE", "High"), *((t, "SMALL_BY_RISKY", "Low") for t in ("T4", "T5", "T6", "T7"))}
    got = _rows(marts.customer_risk_profile(inputs), "customer_id", "suspicious_txn_count")
    assert got == {("C1", 1), ("C2", 1)}
    got = _rows(marts.monthly_customer_metrics(inputs), "customer_id", "year_month", "suspicious_transactions")
    assert got == {("C1", "2026-06", 1), ("C2", "2026-05", 2), ("C2", "2025-12", 1)}


def test_files_without_a_success_are_pending(spark):
    files = spark.createDataFrame([(f,) for f in "abcde"], "filename string")
    runs = [("a", "success"), ("b", "failed"), ("c", "In-Progress"), ("d", "failed"), ("d", "success")]
    ledger = spark.createDataFrame([("r", "2026-06-16 00:00:00", s, f) for f, s in runs], "run_id string, run_start_time string, run_status string, filename string")
    assert {r["filename"] for r in control.pending_files(files, ledger).collect()} == {"b", "c", "e"}


def test_alerts_are_empty_until_a_rule_fires(spark, scratch):
    recorder = AlertRecorder(None, str(scratch / "no-alerts"))
    (scratch / "no-alerts" / "alert_events").mkdir(parents=True)
    assert recorder.alerts(spark).count() == 0


def test_transactions_stay_where_they_are_when_their_owners_are_looked_up(spark):
    ids, name = spark.range(3000), F.col("id").cast("string")
    made_up = marts.MartInputs(
        as_of=dt.date(2026, 6, 16),
        tx=ids.select(name.alias("transaction_id"), F.lit(dt.date(2026, 6, 15)).alias("transaction_date"), name.alias("account_from"), name.alias("account_to"), F.lit(5).cast("decimal(28,10)").alias("amount"), F.lit("transfer").alias("transaction_type")),
        owners=ids.select(name.alias("account_id"), name.alias("customer_id")),
        customers=ids.select(name.alias("customer_id"), F.lit("A").alias("full_name"), F.lit(1).alias("risk_score")),
        accounts=ids.select(name.alias("account_id"), F.lit("Checking").alias("account_type")),
        loaded_at=F.localtimestamp(),
    )
    got = marts.transaction_monitoring(made_up)
    assert "SortMergeJoin" not in got._jdf.queryExecution().sparkPlan().toString()
    assert got.where("customer_from = account_from AND customer_to = account_to AND risk_score = 1").count() == 3000


def test_legs_stay_where_they_are_when_inactive_accounts_are_looked_up(spark):
    ids, name, day = spark.range(3000), F.col("id").cast("string"), F.lit(dt.date(2026, 6, 15))
    tx = ids.select(name.alias("transaction_id"), day.alias("transaction_date"), name.alias("account_from"), name.alias("account_to"), F.lit(5).cast("decimal(28,10)").alias("amount"))
    accounts = ids.join(ids, "id").select(name.alias("account_id"), F.when(F.col("id") < 10, "Dormant").otherwise("Active").alias("status"), day.alias("rec_start"), day.alias("rec_end"))
    got = history.inactive_account_activity(tx, accounts)
    assert "SortMergeJoin" not in got._jdf.queryExecution().sparkPlan().toString()
    assert got.count() == 10
