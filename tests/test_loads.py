"""Loads that write the warehouse, run on the smallest landing folder in a
new warehouse folder: each must be safe to repeat and report what it did."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerlake.operators import latest
from ledgerlake.plans import history, jobs, marts
from ledgerlake.schemas import SPECS
from ledgerlake.sources import tables
from ledgerlake.sources.drops import Landing


def _cursor(wh):
    return {r["layer_name"]: r["run_date"] for r in wh.cursor().collect()}


def test_split_into_daily_drops_round_trip(spark, scratch, small_dir):
    land = Landing(spark, small_dir)
    root = str(scratch / "landing")
    report = jobs.split_into_daily_drops(land, root, only=("customers", "accounts")).collect()
    for r in report[:6]:
        day, name = r["path"].split("/")
        assert name.startswith(r["table_name"] + "_" + day)
        back = spark.read.parquet(os.path.join(root, r["path"]))
        source = land.drop(r["table_name"]).where(F.col("file_name") == name).drop("file_name")
        assert back.count() == r["rows_written"]
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    again = jobs.split_into_daily_drops(land, root, only=("customers",)).collect()
    first = report[0]
    assert spark.read.parquet(os.path.join(root, first["path"])).count() == first["rows_written"]
    assert len(again) == len([r for r in report if r["table_name"] == "customers"])


def test_splitting_reads_the_rows_once_and_replaces_earlier_copies(spark, scratch, monkeypatch):
    # rows made up for the test: 12 files, one of them with a repeated row
    links = [("C1", f"C{i}", "Family", "20260601", f"customer_customer_202606{i:02}.parquet") for i in range(1, 13)]
    base, root = str(scratch / f"links-{uuid.uuid4().hex}"), str(scratch / f"split-{uuid.uuid4().hex}")
    names = "customer_id1 string, customer_id2 string, relationship_type string, start_date string, file_name string"
    spark.createDataFrame([*links, links[0]], names).write.parquet(f"{base}/drop_customer_customer.parquet")
    written = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, _old=DataFrameWriter.parquet, **k: (written.append(path), _old(self, path, *a, **k))[1])
    split = lambda: sorted(tuple(r) for r in jobs.split_into_daily_drops(Landing(spark, base), root, only=("customer_customer",)).collect())
    report = split()
    assert len(written) == 1
    assert split() == report == [(f"202606{i:02}/{links[i - 1][-1]}", "customer_customer", 2 if i == 1 else 1) for i in range(1, 13)]
    for i, (path, _, n) in enumerate(report):
        assert [tuple(r) for r in spark.read.parquet(f"{root}/{path}").collect()] == [links[i][:-1]] * n
    assert sorted(os.listdir(root)) == [f"202606{i:02}" for i in range(1, 13)]


def test_summary_of_later_batches_equals_the_batch_answer(spark, scratch, small_dir):
    from ledgerlake.streaming import activity

    drops = Landing(spark, small_dir).drop_with_day("transactions").where("file_day >= '2026-06-10'")
    dims = marts.load_inputs(spark, small_dir, "2026-06-23")
    updater = activity.SummaryUpdater(dims, str(scratch / f"summary-{uuid.uuid4().hex}"))
    # the first batch touches every stored day, the second one some of them
    for batch, part in enumerate(("file_day < '2026-06-21'", "file_day >= '2026-06-21'")):
        updater(drops.where(part), batch)
    whole = marts.summarize_days(dims, latest.current_transactions(drops).where("transaction_date IS NOT NULL"), dims.loaded_at)
    rows = lambda df: sorted(map(repr, df.drop("loaded_at").collect()))
    assert rows(updater.current(spark)) == rows(whole) != []


def test_stage_and_dedupe_keep_only_the_days_file(spark, small_dir):
    land = Landing(spark, small_dir)
    spec = SPECS["customers"]
    staged = history.stage_day(land, spec, history.STAGE_DAY)
    name = f"customers_{history.STAGE_DAY.replace('-', '')}.parquet"
    assert staged.count() == land.drop("customers").where(F.col("file_name") == name).count()
    assert staged.columns == list(spec.keys + spec.attrs)
    batch = latest.day_batch(land.drop_with_day("customers"), spec, history.STAGE_DAY)
    assert batch.count() == batch.select("customer_id").distinct().count() == staged.select("customer_id").distinct().count()


def test_bronze_text_types_back_without_loss(spark, scratch):
    from ledgerlake.sources.drops import BronzeSource

    # made-up account rows with values that are awkward as text
    rows = [
        ("ACC1", " Savings ", "usd", dt.date(1900, 1, 1), None, 12345678.9, "20260616", "accounts_20260616.parquet"),
        ("ACC2", "Zoë Ñandú", None, None, "Active", float("nan"), None, "accounts_20260616.parquet"),
        ("ACC3", "", "EUR", dt.date(2026, 2, 28), "closed", float("inf"), "x", "accounts_20260616.parquet"),
        ("ACC4", None, None, None, None, 1e-7, None, "accounts_20260617.parquet"),
        ("ACC5", "Loan", "GBP", dt.date(2026, 6, 16), "Dormant ", -0.1 - 0.2, "20260617", "accounts_20260617.parquet"),
    ]
    source = spark.createDataFrame(
        rows,
        "account_id string, account_type string, currency string, open_date date, status string, "
        "balance double, record_date string, file_name string",
    )
    root = str(scratch / f"bronze-{uuid.uuid4().hex}")
    tables.append(jobs.bronze_rows(source, "accounts", dt.date(2026, 6, 17)), f"{root}/bronze/accounts",
                  ("_load_date", "file_name"))
    back = BronzeSource(spark, root).drop("accounts")
    assert back.schema == source.schema
    got = sorted(back.collect(), key=lambda r: r["account_id"])
    want = sorted(source.collect(), key=lambda r: r["account_id"])
    for g, w in zip(got, want):
        for c in source.columns:
            if c == "balance" and w[c] != w[c]:
                assert g[c] != g[c]  # NaN stays NaN
            else:
                assert g[c] == w[c], (c, g[c], w[c])


def test_listing_a_landing_folder_finds_each_drop_once(spark, scratch, small_dir):
    from ledgerlake.operators import control
    from ledgerlake.sources.listing import list_landing

    land = Landing(spark, small_dir)
    root = str(scratch / f"listed-{uuid.uuid4().hex}")
    report = jobs.split_into_daily_drops(land, root, only=("customers", "accounts")).collect()
    listed = list_landing(spark, root)
    assert sorted(r["file_path"].split(root)[-1].lstrip("/") for r in listed.collect()) == sorted(r["path"] for r in report)
    routed = {r["filename"]: (r["table_name"], r["file_date"], r["folder_date"]) for r in control.route_files(listed).collect()}
    for r in report:
        day, name = r["path"].split("/")
        assert routed[name][0] == r["table_name"]
        assert routed[name][1] == routed[name][2] == dt.datetime.strptime(day, "%Y%m%d").date()
    one_day = control.data_files_in_folder(list_landing(spark, root, "20260618"), dt.date(2026, 6, 18)).count()
    assert one_day == len([r for r in report if r["path"].startswith("20260618/")])


def test_gold_reload_plan_lists_the_runs_that_missed_late_rows(spark):
    from ledgerlake.plans import reports

    # made-up transaction rows: two arrive late in the file of 2026-06-13
    rows = [
        ("T1", "20260610", "transactions_20260613.parquet"),
        ("T2", "20260612", "transactions_20260613.parquet"),
        ("T3", "20260613", "transactions_20260613.parquet"),  # on time
        ("T4", "bad", "transactions_20260613.parquet"),  # no readable day
    ]
    tx = spark.createDataFrame(rows, "transaction_id string, transaction_date string, file_name string")
    plan = {(r["table_name"], r["run_day"]): r["late_rows"] for r in reports.gold_reload_plan(tx).collect()}
    d = lambda day: dt.date(2026, 6, day)
    assert {k: v for k, v in plan.items() if k[0] == "daily_account_summary"} == {("daily_account_summary", d(11)): 1}
    for table in ("customer_risk_profile", "high_risk_entities", "monthly_customer_metrics",
                  "transaction_monitoring", "monitoring_alerts"):
        assert {k[1]: v for k, v in plan.items() if k[0] == table} == {d(10): 1, d(11): 1, d(12): 2}, table
