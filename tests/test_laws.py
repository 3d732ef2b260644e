"""Laws the jobs promise, checked on the odd landing folder: repeating a
file's rows, or re-sending rows unchanged in a later file, changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.functions.dates import file_day
from ledgerlake.operators import latest, scd2
from ledgerlake.plans import marts
from ledgerlake.schemas import SPECS
from ledgerlake.sources.drops import Landing


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _with_repeats(df):
    """Every row of the first and last file of ``df`` delivered twice more."""
    names = [r[0] for r in df.select("file_name").distinct().orderBy("file_name").collect()]
    again = df.where(F.col("file_name").isin(names[0], names[-1]))
    return df.unionByName(again).unionByName(again)


def test_repeating_a_files_rows_changes_no_current_row(spark, odd_dir):
    land = Landing(spark, odd_dir)
    tx = land.drop("transactions")
    base = latest.current_transactions(tx.withColumn("file_day", file_day("file_name")))
    repeated = latest.current_transactions(_with_repeats(tx).withColumn("file_day", file_day("file_name")))
    assert _same(base, repeated)


def test_repeating_rows_changes_no_history(spark, odd_dir):
    land = Landing(spark, odd_dir)
    for table in ("customers", "accounts", "account_customer", "customer_customer"):
        spec = SPECS[table]
        drops = land.drop(table)
        base = scd2.history_from_batches(latest.daily_batches(drops.withColumn("file_day", file_day("file_name")), spec), spec)
        more = _with_repeats(drops).withColumn("file_day", file_day("file_name"))
        again = scd2.history_from_batches(latest.daily_batches(more, spec), spec)
        assert _same(base, again), table


def test_resending_a_snapshot_unchanged_the_next_day_adds_no_version(spark, odd_dir):
    land = Landing(spark, odd_dir)
    spec = SPECS["accounts"]
    drops = land.drop_with_day("accounts")
    last = drops.agg(F.max("file_day")).first()[0]
    hist = scd2.history_from_batches(latest.daily_batches(drops, spec), spec)
    same_batch = latest.day_batch(drops, spec, last)
    nxt = last.fromordinal(last.toordinal() + 1)
    merged = scd2.merge_day(hist, same_batch, spec, nxt)
    assert _same(hist, merged)


def test_repeating_rows_changes_no_mart(spark, odd_dir):
    land = Landing(spark, odd_dir)
    base = marts.load_inputs(spark, odd_dir, loaded_at=F.lit(None).cast("timestamp_ntz"))
    tx = _with_repeats(land.drop("transactions")).withColumn("file_day", file_day("file_name"))
    repeated = marts.MartInputs(
        as_of=base.as_of, tx=latest.current_transactions(tx), owners=base.owners,
        customers=base.customers, accounts=base.accounts, loaded_at=base.loaded_at,
    )
    for build in (marts.daily_account_summary, marts.customer_risk_profile, marts.account_exposure_30d):
        assert _same(build(base), build(repeated)), build.__name__


def test_history_as_of_a_day_equals_the_snapshot_of_that_day(spark, odd_dir):
    land = Landing(spark, odd_dir)
    for table in ("customers", "accounts", "account_customer", "customer_customer"):
        spec = SPECS[table]
        drops = land.drop_with_day(table)
        hist = scd2.history_from_batches(latest.daily_batches(drops, spec), spec)
        days = sorted(r[0] for r in drops.select("file_day").distinct().collect())
        for day in (days[0], days[len(days) // 2], days[-1]):
            cols = list(spec.keys + spec.attrs)
            from_history = scd2.as_of(hist, day).select(*cols)
            from_drops = latest.as_of_snapshot(drops, spec, day).select(*cols)
            assert _same(from_history, from_drops), (table, day)
