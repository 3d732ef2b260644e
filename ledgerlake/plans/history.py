"""Silver history jobs: staging a day, building and merging type 2 history,
and the checks and change logs read from it.

Each ``run_*`` function reads a landing folder and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, lit_day
from ..functions.numeric import exact_decimal10, round_money
from ..operators import latest, risk, scd2
from ..schemas import SPECS, TableSpec
from ..sources import buckets, tables
from ..sources.drops import Landing
from .marts import ACTIVITY
from .warehouse import Warehouse

STAGE_DAY = "2026-06-18"
MERGE_DAY = "2026-06-20"


def history(land: Landing, spec: TableSpec, before: str | _dt.date | None = None) -> DataFrame:
    """History of a table from its daily batches, optionally only those of
    file days before ``before``."""
    drops = land.drop_with_day(spec.name)
    if before is not None:
        drops = drops.where(F.col("file_day") < lit_day(before))
    return scd2.history_from_batches(latest.daily_batches(drops, spec), spec)


def batch_of(land: Landing, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    return latest.day_batch(land.drop_with_day(spec.name), spec, day)


def stage_day(land: Landing, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    """Exactly the rows of the day's file, repeats kept, key and attribute
    columns only. Rows of other files are excluded even when their own date
    is that day."""
    rows = land.drop_with_day(spec.name).where(F.col("file_day") == lit_day(day))
    return rows.select(*spec.columns)


def _runner(table: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return history(Landing(spark, base_dir), SPECS[table])

    run.__name__ = f"run_{table}_history"
    run.__doc__ = f"Type 2 history of {table} from every daily drop."
    return run


run_customer_history = _runner("customers")
run_account_history = _runner("accounts")
run_ownership_history = _runner("account_customer")
run_customer_link_history = _runner("customer_customer")
run_transaction_versions = _runner("transactions")


def run_scd2_daily_upsert(spark: SparkSession, base_dir: str, day=MERGE_DAY) -> DataFrame:
    """The account history before ``day`` merged with that day's batch, written as the table's new version."""
    land, spec = Landing(spark, base_dir), SPECS["accounts"]
    path = Warehouse.new(spark).silver_path(spec.name)
    tables.write_version(history(land, spec, before=day), path)
    tables.write_version(scd2.merge_day(tables.read_current(spark, path), batch_of(land, spec, day), spec, day), path)
    return tables.read_current(spark, path)


def run_expire_changed(spark: SparkSession, base_dir: str, day=MERGE_DAY) -> DataFrame:
    land, spec = Landing(spark, base_dir), SPECS["accounts"]
    return scd2.expire_changed(history(land, spec, before=day), batch_of(land, spec, day), spec, day)


def run_new_versions(spark: SparkSession, base_dir: str, day=MERGE_DAY) -> DataFrame:
    land, spec = Landing(spark, base_dir), SPECS["accounts"]
    return scd2.new_versions(history(land, spec, before=day), batch_of(land, spec, day), spec, day)


def run_version_hashes(spark: SparkSession, base_dir: str, day=STAGE_DAY) -> DataFrame:
    """The ownership rows of one day's file, stamped with digests and an
    open interval from that day."""
    land, spec = Landing(spark, base_dir), SPECS["account_customer"]
    return scd2.stamp(stage_day(land, spec, day), spec, day)


def run_stage_day(spark: SparkSession, base_dir: str, day=STAGE_DAY) -> DataFrame:
    return stage_day(Landing(spark, base_dir), SPECS["customers"], day)


def run_dedupe_batch(spark: SparkSession, base_dir: str, day=STAGE_DAY) -> DataFrame:
    return batch_of(Landing(spark, base_dir), SPECS["customers"], day)


def run_evolve_staging_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account drop rows with the history columns added where missing."""
    rows = Landing(spark, base_dir).drop("accounts").drop("file_name")
    return scd2.add_missing_columns(rows)


def run_history_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    spec = SPECS["accounts"]
    return scd2.integrity_problems(history(Landing(spark, base_dir), spec), spec)


def run_status_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd2.status_changes(history(Landing(spark, base_dir), SPECS["accounts"]))


_DELTA_COLUMNS = [c for c in SPECS["customers"].attrs if c != "record_date"]


def snapshot_delta(drops: DataFrame, day: str | _dt.date, previous: str | _dt.date) -> DataFrame:
    """Keys added, missing or changed between two customer snapshot files."""
    spec = SPECS["customers"]
    cur = latest.day_batch(drops, spec, day).alias("c")
    prev = latest.day_batch(drops, spec, previous).alias("p")
    j = cur.join(prev, F.col("c.customer_id") == F.col("p.customer_id"), "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"c.{a}").eqNullSafe(F.col(f"p.{a}")), F.lit(a)) for a in _DELTA_COLUMNS])
    )
    kind = (
        F.when(F.col("p.customer_id").isNull(), F.lit("added"))
        .when(F.col("c.customer_id").isNull(), F.lit("missing"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    out = j.select(
        F.coalesce(F.col("c.customer_id"), F.col("p.customer_id")).alias("customer_id"),
        kind.alias("change_type"),
        F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where(F.col("change_type").isNotNull())


def run_snapshot_delta(spark: SparkSession, base_dir: str, day=MERGE_DAY) -> DataFrame:
    """Customer snapshot of ``day`` against the latest earlier file day."""
    drops = Landing(spark, base_dir).drop_with_day("customers")
    # one scalar: the latest file day before ``day``
    prev = drops.where(F.col("file_day") < lit_day(day)).agg(F.max("file_day")).first()[0]
    if prev is None:
        prev = as_date(day) - _dt.timedelta(days=1)
    return snapshot_delta(drops, day, prev)


#: Account statuses under which any movement of money deserves a look,
#: compared trimmed and in lower case.
INACTIVE_STATUSES = ("dormant", "closed")


def status_on_day(events: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """Each event joined to the version of its key that was valid on its day.

    An as-of (interval) join: equality on the key plus ``day`` between the
    version's ``rec_start`` and ``rec_end``. The key equality lets Spark
    hash or sort both sides on the key; the interval is a condition checked
    within a key's few versions, so a busy key costs its events times its
    handful of versions, never a nested loop over all pairs. Versions of a
    key do not overlap, so an event meets at most one. History columns come
    out prefixed with ``h_``.
    """
    h = history.select([F.col(c).alias(f"h_{c}") for c in history.columns])
    on = (F.col(key) == F.col(f"h_{key}")) & F.col(day).between(F.col("h_rec_start"), F.col("h_rec_end"))
    return events.join(h, on, "inner").drop(f"h_{key}")


def inactive_account_activity(tx: DataFrame, account_history: DataFrame) -> DataFrame:
    """Transaction legs that move money through an account whose status on
    the transaction day was dormant or closed.

    ``tx`` is current transactions and ``account_history`` the accounts'
    type 2 history. Only inactive versions take part in the join, which
    keeps its build side small; a leg whose day no snapshot covers has no
    version and is not reported.
    """
    status = F.lower(F.trim(F.col("status")))
    inactive = account_history.where(status.isin(*INACTIVE_STATUSES)).select(
        "account_id", status.alias("status"), "rec_start", "rec_end"
    )
    legs = risk.transaction_legs(tx.where(F.col("transaction_date").isNotNull()))
    hit = status_on_day(legs, tables.lookup(inactive, "inactive"), "account_id", "transaction_date")
    return hit.select(
        "transaction_id",
        "transaction_date",
        "account_id",
        "role",
        "counterparty_id",
        F.col("h_status").alias("status_on_day"),
        F.col("h_rec_start").alias("status_since"),
        round_money("amount", 18, 2).alias("amount"),
    )


def run_inactive_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    tx = latest.current_transactions(land.drop_with_day("transactions"), ACTIVITY)
    return inactive_account_activity(tx, history(land, SPECS["accounts"]))


def account_balance_changes(drop_accounts: DataFrame) -> DataFrame:
    """Each account's balance change between consecutive snapshots that
    list it: one row per account and file day whose balance differs from
    the account's previous listed balance (NULL counts as a value, so a
    balance that appears or disappears is a change). The first listing of
    an account has no previous balance and gives no row.

    ``drop_accounts`` carries ``file_day``. The day's row of an account is
    its batch row (one per key and file day); the comparison is a ``lag``
    over each account's batches, whose count is bounded by the number of
    snapshot days, so a busy account costs no more than a quiet one.
    """
    batches = latest.daily_batches(drop_accounts, SPECS["accounts"])
    w = Window.partitionBy("account_id").orderBy("file_day")
    prev = batches.select(
        "account_id",
        "file_day",
        "balance",
        F.lag("balance").over(w).alias("previous_balance"),
        F.lag("file_day").over(w).alias("previous_day"),
    )
    changed = prev.where(F.col("previous_day").isNotNull() & ~F.col("balance").eqNullSafe(F.col("previous_balance")))
    return changed.select(
        "account_id",
        F.col("file_day").alias("snapshot_day"),
        "previous_day",
        round_money(exact_decimal10("previous_balance"), 20, 2).alias("previous_balance"),
        round_money(exact_decimal10("balance"), 20, 2).alias("balance"),
        round_money(exact_decimal10("balance") - exact_decimal10("previous_balance"), 20, 2).alias("change"),
    )


def run_account_balance_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_balance_changes(Landing(spark, base_dir).drop_with_day("accounts"))


def daily_balance_totals(account_history: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Accounts and their total balance per day, account type and currency,
    for every calendar day from ``first`` to ``last``.

    An account counts on a day with its version valid that day. Each version
    adds its balance on its first day and takes it off after its last, so
    the totals are running sums over a group's days with changes, and no
    version is expanded into days. Type and currency are compared trimmed
    and in lower case; NULL is a group of its own and a NULL balance adds 0.
    """
    norm = lambda name: F.lower(F.trim(F.col(name))).alias(name)
    balance = F.coalesce(exact_decimal10("balance"), F.lit(0))
    start = F.greatest("rec_start", lit_day(first))
    steps = F.array(
        F.struct(start.alias("day"), F.lit(1).alias("accounts"), balance.alias("balance")),
        F.struct(F.date_add("rec_end", 1).alias("day"), F.lit(-1).alias("accounts"), (-balance).alias("balance")),
    )
    valid = account_history.where((F.col("rec_start") <= lit_day(last)) & (F.col("rec_end") >= lit_day(first)))
    # a version that is still current ends on the last day there is
    valid = valid.withColumn("rec_end", F.least("rec_end", lit_day(last)))
    changes = valid.select(norm("account_type"), norm("currency"), F.inline(steps)).groupBy("account_type", "currency", "day").agg(
        F.sum("accounts").alias("accounts"), F.sum("balance").alias("balance")
    )
    by_day = Window.partitionBy("account_type", "currency").orderBy("day")
    totals = changes.select(
        "account_type", "currency", "day",
        F.sum("accounts").over(by_day).alias("accounts"),
        round_money(F.sum("balance").over(by_day), 20, 2).alias("total_balance"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day")).alias("_until"),
    )
    # a day without changes repeats the totals of the day before
    each = totals.where(F.col("day") <= lit_day(last)).withColumn("day", F.explode(F.sequence("day", "_until")))
    change = F.col("total_balance") - F.coalesce(F.lag("total_balance").over(by_day), F.lit(0))
    return each.withColumn("balance_change", F.when(F.col("day") > lit_day(first), change)).where(F.col("accounts") > 0).select(
        "day", "account_type", "currency", "accounts", "total_balance", F.col("balance_change").cast("decimal(20,2)").alias("balance_change")
    )


def historize_from_spec(rows: DataFrame, spec: TableSpec, time: str, wh: Warehouse) -> DataFrame:
    """Type 2 history of any table that ``spec`` describes, kept as a silver table under its name.

    A batch is the rows of one calendar day of the ``time`` column, one per
    key: the latest, then the greatest by the spec's compared and untracked
    columns in order. Rows without a key part or a time are left out and
    counted in the audit log. A spec that names columns the table lacks is
    refused before anything is written.
    """
    unknown = [c for c in (*spec.columns, time) if c not in rows.columns]
    if unknown:
        raise ValueError(f"{spec.name} has no columns {unknown}")
    complete = F.lit(True)
    for c in (*spec.keys, time):
        complete = complete & F.col(c).isNotNull()
    dated = rows.where(complete).select(*spec.columns, F.col(time).alias("_time"), F.col(time).cast("date").alias("file_day"))
    stored = [*spec.attrs, *spec.untracked]
    batches = latest.greatest_per_key(dated, [*spec.keys, "file_day"], ["_time", *stored]).select(*spec.columns, "file_day")
    path, started = wh.silver_path(spec.name), _dt.datetime.now(_dt.timezone.utc)
    counts = rows.agg(F.count_if(~complete).alias("left_out"), F.min(F.col(time).cast("date")).alias("first"), F.max(F.col(time).cast("date")).alias("last")).first()
    buckets.replace(scd2.history_from_batches(batches, spec), path, spec.keys, counts["last"])
    history = wh.silver(spec.name)
    wh.log_audit([dict(
        run_id=f"spec_{uuid.uuid4().hex[:12]}", run_start_time=f"{started:%Y-%m-%d %H:%M:%S}", run_end_time=f"{_dt.datetime.now(_dt.timezone.utc):%Y-%m-%d %H:%M:%S}",
        schema_name="silver", object_name=spec.name, start_date=counts["first"], end_date=counts["last"],
        inserted_records=history.count(), updated_records=0, comments=f"Left out: {counts['left_out']}",
    )])
    return history


#: User events: a version per user while the type of the last event of a day stays the same.
EVENTS = TableSpec("events", ("user_id",), ("event_type",), ("value", "props"))


def run_historize_from_spec(spark: SparkSession, base_dir: str, spec: TableSpec = EVENTS, time: str = "ts") -> DataFrame:
    return historize_from_spec(Landing(spark, base_dir).table(spec.name), spec, time, Warehouse.new(spark))


def run_daily_balance_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance totals for every day that account snapshots cover."""
    land, spec = Landing(spark, base_dir), SPECS["accounts"]
    days = land.drop_with_day(spec.name).agg(F.min("file_day").alias("first"), F.max("file_day").alias("last")).first()
    first, last = days["first"] or _dt.date.min, days["last"] or _dt.date.min
    return daily_balance_totals(history(land, spec), first, last)
