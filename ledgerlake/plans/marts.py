"""Gold marts: account and customer activity, risk tiers and exposures.

Every mart reads ``current_transactions`` (one current row per transaction)
and attributes a transaction to the owner of its sending account as of the
run day ``D``. To keep the hot sending accounts from dominating a shuffle,
transactions are first aggregated by (sender, receiver[, day]) with
map-side partial aggregation; only those pair rows are joined to the owner
and customer dimensions, and re-aggregated per customer or account.

Suspicion is additive over pairs: the rules fire on ``amount >= 100000``,
or ``amount >= 50000`` when the sender's owner has a score of 80 or more,
and the owner is fixed per sending account. So a pair carries the counts of
both thresholds and picks one after the owner join. Rules with free
conditions don't add up like that; with any of them, every transaction is
judged before it is aggregated.

Money is summed exactly as ``decimal(28,10)`` and rounded half away from
zero once, on output; thresholds apply to unrounded amounts; means divide by
the count of non-null amounts.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, lit_day
from ..functions.numeric import exact_mean, exact_ratio, round_money
from ..operators import latest, risk
from ..sources import tables
from ..sources.drops import Landing
from .warehouse import Warehouse

DEFAULT_AS_OF = "2026-06-20"
WINDOW_DAYS = 30  # trailing window D-30 .. D, 31 calendar days
MONTHS_BACK = 6  # monthly metrics cover the month of D and six before
SUMMARY_HIGH_VALUE = 50000  # daily summary: strictly greater than
MONTHLY_HIGH_VALUE = 50000  # monthly metrics: at or above
EXPOSURE_HIGH_VALUE = 100000  # exposures: at or above


@dataclass
class MartInputs:
    """Inputs shared by the marts of one run day."""

    as_of: _dt.date
    tx: DataFrame  # current_transactions
    owners: DataFrame  # resolve_owners(D)
    customers: DataFrame  # current_customers(D)
    accounts: DataFrame  # current_accounts(D)
    loaded_at: Column
    rules: tuple[risk.Rule | risk.ConditionRule, ...] = risk.DEFAULT_RULES

    @property
    def profile(self) -> DataFrame:
        """Each account's owner and risk score, written anew by each call."""
        return tables.lookup(risk.owner_profile(self.owners, self.customers), "profile")

    @property
    def owned(self) -> DataFrame:
        """Accounts whose owner is known as of the day, with the owner's name and risk score."""
        customers = self.customers.select("customer_id", "full_name", "risk_score")
        return tables.lookup(self.owners.select("account_id", "customer_id").join(customers, "customer_id"), "owned")


#: Columns of current transactions that the activity marts read, and those that monitoring reads.
ACTIVITY = ("transaction_date", "account_from", "account_to", "amount")
MONITORED = (*ACTIVITY, "transaction_type")


def load_inputs(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, loaded_at: Column | None = None, needed: tuple[str, ...] | None = None) -> MartInputs:
    """Inputs from a landing folder; transactions have the ``needed`` columns only, if given."""
    land = Landing(spark, base_dir)
    d = as_date(as_of)
    return MartInputs(
        as_of=d,
        tx=latest.current_transactions(land.drop_with_day("transactions"), needed),
        owners=latest.resolve_owners(land.drop_with_day("account_customer"), d),
        customers=latest.current_customers(land.drop_with_day("customers"), d),
        accounts=latest.current_accounts(land.drop_with_day("accounts"), d),
        loaded_at=loaded_at if loaded_at is not None else F.localtimestamp(),
    )


# ---------------------------------------------------------------- helpers


def trailing(tx: DataFrame, as_of: _dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    return tx.where(F.col("transaction_date").between(F.date_sub(lit_day(as_of), days), lit_day(as_of)))


def _pair_measures(rules: tuple[risk.Rule | risk.ConditionRule, ...]) -> list[Column]:
    a = F.col("amount")
    return [
        F.count(F.lit(1)).alias("n"),
        F.count(a).alias("n_amount"),
        F.sum(a).alias("volume"),
        F.max(a).alias("max_amount"),
        F.count_if(a >= F.lit(100000)).alias("ge100k"),
        F.count_if(a >= F.lit(50000)).alias("ge50k"),
        F.count_if(a > F.lit(50000)).alias("gt50k"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        *([F.count_if(a >= F.lit(r.min_amount)).alias(f"rule_{i}") for i, r in enumerate(rules)] if _by_amount(rules) else [F.count_if("suspicious").alias("rule_0")]),
    ]


def _by_amount(rules: tuple[risk.Rule | risk.ConditionRule, ...]) -> bool:
    """Whether counts at each rule's amount tell how many transactions are suspicious."""
    return all(isinstance(r, risk.Rule) for r in rules)


def _judged(inputs: MartInputs, rows: DataFrame) -> DataFrame:
    """Transactions with ``suspicious``, if the rules need to see each one."""
    if _by_amount(inputs.rules):
        return rows
    return risk.with_sender(rows, inputs.profile).withColumn("suspicious", risk.rule_columns(inputs.rules)["is_suspicious"])


def suspicious(score: Column, rules: tuple[risk.Rule | risk.ConditionRule, ...]) -> Column:
    """How many transactions of a row fire any rule, from the counts at each
    rule's amount. The rule with the lowest amount that applies to the
    sender counts those of the others too, so its count is the greatest."""
    if not _by_amount(rules):
        return F.col("rule_0")
    none = F.lit(0).cast("bigint")
    return F.greatest(none, none, *[F.when(r.applies_to(score), F.col(f"rule_{i}")).otherwise(none) for i, r in enumerate(rules)])


def _rollup(suspicious: Column) -> list[Column]:
    """Re-aggregate pair rows: sums of the additive measures."""
    return [
        F.sum("n").alias("n"),
        F.sum("n_amount").alias("n_amount"),
        F.sum("volume").alias("volume"),
        F.max("max_amount").alias("max_amount"),
        F.sum(suspicious).alias("s"),
        F.sum("ge100k").alias("ge100k"),
        F.sum("ge50k").alias("ge50k"),
        F.sum("gt50k").alias("gt50k"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def sender_pairs(inputs: MartInputs, rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Transactions aggregated per (sender, receiver, *extra)."""
    return _judged(inputs, rows).groupBy("account_from", "account_to", *extra).agg(*_pair_measures(inputs.rules))


def _customer_pairs(inputs: MartInputs, rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sender pairs attributed to the owning customer (only customers known
    as of D), with the suspicious count resolved by the owner's score."""
    pairs = sender_pairs(inputs, rows, extra)
    # one row per account; the pairs are joined once, by sender, so that the next
    # shuffle is by customer and receiver and spreads a busy customer
    return (
        pairs.join(inputs.owned.withColumnRenamed("account_id", "account_from"), "account_from", "inner")
        .withColumn("s_pair", suspicious(F.col("risk_score"), inputs.rules))
    )


def risk_tier(score: Column, s: Column) -> Column:
    return (
        F.when((score >= 80) | (s >= 5), "Very High")
        .when((score >= 60) | (s >= 3), "High")
        .when(score >= 40, "Medium")
        .otherwise("Low")
    )


def entity_tier(s: Column, v: Column) -> Column:
    return (
        F.when((s >= 5) | (v >= 1000000), "Critical")
        .when((s >= 3) | (v >= 500000), "Very High")
        .when((s >= 1) | (v >= 200000), "High")
        .otherwise("Medium")
    )


# ---------------------------------------------------------------- marts


def daily_account_summary(inputs: MartInputs, day: _dt.date | None = None) -> DataFrame:
    """Each sending account's outgoing activity of one day (default D - 1)."""
    day = day or inputs.as_of - _dt.timedelta(days=1)
    rows = inputs.tx.where(F.col("transaction_date") == lit_day(day))
    return summarize_days(inputs, rows, inputs.loaded_at)


def daily_account_summary_all_days(inputs: MartInputs) -> DataFrame:
    """The daily summary for every transaction day at once."""
    rows = inputs.tx.where(F.col("transaction_date").isNotNull())
    return summarize_days(inputs, rows, inputs.loaded_at)


def summarize_days(inputs: MartInputs, rows: DataFrame, loaded_at: Column) -> DataFrame:
    """Per sending account and transaction day of ``rows``."""
    pairs = sender_pairs(inputs, rows, ("transaction_date",))
    score = inputs.profile.select(F.col("account_id").alias("account_from"), "risk_score")
    acct = inputs.accounts.select(F.col("account_id").alias("account_from"), "account_type")
    # one row per account and day before any join, so a busy sender is one row there
    totals = pairs.groupBy("account_from", "transaction_date").agg(
        *_rollup(F.lit(0)),
        F.count("account_to").alias("counterparties"),
        *[F.sum(c).alias(c) for c in pairs.columns if c.startswith("rule_")],
    )
    per_account = totals.join(score, "account_from", "left").withColumn("s", suspicious(F.col("risk_score"), inputs.rules))
    return per_account.join(acct, "account_from", "inner").select(
        F.col("account_from").alias("account_id"),
        "transaction_date",
        "account_type",
        F.col("n").alias("total_transactions"),
        round_money("volume", 18, 2).alias("total_amount"),
        exact_mean("volume", "n_amount", 18, 2).alias("avg_amount"),
        round_money("max_amount", 18, 2).alias("max_amount"),
        F.col("s").alias("suspicious_count"),
        F.col("gt50k").alias("high_value_count"),
        F.col("counterparties").alias("distinct_counterparties"),
        loaded_at.alias("loaded_at"),
    )


def _customer_activity(inputs: MartInputs) -> DataFrame:
    """Per customer over the trailing window: measures and distinct receivers."""
    cp = _customer_pairs(inputs, trailing(inputs.tx, inputs.as_of))
    return cp.groupBy("customer_id", "full_name", "risk_score").agg(
        *_rollup(F.col("s_pair")),
        F.count_distinct("account_to").alias("counterparties"),
    )


def _profile_columns(loaded_at: Column) -> list[Column]:
    return [
        "customer_id",
        "full_name",
        F.col("risk_score").cast("int").alias("risk_score"),
        F.col("n").alias("total_txn_count"),
        round_money("volume", 20, 2).alias("total_volume"),
        exact_mean("volume", "n_amount", 18, 2).alias("avg_txn_amount"),
        F.col("s").alias("suspicious_txn_count"),
        exact_ratio(F.col("s") * 100, F.col("n"), 5, 2).alias("high_risk_txn_ratio"),
        F.col("counterparties").alias("distinct_counterparties"),
        round_money("max_amount", 18, 2).alias("max_single_txn"),
        F.col("last_date").alias("last_transaction_date"),
        risk_tier(F.col("risk_score"), F.col("s")).alias("risk_category"),
        loaded_at.alias("loaded_at"),
    ]


def customer_risk_profile(inputs: MartInputs) -> DataFrame:
    """Trailing 31-day outgoing activity per active customer with a tier."""
    return _customer_activity(inputs).select(*_profile_columns(inputs.loaded_at))


def idle_customer_risk_profile(inputs: MartInputs) -> DataFrame:
    """The risk profile for every customer known as of D; customers with no
    outgoing activity get zero counts, NULL money and a tier by score."""
    act = _customer_activity(inputs).drop("full_name", "risk_score")
    everyone = inputs.customers.select("customer_id", "full_name", "risk_score")
    joined = everyone.join(act, "customer_id", "left").fillna(0, subset=["n", "s", "counterparties"])
    return joined.select(*_profile_columns(inputs.loaded_at))


def monthly_customer_metrics(inputs: MartInputs) -> DataFrame:
    """Per customer and calendar month, from the first day of the month six
    months before D's month up to D."""
    d = lit_day(inputs.as_of)
    start = F.trunc(F.add_months(d, -MONTHS_BACK), "month")
    rows = inputs.tx.where(F.col("transaction_date").between(start, d))
    cp = _customer_pairs(inputs, rows, ("transaction_date",)).withColumn(
        "year_month", F.date_format("transaction_date", "yyyy-MM")
    )
    agg = cp.groupBy("customer_id", "year_month", "risk_score").agg(
        *_rollup(F.col("s_pair")),
        F.count_distinct("account_to").alias("counterparties"),
        F.count_distinct("transaction_date").alias("active_days"),
    )
    return agg.select(
        "customer_id",
        "year_month",
        F.col("n").alias("total_transactions"),
        round_money("volume", 20, 2).alias("total_volume"),
        exact_mean("volume", "n_amount", 18, 2).alias("avg_transaction_amount"),
        round_money("max_amount", 18, 2).alias("max_transaction_amount"),
        F.col("counterparties").alias("distinct_counterparties"),
        F.col("s").alias("suspicious_transactions"),
        F.col("ge50k").alias("high_value_transactions"),
        exact_ratio(F.col("n"), F.greatest(F.lit(1), F.col("active_days")), 10, 2).alias("txn_frequency"),
        F.col("risk_score").cast("decimal(5,2)").alias("risk_score_avg"),
        inputs.loaded_at.alias("loaded_at"),
    )


def _exposure_columns(name: str) -> list[Column]:
    return [
        F.col("entity_id"),
        F.col(name).alias("entity_name"),
        round_money("volume", 20, 2).alias("total_volume_30d"),
        F.col("s").alias("suspicious_txn_count"),
        F.col("ge100k").alias("high_value_txn_count"),
        F.col("counterparties").alias("distinct_counterparties"),
        "first_date",
        "last_date",
    ]


def _customer_exposure_raw(inputs: MartInputs) -> DataFrame:
    act = _customer_activity(inputs)
    return act.withColumnRenamed("customer_id", "entity_id")


def customer_exposure_30d(inputs: MartInputs) -> DataFrame:
    """Trailing 31-day outgoing totals per customer."""
    return _customer_exposure_raw(inputs).select(*_exposure_columns("full_name"))


def _account_exposure_raw(inputs: MartInputs) -> DataFrame:
    legs = risk.transaction_legs(_judged(inputs, trailing(inputs.tx, inputs.as_of)))
    # pre-aggregate legs per (account, counterparty, sender)
    per_pair = legs.groupBy("account_id", "counterparty_id", "account_from").agg(*_pair_measures(inputs.rules))
    score = inputs.profile.select(F.col("account_id").alias("account_from"), "risk_score")
    acct = inputs.accounts.select("account_id", "account_type")
    scored = per_pair.join(score, "account_from", "left").withColumn("s_pair", suspicious(F.col("risk_score"), inputs.rules))
    per_account = scored.groupBy("account_id").agg(
        *_rollup(F.col("s_pair")), F.count_distinct("counterparty_id").alias("counterparties")
    )
    return per_account.join(acct, "account_id", "inner").withColumnRenamed("account_id", "entity_id")


def account_exposure_30d(inputs: MartInputs) -> DataFrame:
    """Trailing 31-day totals per account, as sender or receiver; the other
    side is the counterparty (the account itself for a self-transfer)."""
    return _account_exposure_raw(inputs).select(*_exposure_columns("account_type"))


#: Buckets of a counterparty sketch, as a power of two. The standard error is
#: about 1.2%, so an estimate lies within 5% of the true count with near certainty.
COUNTERPARTY_SKETCH = 13


def approx_counterparties_30d(inputs: MartInputs) -> DataFrame:
    """A cheap estimate of each account's distinct counterparties over the
    trailing window, for the accounts ``account_exposure_30d`` reports.

    One aggregate of HyperLogLog sketches per account over the legs: each
    task merges its rows into one sketch per account before the shuffle, so
    the shuffle carries sketches, not (account, counterparty) pairs. A sketch
    starts small and grows to 8 KB only for accounts with many
    counterparties."""
    legs = risk.transaction_legs(trailing(inputs.tx, inputs.as_of))
    per_account = legs.groupBy("account_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("counterparty_id", COUNTERPARTY_SKETCH)).alias("estimate")
    )
    known = inputs.accounts.select("account_id")
    return per_account.join(known, "account_id", "inner").select(
        F.col("account_id").alias("entity_id"), F.col("estimate").cast("bigint").alias("approx_distinct_counterparties")
    )


def high_risk_entities(inputs: MartInputs) -> DataFrame:
    """Customers and accounts whose trailing activity is suspicious or large."""
    cust = _customer_exposure_raw(inputs).select(
        "entity_id", F.lit("Customer").alias("entity_type"), F.col("full_name").alias("entity_name"),
        "volume", "s", "ge100k", "counterparties", "first_date", "last_date",
    )
    acct = _account_exposure_raw(inputs).select(
        "entity_id", F.lit("Account").alias("entity_type"), F.col("account_type").alias("entity_name"),
        "volume", "s", "ge100k", "counterparties", "first_date", "last_date",
    )
    both = cust.unionByName(acct).where((F.col("s") > 0) | (F.col("volume") >= F.lit(100000)))
    return both.select(
        "entity_id",
        "entity_type",
        "entity_name",
        entity_tier(F.col("s"), F.col("volume")).alias("risk_category"),
        round_money("volume", 20, 2).alias("total_volume_30d"),
        F.col("s").alias("suspicious_txn_count"),
        F.col("ge100k").alias("high_value_txn_count"),
        F.col("counterparties").alias("distinct_counterparties"),
        F.col("first_date").alias("first_flagged_date"),
        F.col("last_date").alias("last_flagged_date"),
        F.lit(True).alias("is_active"),
        F.lit(None).cast("string").alias("notes"),
        inputs.loaded_at.alias("loaded_at"),
    )


def transaction_monitoring(inputs: MartInputs) -> DataFrame:
    profile = inputs.profile
    return risk.transaction_monitoring(inputs.tx, profile, profile, inputs.as_of, inputs.loaded_at, inputs.rules)


def monitoring_alerts(inputs: MartInputs) -> DataFrame:
    return risk.monitoring_alerts(transaction_monitoring(inputs), inputs.rules)


def flag_suspicious(inputs: MartInputs) -> DataFrame:
    return risk.flag_suspicious(inputs.tx, inputs.profile, inputs.rules)


# ------------------------------------------------- entry points (spark, dir)


def run_daily_account_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return daily_account_summary(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_customer_risk_profile(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_risk_profile(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_idle_customer_risk_profile(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return idle_customer_risk_profile(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_monthly_customer_metrics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The monthly metrics, ordered by customer with the newest month first."""
    return monthly_customer_metrics(load_inputs(spark, base_dir, as_of, needed=ACTIVITY)).orderBy(F.asc("customer_id"), F.desc("year_month"))


def run_customer_exposure_30d(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_exposure_30d(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_account_exposure_30d(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return account_exposure_30d(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_approx_counterparties_30d(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_counterparties_30d(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_high_risk_entities(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return high_risk_entities(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_transaction_monitoring(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return transaction_monitoring(load_inputs(spark, base_dir, as_of, needed=MONITORED))


def run_monitoring_alerts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return monitoring_alerts(load_inputs(spark, base_dir, as_of, needed=MONITORED))


def run_flag_suspicious(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return flag_suspicious(load_inputs(spark, base_dir, as_of, needed=ACTIVITY))


def run_resolve_owners(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return load_inputs(spark, base_dir, as_of).owners


def run_current_customers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return load_inputs(spark, base_dir, as_of).customers


def run_current_accounts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return load_inputs(spark, base_dir, as_of).accounts


def run_current_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.current_transactions(Landing(spark, base_dir).drop_with_day("transactions"))


def run_typed_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered transaction row, typed; the audit log gets the number of unreadable values."""
    rows = Landing(spark, base_dir).drop("transactions")
    Warehouse.new(spark).log_unreadable(rows)
    return latest.typed_transactions(rows)


def run_transaction_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = latest.current_transactions(Landing(spark, base_dir).drop_with_day("transactions"), ACTIVITY)
    return risk.transaction_legs(tx).drop("account_from")
