"""Suspicion rules, transaction enrichment and alerts.

A :class:`Rule` fires on a transaction whose ``amount`` (exact decimal) and
``sender_risk_score`` (the risk score of the customer owning
``account_from``) reach its thresholds. A :class:`ConditionRule` fires on any
condition over the transaction and its sender. A NULL never fires a rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_money

HIGH_VALUE_AMOUNT = 100000  # amount at or above which a transfer is high value
HIGH_RISK_SCORE = 80  # sender score at or above which a sender is high risk
HIGH_RISK_SENDER_AMOUNT = 50000  # amount that makes a high-risk sender's transfer suspicious


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    description: str
    min_amount: int
    min_score: int | None = None  # None: any sender

    def applies_to(self, score: Column) -> Column:
        return F.lit(True) if self.min_score is None else score >= F.lit(self.min_score)

    def fires(self) -> Column:
        return self.applies_to(F.col("sender_risk_score")) & (F.col("amount") >= F.lit(self.min_amount))


@dataclass(frozen=True)
class ConditionRule:
    """A rule whose condition is SQL text over the columns of current
    transactions, ``customer_from`` and ``sender_risk_score``."""

    name: str
    condition: str
    severity: str = "Medium"
    description: str = ""

    def fires(self) -> Column:
        return F.coalesce(F.expr(self.condition).cast("boolean"), F.lit(False))


DEFAULT_RULES: tuple[Rule, ...] = (
    Rule(
        "HIGH_VALUE",
        "High",
        "Transaction amount of 100,000 or more",
        min_amount=HIGH_VALUE_AMOUNT,
    ),
    Rule(
        "HIGH_RISK_SENDER",
        "High",
        "Sender with risk score of 80 or more moved 50,000 or more",
        min_amount=HIGH_RISK_SENDER_AMOUNT,
        min_score=HIGH_RISK_SCORE,
    ),
)


def owner_profile(owners: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account: its owning customer and that customer's risk score.

    ``owners`` is one row per account (see ``resolve_owners``) and
    ``customers`` one row per customer, so the result has one row per
    account. It is dimension-sized; AQE broadcasts it when its measured size
    is small and sort-merges it otherwise.
    """
    return owners.select("account_id", "customer_id").join(
        customers.select("customer_id", "risk_score"), "customer_id", "left"
    )


def rule_columns(rules: Sequence[Rule] = DEFAULT_RULES) -> dict[str, Column]:
    fired = F.array_compact(F.array(*[F.when(r.fires(), F.lit(r.name)) for r in rules]))
    return {"rule_triggered": fired, "is_suspicious": F.size(fired) > 0}


def with_sender(tx: DataFrame, profile: DataFrame) -> DataFrame:
    """Adds ``customer_from`` and ``sender_risk_score`` by the sending account."""
    p = profile.select(
        F.col("account_id").alias("account_from"),
        F.col("customer_id").alias("customer_from"),
        F.col("risk_score").alias("sender_risk_score"),
    )
    return tx.join(p, "account_from", "left")


def flag_suspicious(tx: DataFrame, profile: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Each transaction with the names of the rules it fires, in rule order."""
    flagged = with_sender(tx, profile).withColumns(rule_columns(rules))
    return flagged.select("transaction_id", "customer_from", "sender_risk_score", "rule_triggered", "is_suspicious")


def transaction_monitoring(
    tx: DataFrame,
    profile: DataFrame,
    owners: DataFrame,
    as_of,
    loaded_at: Column,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """One enriched row per transaction dated on or before ``as_of``."""
    rows = tx.where(F.col("transaction_date") <= F.lit(as_of))
    flagged = with_sender(rows, profile).withColumns(rule_columns(rules))
    to_owner = owners.select(F.col("account_id").alias("account_to"), F.col("customer_id").alias("customer_to"))
    flagged = flagged.join(to_owner, "account_to", "left")
    return flagged.select(
        "transaction_id",
        "transaction_date",
        "account_from",
        "account_to",
        "customer_from",
        "customer_to",
        round_money("amount", 18, 2).alias("amount"),
        "transaction_type",
        "is_suspicious",
        F.col("sender_risk_score").cast("int").alias("risk_score"),
        "rule_triggered",
        F.col("is_suspicious").alias("alert_generated"),
        loaded_at.alias("loaded_at"),
    )


def alert_id(transaction_id: Column, rule: Column) -> Column:
    """Stable alert id: the first 15 hex digits of MD5(id ',' rule) as a long."""
    return F.conv(F.substring(F.md5(F.concat_ws(",", transaction_id, rule)), 1, 15), 16, 10).cast("bigint")


def _rule_lookup(rules: Sequence[Rule], attr: str) -> Column:
    expr = F.lit(None).cast("string")
    for r in reversed(list(rules)):
        expr = F.when(F.col("alert_type") == r.name, F.lit(getattr(r, attr))).otherwise(expr)
    return expr


def monitoring_alerts(monitoring: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One alert per monitored transaction and fired rule, status ``New``."""
    exploded = monitoring.select(
        "transaction_id",
        "customer_from",
        "account_from",
        "transaction_date",
        F.explode("rule_triggered").alias("alert_type"),
    )
    return exploded.select(
        alert_id(F.col("transaction_id"), F.col("alert_type")).alias("alert_id"),
        "transaction_id",
        F.col("customer_from").alias("customer_id"),
        F.col("account_from").alias("account_id"),
        "alert_type",
        _rule_lookup(rules, "severity").alias("severity"),
        F.col("transaction_date").alias("alert_date"),
        _rule_lookup(rules, "description").alias("description"),
        F.lit("New").alias("status"),
    )


def transaction_legs(tx: DataFrame) -> DataFrame:
    """One row per transaction and distinct account involved.

    Roles are ``sender``, ``receiver``, or ``self`` for a transfer to the same
    account. The counterparty is the other side (the account itself for
    ``self``; NULL when the receiver is unknown). Exploding two legs turns the
    "account is sender or receiver" condition into a plain equi-key, so later
    joins and aggregates hash on ``account_id`` instead of a nested loop.
    """
    same = F.col("account_from") == F.col("account_to")
    legs = F.array(
        F.struct(
            F.col("account_from").alias("account_id"),
            F.when(same, F.lit("self")).otherwise(F.lit("sender")).alias("role"),
            F.col("account_to").alias("counterparty_id"),
        ),
        F.when(
            F.col("account_to").isNotNull() & ~F.coalesce(same, F.lit(False)),
            F.struct(
                F.col("account_to").alias("account_id"),
                F.lit("receiver").alias("role"),
                F.col("account_from").alias("counterparty_id"),
            ),
        ),
    )
    exploded = tx.select("*", F.explode(F.array_compact(legs)).alias("_leg"))
    return exploded.where(F.col("_leg.account_id").isNotNull()).select(
        "transaction_id",
        F.col("_leg.account_id").alias("account_id"),
        F.col("_leg.role").alias("role"),
        F.col("_leg.counterparty_id").alias("counterparty_id"),
        "transaction_date",
        "amount",
        "account_from",
        *[c for c in tx.columns if c == "suspicious"],
    )
