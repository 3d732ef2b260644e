"""Declared tables of the warehouse: drop files, layers, control and gold.

A :class:`TableSpec` says how a keyed source table is versioned: its key
columns and the attribute columns whose change opens a new version.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """How a keyed table is staged and historized."""

    name: str  # short table name, also the drop file prefix
    keys: tuple[str, ...]
    attrs: tuple[str, ...]
    #: columns kept in history but not compared when detecting change
    untracked: tuple[str, ...] = field(default_factory=tuple)

    @property
    def drop_table(self) -> str:
        return f"drop_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.attrs + self.untracked


CUSTOMERS = TableSpec(
    "customers",
    ("customer_id",),
    ("full_name", "date_of_birth", "nationality", "occupation", "risk_score", "record_date"),
)
ACCOUNTS = TableSpec(
    "accounts",
    ("account_id",),
    ("account_type", "currency", "open_date", "status", "balance", "record_date"),
)
ACCOUNT_CUSTOMER = TableSpec(
    "account_customer",
    ("account_id", "customer_id"),
    ("relationship_type", "start_date"),
)
CUSTOMER_CUSTOMER = TableSpec(
    "customer_customer",
    ("customer_id1", "customer_id2"),
    ("relationship_type", "start_date"),
)
TRANSACTIONS = TableSpec(
    "transactions",
    ("transaction_id",),
    (
        "transaction_date",
        "transaction_timestamp",
        "account_from",
        "account_to",
        "amount",
        "currency",
        "transaction_type",
        "description",
        "channel",
    ),
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS, ACCOUNTS, ACCOUNT_CUSTOMER, CUSTOMER_CUSTOMER, TRANSACTIONS)
}
TABLE_NAMES = tuple(SPECS)

#: Source columns of each drop file, in declared order, with their file types.
DROP_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("date_of_birth", T.DateType()),
            T.StructField("nationality", T.StringType()),
            T.StructField("occupation", T.StringType()),
            T.StructField("risk_score", T.LongType()),
            T.StructField("record_date", T.StringType()),
        ]
    ),
    "accounts": T.StructType(
        [
            T.StructField("account_id", T.StringType()),
            T.StructField("account_type", T.StringType()),
            T.StructField("currency", T.StringType()),
            T.StructField("open_date", T.DateType()),
            T.StructField("status", T.StringType()),
            T.StructField("balance", T.DoubleType()),
            T.StructField("record_date", T.StringType()),
        ]
    ),
    "account_customer": T.StructType(
        [
            T.StructField("account_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("relationship_type", T.StringType()),
            T.StructField("start_date", T.StringType()),
        ]
    ),
    "customer_customer": T.StructType(
        [
            T.StructField("customer_id1", T.StringType()),
            T.StructField("customer_id2", T.StringType()),
            T.StructField("relationship_type", T.StringType()),
            T.StructField("start_date", T.StringType()),
        ]
    ),
    "transactions": T.StructType(
        [
            T.StructField("transaction_id", T.StringType()),
            T.StructField("transaction_date", T.StringType()),
            T.StructField("transaction_timestamp", T.StringType()),
            T.StructField("account_from", T.StringType()),
            T.StructField("account_to", T.StringType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("currency", T.StringType()),
            T.StructField("transaction_type", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("channel", T.StringType()),
        ]
    ),
}

#: Columns added to a staged batch by the history merge.
HISTORY_COLUMNS = T.StructType(
    [
        T.StructField("hash_pk", T.StringType()),
        T.StructField("hash_diff", T.StringType()),
        T.StructField("rec_start", T.DateType()),
        T.StructField("rec_end", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("layer_name", T.StringType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_start_time", T.StringType()),
        T.StructField("run_status", T.StringType()),
        T.StructField("filename", T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in (
            "run_id",
            "run_start_time",
            "run_end_time",
            "schema_name",
            "object_name",
            "start_date",
            "end_date",
            "filename",
            "inserted_records",
            "updated_records",
            "comments",
        )
    ]
)


def bronze_schema(table: str) -> T.StructType:
    """Bronze keeps every source column as text plus the file and load day."""
    fields = [T.StructField(f.name, T.StringType()) for f in DROP_SCHEMAS[table]]
    fields += [T.StructField("file_name", T.StringType()), T.StructField("_load_date", T.DateType())]
    return T.StructType(fields)


def silver_schema(table: str) -> T.StructType:
    """Silver keeps the typed source columns plus the history columns."""
    return T.StructType(list(DROP_SCHEMAS[table].fields) + list(HISTORY_COLUMNS.fields))


def gold_schema(name: str) -> T.StructType:
    """Declared schema of a gold table (parsed by the active session)."""
    return T.StructType.fromDDL(GOLD_DDL[name])


#: Declared gold tables, in column order. Keys are listed in GOLD_KEYS.
GOLD_DDL: dict[str, str] = {
    "daily_account_summary": (
        "account_id string, transaction_date date, account_type string, total_transactions bigint, "
        "total_amount decimal(18,2), avg_amount decimal(18,2), max_amount decimal(18,2), "
        "suspicious_count bigint, high_value_count bigint, distinct_counterparties bigint, "
        "loaded_at timestamp_ntz"
    ),
    "customer_risk_profile": (
        "customer_id string, full_name string, risk_score int, total_txn_count bigint, "
        "total_volume decimal(20,2), avg_txn_amount decimal(18,2), suspicious_txn_count bigint, "
        "high_risk_txn_ratio decimal(5,2), distinct_counterparties bigint, max_single_txn decimal(18,2), "
        "last_transaction_date date, risk_category string, loaded_at timestamp_ntz"
    ),
    "monthly_customer_metrics": (
        "customer_id string, year_month string, total_transactions bigint, total_volume decimal(20,2), "
        "avg_transaction_amount decimal(18,2), max_transaction_amount decimal(18,2), "
        "distinct_counterparties bigint, suspicious_transactions bigint, high_value_transactions bigint, "
        "txn_frequency decimal(10,2), risk_score_avg decimal(5,2), loaded_at timestamp_ntz"
    ),
    "high_risk_entities": (
        "entity_id string, entity_type string, entity_name string, risk_category string, "
        "total_volume_30d decimal(20,2), suspicious_txn_count bigint, high_value_txn_count bigint, "
        "distinct_counterparties bigint, first_flagged_date date, last_flagged_date date, "
        "is_active boolean, notes string, loaded_at timestamp_ntz"
    ),
    "transaction_monitoring": (
        "transaction_id string, transaction_date date, account_from string, account_to string, "
        "customer_from string, customer_to string, amount decimal(18,2), transaction_type string, "
        "is_suspicious boolean, risk_score int, rule_triggered array<string>, alert_generated boolean, "
        "loaded_at timestamp_ntz"
    ),
    "monitoring_alerts": (
        "alert_id bigint, transaction_id string, customer_id string, account_id string, alert_type string, "
        "severity string, alert_date date, description string, status string"
    ),
}

GOLD_KEYS: dict[str, tuple[str, ...]] = {
    "daily_account_summary": ("account_id", "transaction_date"),
    "customer_risk_profile": ("customer_id",),
    "monthly_customer_metrics": ("customer_id", "year_month"),
    "high_risk_entities": ("entity_id", "entity_type"),
    "transaction_monitoring": ("transaction_id",),
    "monitoring_alerts": ("transaction_id", "alert_type"),
}

#: Defaults applied on write when a gold column is absent.
GOLD_DEFAULTS: dict[str, dict[str, object]] = {
    "transaction_monitoring": {"alert_generated": False},
    "monitoring_alerts": {"status": "New"},
    "high_risk_entities": {"is_active": True},
}
