"""Read-only reports over the landing listing, ledger, audit log, cursor and
drop tables. Each ``run_*`` function takes a session and a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators import control, quality
from ..schemas import TABLE_NAMES
from ..sources import tables
from ..sources.drops import Landing
from .warehouse import Warehouse

DISCOVER_DAY = "2026-06-20"
PENDING_DAY = "2026-06-19"


def _drops(land: Landing) -> dict[str, DataFrame]:
    return {t: land.drop(t) for t in TABLE_NAMES}


def run_route_by_filename(spark: SparkSession, base_dir: str) -> DataFrame:
    return control.route_files(Landing(spark, base_dir).files).drop("modified_at")


def run_discover_drop_files(spark: SparkSession, base_dir: str, day=DISCOVER_DAY) -> DataFrame:
    files = control.data_files_in_folder(Landing(spark, base_dir).files, as_date(day))
    return files.select("file_path", "filename", "table_name", "file_date", "modified_at")


def run_pending_files(spark: SparkSession, base_dir: str, day=PENDING_DAY) -> DataFrame:
    land = Landing(spark, base_dir)
    candidates = control.data_files_in_folder(land.files, as_date(day)).select("filename", "table_name", "file_date")
    return control.pending_files(candidates.distinct(), land.ledger)


def run_missed_late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return control.late_landed_files(Landing(spark, base_dir).files)


def run_file_ledger_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return control.ledger_state(Landing(spark, base_dir).ledger)


def run_double_loaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return control.double_loaded(Landing(spark, base_dir).ledger)


def run_audit_run_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return control.audit_runs(Landing(spark, base_dir).audit)


def run_unclosed_audit_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return control.unclosed_runs(Landing(spark, base_dir).audit)


def run_audit_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    counts = quality.load_counts(_drops(land))
    return control.reconcile_counts(land.audit, counts)


def run_cursor_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return control.next_days(Landing(spark, base_dir).cursor)


def run_advance_cursor(spark: SparkSession, base_dir: str, layer: str = "bronze") -> DataFrame:
    """The cursor table with one layer moved a day on, written as its new version.

    The load jobs take this step last, so a failed load leaves the cursor.
    """
    path = Warehouse.new(spark).cursor_path
    tables.write_version(Landing(spark, base_dir).cursor, path)
    tables.write_version(control.advance(tables.read_current(spark, path), layer), path)
    return tables.read_current(spark, path)


def run_load_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.load_counts(_drops(Landing(spark, base_dir)))


def run_duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_keys(_drops(Landing(spark, base_dir)))


def run_validate_drop_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every drop file's columns against the declared ones; the ledger gets rejected files as failed."""
    checked = quality.schema_check(_drops(Landing(spark, base_dir)))
    Warehouse.new(spark).log_rejected(checked)
    return checked


def run_orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_references(_drops(Landing(spark, base_dir)))


def run_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_rows(Landing(spark, base_dir).drop("transactions"))



#: How far back each gold table's run for day D reads transactions, as the
#: span of run days a transaction day t feeds: (first run day, last run day).
#: The daily summary of D covers D - 1; the 31-day marts cover D - 30 .. D;
#: the monthly metrics cover the seven calendar months up to D's; the
#: monitoring tables cover every day up to D.
def _run_span(table: str, t):
    if table == "daily_account_summary":
        return F.date_add(t, 1), F.date_add(t, 1)
    if table in ("customer_risk_profile", "high_risk_entities"):
        return t, F.date_add(t, 30)
    if table == "monthly_customer_metrics":
        return t, F.last_day(F.add_months(t, 6))
    return t, None  # transaction_monitoring, monitoring_alerts: every later run


GOLD_TABLES = (
    "daily_account_summary",
    "customer_risk_profile",
    "monthly_customer_metrics",
    "high_risk_entities",
    "transaction_monitoring",
    "monitoring_alerts",
)


def gold_reload_plan(drop_transactions: DataFrame) -> DataFrame:
    """The gold tables and run days to rebuild because transaction rows
    arrived late.

    A run of a gold table for day D is taken to see the files dated up to
    D. A late row of transaction day t delivered in the file of day f
    (t < f) was missing from every run D < f whose window covers t. One row
    per gold table and run day: ``late_rows``, the late rows it missed, and
    ``files``, the files that carried them. Late rows are first counted per
    file and transaction day, so the expansion into run days works on a
    few rows per file, however many rows arrived late.
    """
    late = quality.late_rows(drop_transactions)
    t, f = F.col("transaction_date"), F.col("file_day")
    parts = []
    for table in GOLD_TABLES:
        lo, hi = _run_span(table, t)
        last = F.date_sub(f, 1) if hi is None else F.least(hi, F.date_sub(f, 1))
        parts.append(
            late.where(lo <= last).select(
                F.lit(table).alias("table_name"),
                F.explode(F.sequence(lo, last)).alias("run_day"),
                "filename",
                "late_rows",
            )
        )
    stale = parts[0]
    for part in parts[1:]:
        stale = stale.unionByName(part)
    return stale.groupBy("table_name", "run_day").agg(
        F.sum("late_rows").alias("late_rows"), F.count_distinct("filename").alias("files")
    )


def run_gold_reload_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_reload_plan(Landing(spark, base_dir).drop("transactions"))
