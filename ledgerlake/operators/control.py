"""Landing listings, the file ledger, the audit log and the layer cursors.

The ledger (``file_process_status``) and the audit log (``logging_table``)
are append-only event tables: a load writes an opening row and a closing
row, and the current state is derived by aggregation, so nothing is ever
updated in place. Listings and ledgers are small (one row per file or run);
they never grow with the data volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DROP_FILE_PATTERN, any_day, compact_day, iso_day, parse_seconds_ts
from ..functions.numeric import whole_number

# ------------------------------------------------------------ listings


def route_files(listing: DataFrame) -> DataFrame:
    """Classify each distinct listed path by the table and date in its name.

    A data file's leaf name is exactly ``<table>_<yyyyMMdd>.parquet`` for one
    of the five tables (case matters) with a valid date. ``folder_date`` is
    the parent folder name read as ``yyyyMMdd``.
    """
    paths = listing.select("file_path", "modified_at").dropDuplicates(["file_path"])
    leaf = F.regexp_extract("file_path", r"([^/]*)$", 1)
    folder = F.regexp_extract("file_path", r"([^/]*)/[^/]*$", 1)
    table = F.regexp_extract(leaf, DROP_FILE_PATTERN, 1)
    day = compact_day(F.regexp_extract(leaf, DROP_FILE_PATTERN, 2))
    is_data = (table != "") & day.isNotNull()
    return paths.select(
        "file_path",
        leaf.alias("filename"),
        is_data.alias("is_data_file"),
        F.when(is_data, table).alias("table_name"),
        F.when(is_data, day).alias("file_date"),
        compact_day(folder).alias("folder_date"),
        "modified_at",
    )


def data_files_in_folder(listing: DataFrame, day: _dt.date) -> DataFrame:
    """The data files listed in the folder of one day."""
    routed = route_files(listing)
    return routed.where(F.col("is_data_file") & (F.col("folder_date") == F.lit(day)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def late_landed_files(listing: DataFrame) -> DataFrame:
    """Data files whose modification day (UTC) is after their folder's day:
    a loader that reads each folder once, on its day, never sees them."""
    routed = route_files(listing).where(F.col("is_data_file") & F.col("folder_date").isNotNull())
    landed = utc_date("modified_at")
    return routed.where(landed > F.col("folder_date")).select(
        "filename",
        "folder_date",
        landed.alias("landed_date"),
        F.datediff(landed, F.col("folder_date")).alias("days_late"),
    )


# ------------------------------------------------------------ ledger

STATUS_RANK = {"success": 3, "failed": 2, "In-Progress": 1}


def _status_rank(c: str = "run_status") -> Column:
    expr = F.lit(0)
    for status, rank in STATUS_RANK.items():
        expr = F.when(F.col(c) == status, rank).otherwise(expr)
    return expr


def successful_files(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("run_status") == "success").select("filename").distinct()


def pending_files(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate files with no ``success`` row in the ledger; failed,
    unfinished and unknown files stay pending."""
    return candidates.join(successful_files(ledger), "filename", "left_anti")


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One current state per file: attempts, first and last start, the status
    of the latest attempt (ties: success, failed, In-Progress, other) and
    whether any attempt succeeded. Run ids are not unique and not used."""
    start = parse_seconds_ts("run_start_time")
    rows = ledger.select("filename", "run_status", start.alias("_start"), _status_rank().alias("_rank"))
    agg = rows.groupBy("filename").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("_start").alias("first_start"),
        F.max("_start").alias("last_start"),
        F.max(F.struct("_start", "_rank", "run_status")).alias("_last"),
        F.count_if(F.col("run_status") == "success").alias("success_count"),
    )
    return agg.select(
        "filename",
        "attempts",
        "first_start",
        "last_start",
        F.col("_last.run_status").alias("last_status"),
        "success_count",
        (F.col("success_count") > 0).alias("loaded"),
    )


def double_loaded(ledger: DataFrame) -> DataFrame:
    """Files with two or more successful loads, whose rows bronze holds
    more than once."""
    ok = ledger.where(F.col("run_status") == "success").withColumn("_start", parse_seconds_ts("run_start_time"))
    agg = ok.groupBy("filename").agg(
        F.count(F.lit(1)).alias("success_count"),
        F.min("_start").alias("first_success"),
        F.max("_start").alias("last_success"),
    )
    return agg.where(F.col("success_count") >= 2)


# ------------------------------------------------------------ audit log

RUN_KEY = ("run_id", "schema_name", "object_name", "start_date", "end_date", "filename")


def _null_text(c: str) -> Column:
    return F.when(F.col(c) == "NULL", F.lit(None)).otherwise(F.col(c))


def typed_audit(audit: DataFrame) -> DataFrame:
    """Audit rows with the text ``NULL`` read as NULL and values typed;
    unparsable values become NULL. Exact repeats count once."""
    clean = audit.distinct().select(*[_null_text(c).alias(c) for c in audit.columns])
    return clean.select(
        "run_id",
        "schema_name",
        "object_name",
        iso_day("start_date").alias("start_date"),
        iso_day("end_date").alias("end_date"),
        "filename",
        parse_seconds_ts("run_start_time").alias("run_start_time"),
        parse_seconds_ts("run_end_time").alias("run_end_time"),
        whole_number("inserted_records").alias("inserted_records"),
        whole_number("updated_records").alias("updated_records"),
        "comments",
    )


def audit_runs(audit: DataFrame) -> DataFrame:
    """One typed state per run: the opening and closing rows of a run meet
    under its six-column key (NULL equal to NULL); the row with the latest
    end time, then the most inserted records, stands for the run."""
    typed = typed_audit(audit)
    top = typed.groupBy(*RUN_KEY).agg(
        F.max(
            F.struct("run_end_time", "inserted_records", "run_start_time", "updated_records", "comments")
        ).alias("_top")
    )
    return top.select(
        *RUN_KEY,
        "_top.run_start_time",
        "_top.run_end_time",
        "_top.inserted_records",
        "_top.updated_records",
        "_top.comments",
        F.col("_top.run_end_time").isNotNull().alias("closed"),
    )


def unclosed_runs(audit: DataFrame) -> DataFrame:
    runs = audit_runs(audit).where(~F.col("closed"))
    return runs.select("run_id", "schema_name", "object_name", "start_date", "filename", "run_start_time")


def reconcile_counts(audit: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Bronze runs' reported row counts against the rows their files hold.

    ``file_counts`` has ``table_name``, ``filename`` and ``rows_loaded``.
    """
    runs = (
        audit.distinct()
        .where(F.col("schema_name") == "bronze")
        .withColumn("_n", whole_number("inserted_records"))
        .where(F.col("_n") >= 0)
    )
    per_file = runs.groupBy("filename").agg(
        F.count(F.lit(1)).alias("reported_runs"), F.sum("_n").alias("reported_total")
    )
    table = F.regexp_extract("filename", DROP_FILE_PATTERN, 1)
    per_file = per_file.withColumn("table_name", F.when(table != "", table))
    counts = file_counts.select("table_name", "filename", F.col("rows_loaded").alias("file_rows"))
    j = per_file.join(counts, ["table_name", "filename"], "left").fillna(0, subset=["file_rows"])
    return j.select(
        "filename",
        "reported_runs",
        "reported_total",
        "file_rows",
        (F.col("reported_total") == F.col("reported_runs") * F.col("file_rows")).alias("consistent"),
    )


# ------------------------------------------------------------ cursors

SEED_CURSORS = (("raw_data", "20260616", 1), ("bronze", "2026-06-16", 1), ("silver", "2026-06-16", 1))


def next_days(cursor: DataFrame) -> DataFrame:
    """The next day to process per layer, whichever day form parses."""
    return cursor.select(
        "layer_name", any_day("run_date").alias("next_day"), (F.col("is_active") == 1).alias("active")
    )


def advance(cursor: DataFrame, layer: str, days: int = 1) -> DataFrame:
    """Moves one layer's cursor ``days`` forward, keeping its text form;
    other layers and all ``is_active`` values are unchanged."""
    compact = compact_day("run_date")
    iso = iso_day("run_date")
    moved = (
        F.when(compact.isNotNull(), F.date_format(F.date_add(compact, days), "yyyyMMdd"))
        .when(iso.isNotNull(), F.date_format(F.date_add(iso, days), "yyyy-MM-dd"))
        .otherwise(F.col("run_date"))
    )
    return cursor.select(
        "layer_name",
        F.when(F.col("layer_name") == layer, moved).otherwise(F.col("run_date")).alias("run_date"),
        "is_active",
    )


def seed(cursor: DataFrame, seeds: DataFrame) -> DataFrame:
    """Adds the seed row of every layer that has none; existing rows stay."""
    return cursor.unionByName(seeds.join(cursor.select("layer_name"), "layer_name", "left_anti"))
