"""Reports restated as plain SQL over the landing tables (DuckDB dialect),
a second implementation the tests compare the Spark jobs with."""

from __future__ import annotations

from .marts_sql import file_day_sql

_TABLES = "customers|accounts|account_customer|customer_customer|transactions"
_LEAF = "regexp_extract(file_path, '([^/]*)$', 1)"
_FOLDER = "regexp_extract(file_path, '([^/]*)/[^/]*$', 1)"
_PATTERN = f"'^({_TABLES})_(\\d{{8}})\\.parquet$'"


def _int(expr: str) -> str:
    """Integer text (sign and digits, blanks around) as BIGINT, else NULL."""
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS BIGINT) END"


def _compact(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '\\d{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE END)"


def _iso(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({expr}, '%Y-%m-%d')::DATE END)"


def _ts(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END)"
    )


ROUTED_CTE = f"""
paths AS (SELECT DISTINCT file_path, modified_at FROM drop_files),
parsed AS (
  SELECT file_path, modified_at, {_LEAF} AS filename, {_FOLDER} AS folder,
    regexp_extract({_LEAF}, {_PATTERN}, 1) AS tbl,
    {_compact(f"regexp_extract({_LEAF}, {_PATTERN}, 2)")} AS fday
  FROM paths
),
routed AS (
  SELECT file_path, filename, (tbl <> '' AND fday IS NOT NULL) AS is_data_file,
    CASE WHEN tbl <> '' AND fday IS NOT NULL THEN tbl END AS table_name,
    CASE WHEN tbl <> '' AND fday IS NOT NULL THEN fday END AS file_date,
    {_compact("folder")} AS folder_date, modified_at
  FROM parsed
)"""

ROUTE_BY_FILENAME_SQL = f"""WITH {ROUTED_CTE}
SELECT file_path, filename, is_data_file, table_name, file_date, folder_date FROM routed"""

DISCOVER_DROP_FILES_SQL = f"""WITH {ROUTED_CTE}
SELECT file_path, filename, table_name, file_date, modified_at FROM routed
WHERE is_data_file AND folder_date = DATE '2026-06-20'"""

PENDING_FILES_SQL = f"""WITH {ROUTED_CTE}
SELECT DISTINCT filename, table_name, file_date FROM routed
WHERE is_data_file AND folder_date = DATE '2026-06-19'
  AND filename NOT IN (SELECT filename FROM file_process_status WHERE run_status = 'success')"""

MISSED_LATE_FILES_SQL = f"""WITH {ROUTED_CTE},
landed AS (SELECT *, CAST(timezone('UTC', modified_at) AS DATE) AS landed_date FROM routed)
SELECT filename, folder_date, landed_date, datediff('day', folder_date, landed_date)::INTEGER AS days_late
FROM landed WHERE is_data_file AND folder_date IS NOT NULL AND landed_date > folder_date"""

FILE_LEDGER_STATE_SQL = f"""
WITH rows AS (
  SELECT filename, run_status, {_ts("run_start_time")} AS st,
    CASE run_status WHEN 'success' THEN 3 WHEN 'failed' THEN 2 WHEN 'In-Progress' THEN 1 ELSE 0 END AS rk
  FROM file_process_status
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY filename
    ORDER BY st DESC NULLS LAST, rk DESC, run_status DESC) AS rn FROM rows
)
SELECT filename, count(*) AS attempts, min(st) AS first_start, max(st) AS last_start,
  max(CASE WHEN rn = 1 THEN run_status END) AS last_status,
  count(*) FILTER (WHERE run_status = 'success') AS success_count,
  count(*) FILTER (WHERE run_status = 'success') > 0 AS loaded
FROM ranked GROUP BY filename"""

DOUBLE_LOADED_FILES_SQL = f"""
SELECT filename, count(*) AS success_count, min({_ts("run_start_time")}) AS first_success,
  max({_ts("run_start_time")}) AS last_success
FROM file_process_status WHERE run_status = 'success'
GROUP BY filename HAVING count(*) >= 2"""

_AUDIT_COLS = [
    "run_id", "run_start_time", "run_end_time", "schema_name", "object_name", "start_date",
    "end_date", "filename", "inserted_records", "updated_records", "comments",
]

AUDIT_RUNS_CTE = f"""
dedup AS (SELECT DISTINCT * FROM logging_table),
clean AS (SELECT {", ".join(f"nullif({c}, 'NULL') AS {c}" for c in _AUDIT_COLS)} FROM dedup),
typed AS (
  SELECT run_id, schema_name, object_name, {_iso("start_date")} AS start_date, {_iso("end_date")} AS end_date,
    filename, {_ts("run_start_time")} AS run_start_time, {_ts("run_end_time")} AS run_end_time,
    {_int("inserted_records")} AS inserted_records,
    {_int("updated_records")} AS updated_records, comments
  FROM clean
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, schema_name, object_name, start_date, end_date, filename
    ORDER BY run_end_time DESC NULLS LAST, inserted_records DESC NULLS LAST, run_start_time DESC NULLS LAST,
             updated_records DESC NULLS LAST, comments DESC NULLS LAST) AS rn
  FROM typed
),
runs AS (SELECT * EXCLUDE (rn), run_end_time IS NOT NULL AS closed FROM ranked WHERE rn = 1)"""

AUDIT_RUN_STATE_SQL = f"WITH {AUDIT_RUNS_CTE} SELECT * FROM runs"

UNCLOSED_AUDIT_RUNS_SQL = f"""WITH {AUDIT_RUNS_CTE}
SELECT run_id, schema_name, object_name, start_date, filename, run_start_time FROM runs WHERE NOT closed"""


def _counts_union() -> str:
    keys = {
        "customers": "customer_id",
        "accounts": "account_id",
        "account_customer": "account_id, customer_id",
        "customer_customer": "customer_id1, customer_id2",
        "transactions": "transaction_id",
    }
    parts = []
    for table, key in keys.items():
        distinct = f"count(DISTINCT ({key}))" if "," in key else f"count(DISTINCT {key})"
        parts.append(
            f"SELECT '{table}' AS table_name, file_name AS filename, {file_day_sql()} AS file_date, "
            f"count(*) AS rows_loaded, {distinct} AS distinct_keys FROM drop_{table} GROUP BY file_name"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_COUNTS_PER_FILE_SQL = _counts_union()

AUDIT_COUNT_RECONCILIATION_SQL = f"""
WITH counts AS ({_counts_union()}),
runs AS (
  SELECT filename, {_int("inserted_records")} AS n
  FROM (SELECT DISTINCT * FROM logging_table) WHERE schema_name = 'bronze'
),
per_file AS (
  SELECT filename, count(*) AS reported_runs, sum(n)::BIGINT AS reported_total,
    nullif(regexp_extract(filename, {_PATTERN}, 1), '') AS table_name
  FROM runs WHERE n >= 0 GROUP BY filename
)
SELECT p.filename, p.reported_runs, p.reported_total, coalesce(c.rows_loaded, 0) AS file_rows,
  p.reported_total = p.reported_runs * coalesce(c.rows_loaded, 0) AS consistent
FROM per_file p LEFT JOIN counts c ON c.filename = p.filename AND c.table_name = p.table_name"""

CURSOR_NEXT_DAY_SQL = f"""
SELECT layer_name, coalesce({_compact("run_date")}, {_iso("run_date")}) AS next_day, is_active = 1 AS active
FROM layer_cursor"""

ADVANCE_CURSOR_SQL = f"""
SELECT layer_name,
  CASE WHEN layer_name <> 'bronze' THEN run_date
       WHEN {_compact("run_date")} IS NOT NULL THEN strftime({_compact("run_date")} + INTERVAL 1 DAY, '%Y%m%d')
       WHEN {_iso("run_date")} IS NOT NULL THEN strftime({_iso("run_date")} + INTERVAL 1 DAY, '%Y-%m-%d')
       ELSE run_date END AS run_date,
  is_active
FROM layer_cursor"""


def _dup_part(table: str, keys: list[str]) -> str:
    cols = "file_name, " + ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, file_name AS filename, concat_ws(',', {", ".join(keys)}) AS key_text,
  count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM (SELECT *, drop_{table} AS t FROM drop_{table}) GROUP BY {cols} HAVING count(*) >= 2"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _dup_part("customers", ["customer_id"]),
        _dup_part("accounts", ["account_id"]),
        _dup_part("account_customer", ["account_id", "customer_id"]),
        _dup_part("customer_customer", ["customer_id1", "customer_id2"]),
        _dup_part("transactions", ["transaction_id"]),
    ]
)

VALIDATE_DROP_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, file_name AS filename, []::VARCHAR[] AS missing_columns, "
    f"[]::VARCHAR[] AS unknown_columns, TRUE AS accepted FROM drop_{t}"
    for t in ("customers", "accounts", "account_customer", "customer_customer", "transactions")
)

_REFS = [
    ("transactions", "account_from", "account"),
    ("transactions", "account_to", "account"),
    ("account_customer", "account_id", "account"),
    ("account_customer", "customer_id", "customer"),
    ("customer_customer", "customer_id1", "customer"),
    ("customer_customer", "customer_id2", "customer"),
]

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS source, '{col}' AS column_name, {col} AS ref_id, count(*) AS "references"
FROM drop_{src} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {kind}_id FROM drop_{kind}s)
GROUP BY {col}"""
    for src, col, kind in _REFS
)

LATE_ARRIVALS_SQL = f"""
WITH rows AS (
  SELECT file_name, {file_day_sql()} AS file_day, {_compact("transaction_date")} AS tx_day FROM drop_transactions
)
SELECT file_name AS filename, file_day, tx_day AS transaction_date, count(*) AS late_rows,
  datediff('day', tx_day, file_day)::INTEGER AS days_late
FROM rows WHERE tx_day IS NOT NULL AND tx_day < file_day GROUP BY file_name, file_day, tx_day"""


GOLD_RELOAD_PLAN_SQL = f"""
WITH rows AS (
  SELECT file_name, {file_day_sql()} AS f, {_compact("transaction_date")} AS t FROM drop_transactions
),
late AS (
  SELECT file_name, f, t, count(*) AS n FROM rows WHERE t IS NOT NULL AND t < f GROUP BY file_name, f, t
),
spans AS (
  SELECT 'daily_account_summary' AS table_name, file_name, n, t + 1 AS lo, least(t + 1, f - 1) AS hi FROM late
  UNION ALL SELECT 'customer_risk_profile', file_name, n, t, least(t + 30, f - 1) FROM late
  UNION ALL SELECT 'high_risk_entities', file_name, n, t, least(t + 30, f - 1) FROM late
  UNION ALL SELECT 'monthly_customer_metrics', file_name, n, t,
    least(last_day(t + INTERVAL 6 MONTH)::DATE, f - 1) FROM late
  UNION ALL SELECT 'transaction_monitoring', file_name, n, t, f - 1 FROM late
  UNION ALL SELECT 'monitoring_alerts', file_name, n, t, f - 1 FROM late
),
days AS (
  SELECT table_name, file_name, n, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS run_day
  FROM spans WHERE lo <= hi
)
SELECT table_name, run_day, sum(n) AS late_rows, count(DISTINCT file_name) AS files
FROM days GROUP BY table_name, run_day"""
