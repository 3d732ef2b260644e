"""The checks of delivered rows and layers restated as plain SQL (DuckDB dialect). Used by the tests."""

from __future__ import annotations

from .history_sql import SPEC_SQL, batches_cte, history_cte
from .marts_sql import file_day_sql

#: Expected labels, by table and column.
_LABELS = {
    ("customers", "nationality"): "'US','UK','IN','BR','NG','CN'",
    ("customers", "occupation"): "'Engineer','Doctor','Business Owner','Student','Retired'",
    ("accounts", "account_type"): "'Savings','Checking','Credit Card','Investment','Loan'",
    ("accounts", "currency"): "'USD','EUR','GBP'",
    ("accounts", "status"): "'Active','Dormant','Closed'",
    ("account_customer", "relationship_type"): "'Primary Owner','Joint Owner','Authorized','Beneficiary'",
    ("customer_customer", "relationship_type"): "'Family','Business Partner','Close Associate','Employer'",
    ("transactions", "currency"): "'USD'",
    ("transactions", "transaction_type"): "'Transfer','Wire','Payment','Deposit','Withdrawal'",
    ("transactions", "description"): "'Salary Credit','Rent Payment','Online Shopping','Vendor Payment','ATM Withdrawal','International Transfer'",
    ("transactions", "channel"): "'Mobile App','Internet Banking','Branch','ATM','Third Party'",
}


def _checks(table: str, column: str) -> list[tuple[str, str]]:
    found = [("filled", f"{column} IS NOT NULL")]
    if (table, column) in _LABELS:
        found.append(("accepted", f"{column} IN ({_LABELS[table, column]})"))
    if column == "risk_score":
        found.append(("range", "risk_score BETWEEN 10 AND 94"))
    if column in ("record_date", "start_date", "transaction_date"):
        found.append(("format", f"regexp_full_match({column}, '[0-9]{{8}}') AND try_strptime({column}, '%Y%m%d') IS NOT NULL"))
    if column == "transaction_timestamp":
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
        found.append(("format", f"regexp_full_match({column}, '{pattern}') AND try_strptime({column}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"))
    return found


def _report(table: str, column: str, name: str, holds: str) -> str:
    checked = "count(*)" if name == "filled" else f"count({column})"
    failed = f"count(*) FILTER (WHERE NOT ({holds})" + ("" if name == "filled" else f" AND {column} IS NOT NULL") + ")"
    return (
        f"SELECT '{table}' AS table_name, file_name AS filename, '{column}' AS column_name, '{name}' AS expectation, "
        f"{checked} AS checked_rows, {failed} AS failed_rows, {failed} = 0 AS passed FROM drop_{table} GROUP BY file_name"
    )


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _report(table, column, *check) for table, (keys, attrs, _) in SPEC_SQL.items() for column in keys + attrs for check in _checks(table, column)
)


def _reconciled(table: str) -> str:
    keys, attrs, _ = SPEC_SQL[table]
    loaded = "file_name IN (SELECT filename FROM file_process_status WHERE run_status = 'success')"
    merged = f"file_day IN (SELECT try_cast(start_date AS DATE) FROM logging_table WHERE schema_name = 'silver' AND object_name = '{table}')"
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM h.{c}" for c in keys + attrs)
    return f"""SELECT * FROM (WITH {batches_cte(table, loaded)}, {history_cte(table, f"{loaded} AND {merged}")},
loads AS (
  SELECT {file_day_sql("d.file_name")} AS file_day, count(*) AS bronze_rows FROM drop_{table} d
  JOIN file_process_status s ON s.filename = d.file_name AND s.run_status = 'success' GROUP BY ALL
)
SELECT '{table}' AS table_name, file_day, bronze_rows,
  (SELECT count(*) FROM batches b WHERE b.file_day = l.file_day) AS bronze_keys,
  (SELECT count(*) FROM hist h WHERE h.rec_start = l.file_day) AS opened_keys,
  (SELECT count(*) FROM hist h WHERE h.rec_end = l.file_day - 1) AS closed_keys,
  coalesce(m.n, 0) AS missing_keys, m.n IS NULL AS reached_silver
FROM loads l LEFT JOIN (
  SELECT b.file_day, count(*) AS n FROM batches b ANTI JOIN hist h ON {same} AND b.file_day BETWEEN h.rec_start AND h.rec_end GROUP BY ALL
) m USING (file_day))"""


BRONZE_SILVER_RECONCILIATION_SQL = " UNION ALL ".join(_reconciled(table) for table in SPEC_SQL)
