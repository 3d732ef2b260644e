"""History jobs restated as plain SQL over the drop tables (DuckDB dialect).

Used by the tests as a second, independent implementation: per-row window
functions where the Spark jobs aggregate structs. Digests use the same
canonical text as the jobs (ISO dates, digits, doubles as their exact value
at 10 places).
"""

from __future__ import annotations

from .marts_sql import current_transactions_cte, exact10_sql, file_day_sql

SPEC_SQL = {
    "customers": (
        ["customer_id"],
        ["full_name", "date_of_birth", "nationality", "occupation", "risk_score", "record_date"],
        ["record_date", "full_name", "date_of_birth", "nationality", "occupation", "risk_score"],
    ),
    "accounts": (
        ["account_id"],
        ["account_type", "currency", "open_date", "status", "balance", "record_date"],
        ["record_date", "account_type", "currency", "open_date", "status", "balance"],
    ),
    "account_customer": (
        ["account_id", "customer_id"],
        ["relationship_type", "start_date"],
        ["start_date", "relationship_type"],
    ),
    "customer_customer": (
        ["customer_id1", "customer_id2"],
        ["relationship_type", "start_date"],
        ["start_date", "relationship_type"],
    ),
    "transactions": (
        ["transaction_id"],
        [
            "transaction_date",
            "transaction_timestamp",
            "account_from",
            "account_to",
            "amount",
            "currency",
            "transaction_type",
            "description",
            "channel",
        ],
        [
            "transaction_date",
            "transaction_timestamp",
            "account_from",
            "account_to",
            "amount",
            "currency",
            "transaction_type",
            "description",
            "channel",
        ],
    ),
}

DOUBLE_COLUMNS = {"balance", "amount"}


def _canon(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return f"CAST({exact10_sql(c)} AS VARCHAR)"
    return f"CAST({c} AS VARCHAR)"


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def batches_cte(table: str, where: str = "TRUE", name: str = "batches") -> str:
    keys, attrs, order = SPEC_SQL[table]
    part = ", ".join(keys + ["file_day"])
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {_desc(order)}) AS rn
  FROM (SELECT *, {file_day_sql()} AS file_day FROM drop_{table}) WHERE {where}
),
{name} AS (SELECT {", ".join(keys + attrs)}, file_day FROM {name}_ranked WHERE rn = 1)"""


def history_cte(table: str, where: str = "TRUE", name: str = "hist") -> str:
    keys, attrs, _ = SPEC_SQL[table]
    part = ", ".join(keys)
    diff = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in attrs)
    cols = ", ".join(keys + attrs)
    return (
        batches_cte(table, where, f"{name}_b")
        + f""",
{name}_chg AS (
  SELECT *, row_number() OVER w AS pos, ({diff}) AS changed FROM {name}_b
  WINDOW w AS (PARTITION BY {part} ORDER BY file_day)
),
{name}_kept AS (SELECT * FROM {name}_chg WHERE pos = 1 OR changed),
{name} AS (
  SELECT {cols},
    md5(concat_ws(',', {", ".join(_canon(k) for k in keys)})) AS hash_pk,
    md5(concat_ws(',', {", ".join(_canon(a) for a in attrs)})) AS hash_diff,
    file_day AS rec_start,
    coalesce(CAST(lead(file_day) OVER w2 - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS rec_end,
    lead(file_day) OVER w2 IS NULL AS is_active
  FROM {name}_kept
  WINDOW w2 AS (PARTITION BY {part} ORDER BY file_day)
)"""
    )


def _history_sql(table: str) -> str:
    return f"WITH {history_cte(table)} SELECT * FROM hist"


CUSTOMER_HISTORY_SQL = _history_sql("customers")
ACCOUNT_HISTORY_SQL = _history_sql("accounts")
OWNERSHIP_HISTORY_SQL = _history_sql("account_customer")
CUSTOMER_LINK_HISTORY_SQL = _history_sql("customer_customer")
TRANSACTION_VERSIONS_SQL = _history_sql("transactions")

MERGE_DAY = "DATE '2026-06-20'"
STAGE_DAY = "DATE '2026-06-18'"

# By the merge law: merging day d into the history before d equals the
# history built from all batches up to d.
SCD2_DAILY_UPSERT_SQL = f"WITH {history_cte('accounts', f'file_day <= {MERGE_DAY}')} SELECT * FROM hist"

_ACCOUNT_ATTRS = SPEC_SQL["accounts"][1]
_DIFFERS = " OR ".join(f"h.{a} IS DISTINCT FROM b.{a}" for a in _ACCOUNT_ATTRS)

EXPIRE_CHANGED_SQL = f"""WITH {history_cte('accounts', f'file_day < {MERGE_DAY}')},
{batches_cte('accounts', f'file_day = {MERGE_DAY}', 'batch')[1:]}
SELECT h.account_id, h.rec_start, CAST({MERGE_DAY} - INTERVAL 1 DAY AS DATE) AS rec_end
FROM hist h JOIN batch b ON b.account_id = h.account_id
WHERE h.is_active AND ({_DIFFERS})"""

NEW_VERSIONS_SQL = f"""WITH {history_cte('accounts', f'file_day < {MERGE_DAY}')},
{batches_cte('accounts', f'file_day = {MERGE_DAY}', 'batch')[1:]}
SELECT b.{', b.'.join(['account_id'] + _ACCOUNT_ATTRS)}, {MERGE_DAY} AS rec_start
FROM batch b LEFT JOIN hist h ON h.account_id = b.account_id AND h.is_active
WHERE h.account_id IS NULL OR ({_DIFFERS})"""

VERSION_HASHES_SQL = f"""
SELECT account_id, customer_id, relationship_type, start_date,
  md5(concat_ws(',', account_id, customer_id)) AS hash_pk,
  md5(concat_ws(',', relationship_type, start_date)) AS hash_diff,
  {STAGE_DAY} AS rec_start, DATE '9999-12-31' AS rec_end, TRUE AS is_active
FROM drop_account_customer WHERE {file_day_sql()} = {STAGE_DAY}"""

_CUSTOMER_COLS = ", ".join(SPEC_SQL["customers"][0] + SPEC_SQL["customers"][1])

STAGE_DAY_SQL = f"SELECT {_CUSTOMER_COLS} FROM drop_customers WHERE {file_day_sql()} = {STAGE_DAY}"

DEDUPE_BATCH_SQL = f"""WITH {batches_cte('customers', f'file_day = {STAGE_DAY}')}
SELECT {_CUSTOMER_COLS} FROM batches"""

EVOLVE_STAGING_SCHEMA_SQL = """
SELECT account_id, account_type, currency, open_date, status, balance, record_date,
  NULL::VARCHAR AS hash_pk, NULL::VARCHAR AS hash_diff, NULL::DATE AS rec_start,
  NULL::DATE AS rec_end, NULL::BOOLEAN AS is_active
FROM drop_accounts"""

HISTORY_INTEGRITY_CHECK_SQL = f"""WITH {history_cte('accounts')},
per_key AS (
  SELECT account_id, count(*) AS versions, count(*) FILTER (WHERE is_active) AS actives,
    count(*) FILTER (WHERE is_active AND rec_end <> DATE '9999-12-31') AS open_not_last
  FROM hist GROUP BY account_id
),
overlapping AS (
  SELECT DISTINCT a.account_id FROM hist a JOIN hist b
    ON a.account_id = b.account_id AND a.rec_start < b.rec_start AND a.rec_end >= b.rec_start
),
problems AS (
  SELECT account_id, 'no_active' AS problem FROM per_key WHERE actives = 0
  UNION ALL SELECT account_id, 'several_active' FROM per_key WHERE actives > 1
  UNION ALL SELECT account_id, 'overlap' FROM overlapping
  UNION ALL SELECT account_id, 'open_not_last' FROM per_key WHERE open_not_last > 0
)
SELECT p.account_id, p.problem, k.versions FROM problems p JOIN per_key k USING (account_id)"""

STATUS_CHANGE_LOG_SQL = f"""WITH {history_cte('accounts')},
norm AS (SELECT account_id, rec_start, lower(trim(status)) AS s FROM hist WHERE status IS NOT NULL),
lagged AS (SELECT *, lag(s) OVER (PARTITION BY account_id ORDER BY rec_start) AS prev FROM norm)
SELECT account_id, rec_start AS change_date, prev AS old_status, s AS new_status
FROM lagged WHERE prev IS NOT NULL AND prev <> s"""

_DELTA = ["full_name", "date_of_birth", "nationality", "occupation", "risk_score"]

SNAPSHOT_DELTA_SQL = f"""WITH
prev_day AS (
  SELECT max({file_day_sql()}) AS d FROM drop_customers WHERE {file_day_sql()} < {MERGE_DAY}
),
{batches_cte('customers', f'file_day = {MERGE_DAY}', 'cur')[1:]},
{batches_cte('customers', f'file_day = (SELECT d FROM prev_day)', 'prv')[1:]},
j AS (
  SELECT coalesce(c.customer_id, p.customer_id) AS customer_id,
    c.customer_id IS NOT NULL AS in_c, p.customer_id IS NOT NULL AS in_p,
    list_filter([{", ".join(f"CASE WHEN c.{a} IS DISTINCT FROM p.{a} THEN '{a}' END" for a in _DELTA)}],
                lambda x: x IS NOT NULL) AS diffs
  FROM cur c FULL OUTER JOIN prv p ON c.customer_id = p.customer_id
)
SELECT customer_id,
  CASE WHEN NOT in_p THEN 'added' WHEN NOT in_c THEN 'missing' ELSE 'changed' END AS change_type,
  CASE WHEN in_c AND in_p THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_p OR NOT in_c OR len(diffs) > 0"""


INACTIVE_ACCOUNT_ACTIVITY_SQL = f"""WITH {current_transactions_cte()}, {history_cte('accounts')},
legs AS (
  SELECT transaction_id, account_from AS account_id,
    CASE WHEN account_from = account_to THEN 'self' ELSE 'sender' END AS role,
    account_to AS counterparty_id, transaction_date, amount
  FROM current_transactions WHERE transaction_date IS NOT NULL
  UNION ALL
  SELECT transaction_id, account_to, 'receiver', account_from, transaction_date, amount
  FROM current_transactions
  WHERE transaction_date IS NOT NULL AND account_to IS NOT NULL AND account_to <> account_from
)
SELECT l.transaction_id, l.transaction_date, l.account_id, l.role, l.counterparty_id,
  lower(trim(h.status)) AS status_on_day, h.rec_start AS status_since,
  round(l.amount, 2)::DECIMAL(18,2) AS amount
FROM legs l JOIN hist h
  ON h.account_id = l.account_id AND l.transaction_date BETWEEN h.rec_start AND h.rec_end
WHERE lower(trim(h.status)) IN ('dormant', 'closed')"""


ACCOUNT_BALANCE_CHANGES_SQL = f"""WITH {batches_cte('accounts')},
seq AS (
  SELECT account_id, file_day, balance,
    lag(balance) OVER w AS previous_balance, lag(file_day) OVER w AS previous_day
  FROM batches WINDOW w AS (PARTITION BY account_id ORDER BY file_day)
)
SELECT account_id, file_day AS snapshot_day, previous_day,
  round({exact10_sql("previous_balance")}, 2)::DECIMAL(20,2) AS previous_balance,
  round({exact10_sql("balance")}, 2)::DECIMAL(20,2) AS balance,
  round({exact10_sql("balance")} - {exact10_sql("previous_balance")}, 2)::DECIMAL(20,2) AS change
FROM seq
WHERE previous_day IS NOT NULL AND balance IS DISTINCT FROM previous_balance"""

#: Every version expanded into its days, then grouped.
DAILY_BALANCE_TOTALS_SQL = f"""WITH {history_cte('accounts')},
span AS (SELECT min({file_day_sql()}) AS lo, max({file_day_sql()}) AS hi FROM drop_accounts),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span),
per_day AS (
  SELECT day, lower(trim(account_type)) AS account_type, lower(trim(currency)) AS currency, count(*) AS accounts,
    round(sum(coalesce({exact10_sql('balance')}, 0)), 2)::DECIMAL(20,2) AS total_balance
  FROM days JOIN hist ON day BETWEEN rec_start AND rec_end GROUP BY ALL
)
SELECT a.*, (CASE WHEN a.day > lo THEN a.total_balance - coalesce(b.total_balance, 0) END)::DECIMAL(20,2) AS balance_change
FROM per_day a CROSS JOIN span LEFT JOIN per_day b ON b.day = a.day - 1
  AND b.account_type IS NOT DISTINCT FROM a.account_type AND b.currency IS NOT DISTINCT FROM a.currency"""

HISTORIZE_FROM_SPEC_SQL = f"""WITH ranked AS (
  SELECT *, ts::DATE AS day, row_number() OVER (PARTITION BY user_id, ts::DATE
    ORDER BY ts DESC, event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
compared AS (
  SELECT *, row_number() OVER w AS pos, event_type IS DISTINCT FROM lag(event_type) OVER w AS changed
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY user_id ORDER BY day)
)
SELECT user_id, event_type, value, props, md5(user_id::VARCHAR) AS hash_pk, md5(coalesce(event_type, '')) AS hash_diff, day AS rec_start,
  coalesce((lead(day) OVER w - INTERVAL 1 DAY)::DATE, DATE '9999-12-31') AS rec_end, lead(day) OVER w IS NULL AS is_active
FROM compared WHERE pos = 1 OR changed WINDOW w AS (PARTITION BY user_id ORDER BY day)"""
