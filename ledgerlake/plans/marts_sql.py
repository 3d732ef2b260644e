"""The marts restated as plain SQL over the drop tables (DuckDB dialect).

These statements are an independent second implementation used by the
tests: row-at-a-time window functions instead of aggregates over structs,
integer arithmetic for exact rounding. Each constant computes the query of
the same name for the default run day; ``loaded_at`` (the run time) is left
out.
"""

from __future__ import annotations

AS_OF = "DATE '2026-06-20'"


def file_day_sql(col: str = "file_name") -> str:
    return f"try_strptime(regexp_extract({col}, '_(\\d{{8}})\\.parquet$', 1), '%Y%m%d')::DATE"


def exact10_sql(c: str) -> str:
    """Exact value of a double rounded half away from zero to 10 places."""
    a = f"abs({c})"
    hi = f"floor({a})"
    lo = f"({a} - {hi})"
    safe_lo = f"(CASE WHEN {lo} = 0 THEN 0.5 ELSE {lo} END)"
    k = f"(53 - floor(log2({safe_lo}))::INTEGER)"
    s = f"least({k} - 10, 62)"
    m = f"({safe_lo} * pow(2.0, least({k}, 72)))::BIGINT"
    pa = f"(({m} >> 21) * 9765625)"
    pb = f"(({m} & 2097151) * 9765625)"
    a_hi = f"({pa} >> ({s} - 21))"
    a_lo = f"({pa} & ((1::BIGINT << ({s} - 21)) - 1))"
    x_int = f"({a_hi} + ((({a_lo} << 21) + {pb} + (1::BIGINT << ({s} - 1))) >> {s}))"
    x = (
        f"(CASE WHEN {lo} = 0 THEN 0::BIGINT WHEN {k} - 10 <= 62 THEN {x_int} "
        f"ELSE round({lo} * 1e10)::BIGINT END)"
    )
    mag = f"({hi}::DECIMAL(17,0) + {x}::DECIMAL(11,0) * 0.0000000001::DECIMAL(10,10))"
    return (
        f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL::DECIMAL(28,10) "
        f"WHEN {c} < 0 THEN (-{mag})::DECIMAL(28,10) ELSE {mag}::DECIMAL(28,10) END)"
    )


def exact_mean_sql(units: str, n: str, precision: int = 18) -> str:
    """Rounded mean from a HUGEINT sum in 1e-10 units and a count."""
    d = f"(({n})::HUGEINT * 100000000)"
    q = f"(sign({units}) * ((2 * abs({units}) + {d}) // (2 * {d})))"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE ({q}::DECIMAL(38,0) * 0.01)::DECIMAL({precision},2) END)"


def ratio_sql(num: str, den: str, precision: int) -> str:
    """round(num / den, 2) for non-negative counts, exact."""
    q = f"((2 * 100 * ({num})::HUGEINT + ({den})) // (2 * ({den})::HUGEINT))"
    return f"(CASE WHEN {den} = 0 THEN NULL ELSE ({q}::DECIMAL(38,0) * 0.01)::DECIMAL({precision},2) END)"


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


TX_TEXT = [
    "transaction_date",
    "transaction_timestamp",
    "account_from",
    "account_to",
    "currency",
    "transaction_type",
    "description",
    "channel",
]


def current_transactions_cte() -> str:
    order = _desc(["file_day", "amount"] + TX_TEXT)
    return f"""
tx_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {order}) AS rn
  FROM (SELECT *, {file_day_sql()} AS file_day FROM drop_transactions)
),
current_transactions AS (
  SELECT transaction_id,
    CASE WHEN regexp_full_match(transaction_date, '\\d{{8}}')
         THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS transaction_date,
    COALESCE(
      CASE WHEN regexp_full_match(transaction_timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(substr(transaction_timestamp, 1, 16), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}')
           THEN try_strptime(substr(transaction_timestamp, 1, 16), '%Y-%m-%d %H:%M') END
    ) AS transaction_ts,
    account_from, account_to,
    {exact10_sql("amount")} AS amount,
    currency, transaction_type, description, channel, file_day
  FROM tx_ranked WHERE rn = 1
)"""


def as_of_cte(name: str, table: str, key: list[str], order: list[str], cols: list[str], as_of: str = AS_OF) -> str:
    part = ", ".join(key)
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {_desc(["file_day"] + order)}) AS rn
  FROM (SELECT *, {file_day_sql()} AS file_day FROM {table}) WHERE file_day <= {as_of}
),
{name} AS (SELECT {", ".join(cols)}, file_day FROM {name}_ranked WHERE rn = 1)"""


CUSTOMER_COLS = ["customer_id", "full_name", "date_of_birth", "nationality", "occupation", "risk_score", "record_date"]
ACCOUNT_COLS = ["account_id", "account_type", "currency", "open_date", "status", "balance", "record_date"]


def current_customers_cte(as_of: str = AS_OF) -> str:
    order = ["record_date", "full_name", "date_of_birth", "nationality", "occupation", "risk_score"]
    return as_of_cte("current_customers", "drop_customers", ["customer_id"], order, CUSTOMER_COLS, as_of)


def current_accounts_cte(as_of: str = AS_OF) -> str:
    order = ["record_date", "account_type", "currency", "open_date", "status", "balance"]
    return as_of_cte("current_accounts", "drop_accounts", ["account_id"], order, ACCOUNT_COLS, as_of)


def owners_cte(as_of: str = AS_OF) -> str:
    rank = """CASE lower(trim(relationship_type))
      WHEN 'primary owner' THEN 1 WHEN 'joint owner' THEN 2
      WHEN 'authorized' THEN 3 WHEN 'beneficiary' THEN 4 ELSE 5 END"""
    return f"""
owners_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id
    ORDER BY file_day DESC, start_date DESC NULLS LAST, {rank} ASC, customer_id ASC) AS rn
  FROM (SELECT *, {file_day_sql()} AS file_day FROM drop_account_customer) WHERE file_day <= {as_of}
),
owners AS (SELECT account_id, customer_id, relationship_type FROM owners_ranked WHERE rn = 1)"""


def flagged_cte(as_of: str = AS_OF) -> str:
    """Current transactions with sender owner, score and fired rules."""
    return (
        current_transactions_cte()
        + ","
        + current_customers_cte(as_of)
        + ","
        + current_accounts_cte(as_of)
        + ","
        + owners_cte(as_of)
        + """,
flagged AS (
  SELECT t.*, o.customer_id AS customer_from, c.risk_score AS sender_risk_score,
    list_filter([CASE WHEN t.amount >= 100000 THEN 'HIGH_VALUE' END,
                 CASE WHEN c.risk_score >= 80 AND t.amount >= 50000 THEN 'HIGH_RISK_SENDER' END],
                lambda x: x IS NOT NULL) AS rule_triggered
  FROM current_transactions t
  LEFT JOIN owners o ON o.account_id = t.account_from
  LEFT JOIN current_customers c ON c.customer_id = o.customer_id
),
flagged2 AS (SELECT *, len(rule_triggered) > 0 AS is_suspicious FROM flagged)"""
    )


def _units(col: str = "amount") -> str:
    return f"sum(({col} * 10000000000)::HUGEINT)"


CURRENT_TRANSACTIONS_SQL = f"""WITH {current_transactions_cte()}
SELECT transaction_id, transaction_date, transaction_ts, account_from, account_to, amount,
  currency, transaction_type, description, channel, file_day FROM current_transactions"""

TYPED_TRANSACTIONS_SQL = f"""
WITH typed AS (
  SELECT transaction_id,
    CASE WHEN regexp_full_match(transaction_date, '\\d{{8}}')
         THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS transaction_date,
    COALESCE(
      CASE WHEN regexp_full_match(transaction_timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(substr(transaction_timestamp, 1, 16), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}')
           THEN try_strptime(substr(transaction_timestamp, 1, 16), '%Y-%m-%d %H:%M') END
    ) AS transaction_ts,
    account_from, account_to, {exact10_sql("amount")} AS amount,
    currency, transaction_type, description, channel, file_name,
    transaction_date AS raw_date, transaction_timestamp AS raw_ts
  FROM drop_transactions
)
SELECT transaction_id, transaction_date, transaction_ts, account_from, account_to, amount, currency,
  transaction_type, description, channel, file_name,
  ((raw_date IS NOT NULL AND transaction_date IS NULL)::INTEGER
   + (raw_ts IS NOT NULL AND transaction_ts IS NULL)::INTEGER)::INTEGER AS parse_errors
FROM typed"""

CURRENT_CUSTOMERS_SQL = f"WITH {current_customers_cte()} SELECT * FROM current_customers"
CURRENT_ACCOUNTS_SQL = f"WITH {current_accounts_cte()} SELECT * FROM current_accounts"
RESOLVE_OWNERS_SQL = f"WITH {owners_cte()} SELECT * FROM owners"

FLAG_SUSPICIOUS_SQL = f"""WITH {flagged_cte()}
SELECT transaction_id, customer_from, sender_risk_score, rule_triggered, is_suspicious FROM flagged2"""

def daily_summary_sql(as_of: str = AS_OF, where: str = f"f.transaction_date = {AS_OF} - INTERVAL 1 DAY") -> str:
    """Per sending account and day of the rows matching ``where``."""
    return f"""WITH {flagged_cte(as_of)}
SELECT f.account_from AS account_id, f.transaction_date, a.account_type,
  count(*) AS total_transactions,
  round(sum(f.amount), 2)::DECIMAL(18,2) AS total_amount,
  {exact_mean_sql(_units("f.amount"), "count(f.amount)")} AS avg_amount,
  round(max(f.amount), 2)::DECIMAL(18,2) AS max_amount,
  count(*) FILTER (WHERE f.is_suspicious) AS suspicious_count,
  count(*) FILTER (WHERE f.amount > 50000) AS high_value_count,
  count(DISTINCT f.account_to) AS distinct_counterparties
FROM flagged2 f JOIN current_accounts a ON a.account_id = f.account_from
WHERE {where}
GROUP BY f.account_from, f.transaction_date, a.account_type"""


DAILY_ACCOUNT_SUMMARY_SQL = daily_summary_sql()


def _customer_window_sql(where: str, group_extra: str = "", select_extra: str = "") -> str:
    return f"""WITH {flagged_cte()},
rows AS (
  SELECT f.*, c.full_name, c.risk_score FROM flagged2 f
  JOIN current_customers c ON c.customer_id = f.customer_from
  WHERE {where}
)"""


_WINDOW = f"transaction_date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}"

CUSTOMER_RISK_PROFILE_BODY = f"""
agg AS (
  SELECT customer_from AS customer_id, full_name, risk_score,
    count(*) AS n, sum(amount) AS volume, {_units()} AS units, count(amount) AS n_amount,
    count(*) FILTER (WHERE is_suspicious) AS s, count(DISTINCT account_to) AS cp,
    max(amount) AS mx, max(transaction_date) AS last_date
  FROM rows GROUP BY customer_from, full_name, risk_score
)"""


def tier_sql(score: str, s: str) -> str:
    return f"""CASE WHEN {score} >= 80 OR {s} >= 5 THEN 'Very High'
    WHEN {score} >= 60 OR {s} >= 3 THEN 'High'
    WHEN {score} >= 40 THEN 'Medium' ELSE 'Low' END"""


_PROFILE_SELECT = f"""
SELECT customer_id, full_name, risk_score::INTEGER AS risk_score, n AS total_txn_count,
  round(volume, 2)::DECIMAL(20,2) AS total_volume,
  {exact_mean_sql("units", "n_amount")} AS avg_txn_amount,
  s AS suspicious_txn_count,
  {ratio_sql("100 * s", "n", 5)} AS high_risk_txn_ratio,
  cp AS distinct_counterparties,
  round(mx, 2)::DECIMAL(18,2) AS max_single_txn,
  last_date AS last_transaction_date,
  {tier_sql("risk_score", "s")} AS risk_category"""

CUSTOMER_RISK_PROFILE_SQL = (
    _customer_window_sql(_WINDOW.replace("transaction_date", "f.transaction_date"))
    + ","
    + CUSTOMER_RISK_PROFILE_BODY
    + _PROFILE_SELECT
    + " FROM agg"
)

IDLE_CUSTOMER_RISK_PROFILE_SQL = (
    _customer_window_sql(_WINDOW.replace("transaction_date", "f.transaction_date"))
    + ","
    + CUSTOMER_RISK_PROFILE_BODY
    + """,
everyone AS (
  SELECT c.customer_id, c.full_name, c.risk_score, coalesce(a.n, 0) AS n, a.volume, a.units,
    coalesce(a.n_amount, 0) AS n_amount, coalesce(a.s, 0) AS s, coalesce(a.cp, 0) AS cp, a.mx, a.last_date
  FROM current_customers c LEFT JOIN agg a ON a.customer_id = c.customer_id
)"""
    + _PROFILE_SELECT
    + " FROM everyone"
)

MONTHLY_CUSTOMER_METRICS_SQL = (
    _customer_window_sql(
        f"f.transaction_date BETWEEN date_trunc('month', {AS_OF} - INTERVAL 6 MONTH)::DATE AND {AS_OF}"
    )
    + f"""
SELECT customer_from AS customer_id, strftime(transaction_date, '%Y-%m') AS year_month,
  count(*) AS total_transactions,
  round(sum(amount), 2)::DECIMAL(20,2) AS total_volume,
  {exact_mean_sql(_units(), "count(amount)")} AS avg_transaction_amount,
  round(max(amount), 2)::DECIMAL(18,2) AS max_transaction_amount,
  count(DISTINCT account_to) AS distinct_counterparties,
  count(*) FILTER (WHERE is_suspicious) AS suspicious_transactions,
  count(*) FILTER (WHERE amount >= 50000) AS high_value_transactions,
  {ratio_sql("count(*)", "greatest(1, count(DISTINCT transaction_date))", 10)} AS txn_frequency,
  risk_score::DECIMAL(5,2) AS risk_score_avg
FROM rows GROUP BY customer_from, strftime(transaction_date, '%Y-%m'), risk_score
ORDER BY customer_id ASC, year_month DESC"""
)

_CUSTOMER_EXPOSURE_AGG = f"""
cust_exp AS (
  SELECT customer_from AS entity_id, full_name AS entity_name,
    sum(amount) AS v, count(*) FILTER (WHERE is_suspicious) AS s,
    count(*) FILTER (WHERE amount >= 100000) AS hv, count(DISTINCT account_to) AS cp,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
  FROM rows GROUP BY customer_from, full_name
)"""

CUSTOMER_EXPOSURE_30D_SQL = (
    _customer_window_sql(_WINDOW.replace("transaction_date", "f.transaction_date"))
    + ","
    + _CUSTOMER_EXPOSURE_AGG
    + """
SELECT entity_id, entity_name, round(v, 2)::DECIMAL(20,2) AS total_volume_30d, s AS suspicious_txn_count,
  hv AS high_value_txn_count, cp AS distinct_counterparties, first_date, last_date FROM cust_exp"""
)

_ACCOUNT_EXPOSURE_AGG = f"""
legs AS (
  SELECT transaction_id, account_from AS account_id, coalesce(account_to, NULL) AS counterparty_id,
         amount, is_suspicious, transaction_date FROM flagged2 WHERE {_WINDOW}
  UNION ALL
  SELECT transaction_id, account_to AS account_id, account_from AS counterparty_id,
         amount, is_suspicious, transaction_date FROM flagged2
  WHERE {_WINDOW} AND account_to IS NOT NULL AND account_to <> account_from
),
acct_exp AS (
  SELECT l.account_id AS entity_id, a.account_type AS entity_name,
    sum(l.amount) AS v, count(*) FILTER (WHERE l.is_suspicious) AS s,
    count(*) FILTER (WHERE l.amount >= 100000) AS hv, count(DISTINCT l.counterparty_id) AS cp,
    min(l.transaction_date) AS first_date, max(l.transaction_date) AS last_date
  FROM legs l JOIN current_accounts a ON a.account_id = l.account_id
  GROUP BY l.account_id, a.account_type
)"""

ACCOUNT_EXPOSURE_30D_SQL = f"""WITH {flagged_cte()},{_ACCOUNT_EXPOSURE_AGG}
SELECT entity_id, entity_name, round(v, 2)::DECIMAL(20,2) AS total_volume_30d, s AS suspicious_txn_count,
  hv AS high_value_txn_count, cp AS distinct_counterparties, first_date, last_date FROM acct_exp"""


def _entity_tier_sql(s: str, v: str) -> str:
    return f"""CASE WHEN {s} >= 5 OR {v} >= 1000000 THEN 'Critical'
    WHEN {s} >= 3 OR {v} >= 500000 THEN 'Very High'
    WHEN {s} >= 1 OR {v} >= 200000 THEN 'High' ELSE 'Medium' END"""


HIGH_RISK_ENTITIES_SQL = (
    _customer_window_sql(_WINDOW.replace("transaction_date", "f.transaction_date"))
    + ","
    + _CUSTOMER_EXPOSURE_AGG
    + ","
    + _ACCOUNT_EXPOSURE_AGG
    + f""",
entities AS (
  SELECT *, 'Customer' AS entity_type FROM cust_exp
  UNION ALL
  SELECT *, 'Account' AS entity_type FROM acct_exp
)
SELECT entity_id, entity_type, entity_name, {_entity_tier_sql("s", "v")} AS risk_category,
  round(v, 2)::DECIMAL(20,2) AS total_volume_30d, s AS suspicious_txn_count, hv AS high_value_txn_count,
  cp AS distinct_counterparties, first_date AS first_flagged_date, last_date AS last_flagged_date,
  TRUE AS is_active, NULL::VARCHAR AS notes
FROM entities WHERE s > 0 OR v >= 100000"""
)

TRANSACTION_MONITORING_SQL = f"""WITH {flagged_cte()}
SELECT f.transaction_id, f.transaction_date, f.account_from, f.account_to, f.customer_from,
  o.customer_id AS customer_to, round(f.amount, 2)::DECIMAL(18,2) AS amount, f.transaction_type,
  f.is_suspicious, f.sender_risk_score::INTEGER AS risk_score, f.rule_triggered,
  f.is_suspicious AS alert_generated
FROM flagged2 f LEFT JOIN owners o ON o.account_id = f.account_to
WHERE f.transaction_date <= {AS_OF}"""

MONITORING_ALERTS_SQL = f"""WITH {flagged_cte()},
fired AS (
  SELECT transaction_id, customer_from, account_from, transaction_date, unnest(rule_triggered) AS alert_type
  FROM flagged2 WHERE transaction_date <= {AS_OF}
)
SELECT ('0x' || substr(md5(transaction_id || ',' || alert_type), 1, 15))::BIGINT AS alert_id,
  transaction_id, customer_from AS customer_id, account_from AS account_id, alert_type,
  'High' AS severity, transaction_date AS alert_date,
  CASE alert_type WHEN 'HIGH_VALUE' THEN 'Transaction amount of 100,000 or more'
       ELSE 'Sender with risk score of 80 or more moved 50,000 or more' END AS description,
  'New' AS status
FROM fired"""

TRANSACTION_LEGS_SQL = f"""WITH {current_transactions_cte()}
SELECT transaction_id, account_from AS account_id,
  CASE WHEN account_from = account_to THEN 'self' ELSE 'sender' END AS role,
  account_to AS counterparty_id, transaction_date, amount FROM current_transactions
UNION ALL
SELECT transaction_id, account_to, 'receiver', account_from, transaction_date, amount
FROM current_transactions WHERE account_to IS NOT NULL AND account_to <> account_from"""
