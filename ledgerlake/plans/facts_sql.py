"""Transactions as they stood at a time, restated as plain SQL (DuckDB dialect): owners and totals are worked
out anew for every day. Used by the tests."""

from __future__ import annotations

from .history_sql import history_cte
from .marts_sql import TX_TEXT, current_transactions_cte, exact10_sql, file_day_sql


def _version(history: str, key: str, value: str) -> str:
    return f"""(SELECT coalesce(max(rec_start) FILTER (rec_start <= t.transaction_date), min(rec_start)) FROM {history} h
  WHERE h.{key} = {value} AND t.transaction_date IS NOT NULL)"""


def _owner(account: str) -> str:
    roles = "['primary owner', 'joint owner', 'authorized', 'beneficiary']"
    return f"""(SELECT arg_min(customer_id, (
    file_day > t.transaction_date, abs(file_day - t.transaction_date), -coalesce(replace(start_date, '-', '')::BIGINT, -1),
    coalesce(list_position({roles}, lower(trim(relationship_type))), 5), customer_id))
  FROM (SELECT *, {file_day_sql()} AS file_day FROM drop_account_customer) o
  WHERE o.account_id = {account} AND t.transaction_date IS NOT NULL)"""


TRANSACTION_FACTS_SQL = f"""WITH {current_transactions_cte()}, {history_cte('accounts', name='accounts')}, {history_cte('customers', name='customers')},
owned AS (
  SELECT *, {_owner('t.account_from')} AS customer_from, {_owner('t.account_to')} AS customer_to
  FROM current_transactions t
)
SELECT transaction_id, transaction_date, amount, account_from, account_to,
  {_version('accounts', 'account_id', 't.account_from')} AS from_account_start,
  {_version('accounts', 'account_id', 't.account_to')} AS to_account_start,
  customer_from, customer_to,
  {_version('customers', 'customer_id', 't.customer_from')} AS from_customer_start,
  {_version('customers', 'customer_id', 't.customer_to')} AS to_customer_start
FROM owned t"""

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["file_day", "amount", *TX_TEXT])

RESTATED_ACCOUNT_DAYS_SQL = f"""WITH deliveries AS (SELECT *, {file_day_sql()} AS file_day FROM drop_transactions),
days AS (SELECT DISTINCT file_day AS as_of FROM deliveries),
seen AS (
  SELECT as_of, d.*, row_number() OVER (PARTITION BY as_of, transaction_id ORDER BY {_ORDER}) AS rn
  FROM deliveries d JOIN days ON file_day <= as_of
),
totals AS (
  SELECT as_of, account_from, try_strptime(transaction_date, '%Y%m%d')::DATE AS day, count(*) AS n,
    coalesce(sum({exact10_sql("amount")}), 0) AS total
  FROM seen WHERE rn = 1 AND regexp_full_match(transaction_date, '\\d{{8}}') AND try_strptime(transaction_date, '%Y%m%d') IS NOT NULL
  GROUP BY ALL
),
full_totals AS (
  SELECT as_of, account_from, day, coalesce(n, 0) AS n, coalesce(total, 0) AS total,
    lag(coalesce(n, 0), 1, 0) OVER w AS n_before, lag(coalesce(total, 0), 1, 0) OVER w AS total_before
  FROM (SELECT DISTINCT account_from, day FROM totals) CROSS JOIN days LEFT JOIN totals USING (as_of, account_from, day)
  WINDOW w AS (PARTITION BY account_from, day ORDER BY as_of)
),
compared AS (
  SELECT account_from AS account_id, day AS transaction_date,
    coalesce(arg_max(n, as_of) FILTER (as_of <= day + INTERVAL 1 DAY), 0)::BIGINT AS published_transactions, arg_max(n, as_of)::BIGINT AS final_transactions,
    coalesce(arg_max(total, as_of) FILTER (as_of <= day + INTERVAL 1 DAY), 0) AS published, arg_max(total, as_of) AS final,
    max(as_of) FILTER (n <> n_before OR total <> total_before) AS last_change
  FROM full_totals GROUP BY ALL
)
SELECT account_id, transaction_date, published_transactions, final_transactions, round(published, 2)::DECIMAL(20,2) AS published_amount,
  round(final, 2)::DECIMAL(20,2) AS final_amount, last_change
FROM compared WHERE published_transactions <> final_transactions OR published <> final"""
