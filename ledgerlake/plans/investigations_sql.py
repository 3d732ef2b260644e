"""The searches for suspicious flows restated as plain SQL (DuckDB dialect),
by joining every transfer with every other. Used by the tests."""

from __future__ import annotations

from .marts_sql import AS_OF, current_transactions_cte, file_day_sql, flagged_cte, tier_sql

_MOVES = f"""{current_transactions_cte()},
moves AS (SELECT * FROM current_transactions WHERE account_to IS NOT NULL AND transaction_ts IS NOT NULL AND amount > 0)"""


def _follows(a: str, b: str) -> str:
    return (
        f"{b}.account_from = {a}.account_to AND {b}.transaction_ts > {a}.transaction_ts "
        f"AND {b}.amount <= {a}.amount AND {b}.amount >= 0.5 * {a}.amount"
    )


def _trip(last: str, ids: str, via: str) -> str:
    return (
        f"SELECT {ids} AS transaction_ids, a.account_from AS account_id, {via} AS via, a.transaction_ts AS started_at, "
        f"{last}.transaction_ts AS returned_at, round(a.amount, 2)::DECIMAL(18,2) AS amount_sent, "
        f"round({last}.amount, 2)::DECIMAL(18,2) AS amount_returned"
    )


ROUND_TRIP_TRANSFERS_SQL = f"""WITH {_MOVES}
{_trip("b", "a.transaction_id || ',' || b.transaction_id", "b.account_from")}
FROM moves a JOIN moves b ON {_follows("a", "b")}
WHERE b.account_to = a.account_from AND a.account_from <> b.account_from AND b.transaction_ts <= a.transaction_ts + INTERVAL 168 HOUR
UNION ALL
{_trip("c", "a.transaction_id || ',' || b.transaction_id || ',' || c.transaction_id", "b.account_from || ',' || c.account_from")}
FROM moves a JOIN moves b ON {_follows("a", "b")} JOIN moves c ON {_follows("b", "c")}
WHERE c.account_to = a.account_from AND a.account_from <> b.account_from AND a.account_from <> c.account_from
  AND b.account_from <> c.account_from AND c.transaction_ts <= a.transaction_ts + INTERVAL 168 HOUR"""

STRUCTURED_TRANSFERS_SQL = f"""WITH {current_transactions_cte()},
small AS (SELECT * FROM current_transactions WHERE amount > 0 AND amount < 100000 AND transaction_date IS NOT NULL),
ends AS (
  SELECT DISTINCT a.account_from, a.transaction_date AS day FROM small a
  WHERE (SELECT sum(b.amount) FROM small b WHERE b.account_from = a.account_from
         AND b.transaction_date BETWEEN a.transaction_date - 2 AND a.transaction_date) >= 100000
),
marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY account_from ORDER BY day) <= 2 THEN 0 ELSE 1 END AS opens FROM ends
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY account_from ORDER BY day) AS episode FROM marked),
spans AS (SELECT account_from, episode, min(day) - 2 AS lo, max(day) AS hi FROM numbered GROUP BY ALL)
SELECT s.account_from AS account_id, min(t.transaction_date) AS first_date, max(t.transaction_date) AS last_date, count(*) AS transfers,
  round(sum(t.amount), 2)::DECIMAL(20,2) AS total_amount, round(max(t.amount), 2)::DECIMAL(18,2) AS max_amount,
  count(DISTINCT t.account_to) AS distinct_receivers
FROM spans s JOIN small t ON t.account_from = s.account_from AND t.transaction_date BETWEEN lo AND hi
GROUP BY s.account_from, s.episode"""


_WINDOW = f"transaction_date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}"

SUSPICION_RULE_BACKTEST_SQL = f"""WITH {flagged_cte()},
judged AS (
  SELECT c.customer_id, c.risk_score, len(rule_triggered) AS cur,
    len(rule_triggered) + coalesce(amount >= 50000 AND lower(trim(description)) = 'international transfer', FALSE)::INT AS prop
  FROM flagged2 f JOIN current_customers c ON c.customer_id = f.customer_from WHERE {_WINDOW}
),
counted AS (
  SELECT customer_id, risk_score, sum(cur)::BIGINT AS current_alerts, sum(prop)::BIGINT AS proposed_alerts,
    count(*) FILTER (WHERE cur > 0) AS current_suspicious, count(*) FILTER (WHERE prop > 0) AS proposed_suspicious
  FROM judged GROUP BY ALL
)
SELECT customer_id, current_alerts, proposed_alerts, current_suspicious, proposed_suspicious,
  {tier_sql("risk_score", "current_suspicious")} AS current_category, {tier_sql("risk_score", "proposed_suspicious")} AS proposed_category
FROM counted WHERE current_alerts <> proposed_alerts OR current_suspicious <> proposed_suspicious"""


def _list(values: str) -> str:
    return f"coalesce(string_agg(DISTINCT {values}, ', ' ORDER BY {values}), '')"


INVESTIGATION_CASES_SQL = f"""WITH {flagged_cte()},
alerts AS (SELECT *, unnest(rule_triggered) AS rule FROM flagged2 WHERE {_WINDOW} AND customer_from IS NOT NULL),
sums AS (SELECT customer_from, sum(amount) AS total FROM flagged2 WHERE is_suspicious AND {_WINDOW} GROUP BY ALL),
links AS (
  SELECT *, {file_day_sql()} AS file_day FROM drop_customer_customer WHERE {file_day_sql()} <= {AS_OF}
  QUALIFY file_day = max(file_day) OVER ()
),
linked AS (SELECT customer_id1 AS own, customer_id2 AS other FROM links UNION SELECT customer_id2, customer_id1 FROM links),
lists AS (SELECT own, {_list("other")} AS linked_customers FROM linked WHERE own <> other GROUP BY own)
SELECT a.customer_from AS customer_id, any_value(c.full_name) AS full_name, any_value(c.risk_score) AS risk_score, count(*) AS alerts,
  count(DISTINCT transaction_id) AS flagged_transactions, round(any_value(s.total), 2)::DECIMAL(20,2) AS flagged_amount,
  min(transaction_date) AS first_alert, max(transaction_date) AS last_alert, {_list("rule")} AS rules, {_list("account_from")} AS accounts,
  {_list("account_to")} AS receivers, coalesce(any_value(l.linked_customers), '') AS linked_customers
FROM alerts a JOIN sums s ON s.customer_from = a.customer_from
LEFT JOIN current_customers c ON c.customer_id = a.customer_from LEFT JOIN lists l ON l.own = a.customer_from
GROUP BY a.customer_from"""
