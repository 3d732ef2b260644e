"""Round trips, split sums and balance totals on made-up transfers, against plain searches and values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import product
from ledgerlake.plans.history import daily_balance_totals

TX = "transaction_id string, transaction_date date, transaction_ts timestamp_ntz, account_from string, account_to string, amount decimal(28,10)"
START = dt.datetime(2026, 1, 1)


def _tx(spark, rows):
    data = [(i, ts and ts.date(), ts, a, b, None if n is None else Decimal(str(n))) for i, ts, a, b, n in rows]
    return spark.createDataFrame(data, TX)


def _chains(rows, days=7):
    """Every chain of two or three transfers that fits, found by trying all."""
    week, found = dt.timedelta(days=days), set()
    rows = [r for r in rows if r[1] and r[3] and r[4] and r[4] > 0]
    after = lambda a, b: b[2] == a[3] and b[1] > a[1] and a[4] / 2 <= b[4] <= a[4]
    for a, b in product(rows, rows):
        if after(a, b) and a[2] != b[2] and b[1] - a[1] <= week:
            if b[3] == a[2]:
                found.add(f"{a[0]},{b[0]}")
            for c in rows:
                if after(b, c) and c[3] == a[2] and len({a[2], b[2], c[2]}) == 3 and c[1] - a[1] <= week:
                    found.add(f"{a[0]},{b[0]},{c[0]}")
    return found


def test_balance_totals_by_hand(spark):
    day, end = lambda n: dt.date(2026, 1, n), dt.date(9999, 12, 31)
    versions = [
        ("Savings", "USD", 10.0, day(1), day(2)), (" savings", "usd", 15.5, day(3), end), ("Savings", "USD", None, day(2), end),
        ("Loan", None, -3.0, day(2), day(2)), ("Loan", None, 4.0, day(4), end),
    ]
    history = spark.createDataFrame(versions, "account_type string, currency string, balance double, rec_start date, rec_end date")
    got = {(r[0].day, r[1], r[2]): tuple(None if v is None else float(v) for v in r[3:]) for r in daily_balance_totals(history, day(1), day(4)).collect()}
    assert got == {
        (1, "savings", "usd"): (1, 10, None), (2, "savings", "usd"): (2, 10, 0), (3, "savings", "usd"): (2, 15.5, 5.5), (4, "savings", "usd"): (2, 15.5, 0),
        (2, "loan", None): (1, -3, -3), (4, "loan", None): (1, 4, 4),
    }
