"""Date and time parsing for drop files, ledgers and cursors.

Every parser here is null-safe: text that does not match the expected
layout becomes NULL instead of failing the job (ANSI mode raises on bad
casts, so the layout is checked with a pattern before casting).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Open end of a validity interval ("still current").
OPEN_END = _dt.date(9999, 12, 31)

# Leaf name of a data file in a daily drop: <table>_<yyyyMMdd>.parquet
DROP_FILE_PATTERN = r"^(customers|accounts|account_customer|customer_customer|transactions)_(\d{8})\.parquet$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_day(c: str | Column) -> Column:
    """Parse ``yyyyMMdd`` text into a date; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))


def iso_day(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def any_day(c: str | Column) -> Column:
    """Parse a day written either as ``yyyyMMdd`` or ``yyyy-MM-dd``."""
    return F.coalesce(compact_day(c), iso_day(c))


def file_day(file_name: str | Column = "file_name") -> Column:
    """The day encoded in a drop file name ``<table>_<yyyyMMdd>.parquet``."""
    return compact_day(F.regexp_extract(_col(file_name), r"_(\d{8})\.parquet$", 1))


def parse_seconds_ts(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``; else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c.try_cast("timestamp_ntz")
    )


def parse_minutes_ts(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` text into ``timestamp_ntz``; else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"), F.concat(c, F.lit(":00")).try_cast("timestamp_ntz")
    )


def transaction_ts(c: str | Column) -> Column:
    """Parse a transaction timestamp.

    Well-formed values are ``yyyy-MM-dd HH:mm:ss``. Some generators wrote a
    broken seconds field (``2026-06-16 06:00:S%``); for those the first 16
    characters still hold a valid minute, which is kept.
    """
    c = _col(c)
    return F.coalesce(parse_seconds_ts(c), parse_minutes_ts(F.substring(c, 1, 16)))


def lit_day(day: str | _dt.date) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``date``."""
    return F.lit(as_date(day))


def as_date(day: str | _dt.date) -> _dt.date:
    if isinstance(day, _dt.date):
        return day
    text = str(day)
    if len(text) == 8 and text.isdigit():
        return _dt.datetime.strptime(text, "%Y%m%d").date()
    return _dt.date.fromisoformat(text)
