"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", str(decimal.Decimal(repr(v)).normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def diff(spark_df, con, sql, columns=None, limit=5):
    """Multiset difference of the two results over ``columns``."""
    if columns is None:
        names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
        columns = [c for c in names if c in spark_df.columns]
    a = Counter(spark_rows(spark_df, columns))
    b = Counter(duck_rows(con, sql, columns))
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return columns, sum(a.values()), sum(b.values()), only_spark, only_duck
