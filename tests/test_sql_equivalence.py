"""Every query that has a SQL statement of the same result must return the
same multiset of rows as DuckDB running that statement over the same
Parquet tables, on the smallest landing folder and on the one with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import diff, duck_connect
from ledgerlake.plans import  reports, reports_sql


@pytest.fixture(scope="module", params=["small", "odd"])
def landing(request, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    con = duck_connect(base)
    yield base, con
    con.close()


def test_audit_counts_parse_alike_in_both_engines(spark, scratch):
    # made-up audit rows for the test, with count texts that are not plain integers
    base = scratch / "odd_audit"
    counts = [" 12", "1.5", "1e3", "NULL", "-1", "99999999999999999999", "+7", "0x10", None]
    rows = [
        (f"r{i}", "2026-06-20 10:00:00", "2026-06-20 10:05:00", "bronze", "accounts", "2026-06-20", "2026-06-20",
         "accounts_20260620.parquet", c, c, "Loaded")
        for i, c in enumerate(counts)
    ]
    cols = ["run_id", "run_start_time", "run_end_time", "schema_name", "object_name", "start_date", "end_date",
            "filename", "inserted_records", "updated_records", "comments"]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).write.parquet(f"{base}/logging_table.parquet")
    con = duck_connect(str(base))
    df = reports.run_audit_run_state(spark, str(base))
    _, n_spark, n_duck, only_spark, only_duck = diff(df, con, reports_sql.AUDIT_RUN_STATE_SQL)
    assert n_spark == n_duck == len(counts) and not only_spark and not only_duck, (only_spark, only_duck)
    parsed = {r["run_id"]: r["inserted_records"] for r in df.collect()}
    assert parsed == {"r0": 12, "r1": None, "r2": None, "r3": None, "r4": -1, "r5": None, "r6": 7, "r7": None, "r8": None}
