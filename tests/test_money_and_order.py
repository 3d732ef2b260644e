"""Exact money arithmetic and the tie-break orders used to pick one row."""

from __future__ import annotations

import decimal
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import exact_decimal10, exact_mean, round_money
from ledgerlake.operators import latest
from ledgerlake.schemas import DROP_SCHEMAS

Q10 = decimal.Decimal("1e-10")


def _exact10(x: float) -> decimal.Decimal:
    return decimal.Decimal(x).quantize(Q10, rounding=decimal.ROUND_HALF_UP)


def test_exact_decimal10_is_the_binary_value_rounded(spark):
    rnd = random.Random(7)
    values = [0.0, -0.0, 0.1, 0.5, 1e-12, 2.5e-7, 5e-11, 1.5e-10, 5e-324, 12345678.9, -98765.4321, 123456789012.34, 2.0**52 + 2]
    values += [round(rnd.lognormvariate(8, 3), rnd.choice([2, 6, 9])) * rnd.choice([1, -1]) for _ in range(300)]
    values += [rnd.uniform(0, 1e9) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
    got = df.select("v", exact_decimal10("v").alias("d")).collect()
    for row in got:
        v = row["v"]
        if v is None or v != v:
            assert row["d"] is None
        else:
            assert row["d"] == _exact10(v), v


def test_rounding_is_half_away_from_zero_once(spark):
    df = spark.createDataFrame([(decimal.Decimal("2.345"), 1), (decimal.Decimal("-2.345"), 1), (decimal.Decimal("10"), 3), (decimal.Decimal("5"), 0)], "t decimal(28,10), n long")
    out = df.select(round_money("t").alias("r"), exact_mean("t", "n").alias("m")).collect()
    assert [r["r"] for r in out] == [decimal.Decimal("2.35"), decimal.Decimal("-2.35"), decimal.Decimal("10.00"), decimal.Decimal("5.00")]
    assert [r["m"] for r in out] == [decimal.Decimal("2.35"), decimal.Decimal("-2.35"), decimal.Decimal("3.33"), None]


def test_greatest_per_key_puts_null_lowest(spark):
    df = spark.createDataFrame(
        [("a", None, "z"), ("a", 1, None), ("a", 1, "b"), ("b", None, None), ("b", None, "x")],
        "k string, o1 long, o2 string",
    )
    got = {r["k"]: (r["o1"], r["o2"]) for r in latest.greatest_per_key(df, ["k"], ["o1", "o2"]).collect()}
    assert got == {"a": (1, "b"), "b": (None, "x")}


def test_descending_text_reverses_code_point_order(spark):
    words = ["b", "a", "ab", "", "B", "é", "abc", "a b"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    ranked = df.withColumn("r", latest._descending_text("w")).orderBy(F.col("r").desc()).collect()
    assert [r["w"] for r in ranked] == sorted(words)


def test_owner_is_latest_file_then_strongest_role_then_smallest_id(spark):
    import datetime as dt

    d1, d2 = dt.date(2026, 6, 16), dt.date(2026, 6, 17)
    rows = [
        ("A1", "C9", "Primary Owner", "20260616", d1),
        ("A1", "C5", " joint owner", "20260617", d2),
        ("A1", "C3", "Beneficiary", "20260617", d2),
        ("A2", "C8", "primary owner ", "20260617", d2),
        ("A2", "C2", "Primary Owner", "20260617", d2),
        ("A2", "C1", None, "20260617", d2),
        ("A3", "C7", "Authorized", "20260618", dt.date(2026, 6, 18)),  # after the day
    ]
    df = spark.createDataFrame(rows, "account_id string, customer_id string, relationship_type string, start_date string, file_day date")
    got = {r["account_id"]: r["customer_id"] for r in latest.resolve_owners(df, d2).collect()}
    assert got == {"A1": "C5", "A2": "C2"}


_amounts = st.floats(min_value=-1e13, max_value=1e13, allow_nan=False, allow_infinity=False) | st.floats(
    min_value=-1e-5, max_value=1e-5
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(_amounts, min_size=1, max_size=40))
def test_exact_decimal10_matches_the_decimal_value_for_generated_doubles(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for row in df.select("v", exact_decimal10("v").alias("d")).collect():
        assert row["d"] == _exact10(row["v"]), row["v"]


def test_rows_are_sorted_only_after_they_are_dealt_out_by_key(spark):
    """Sorting before the shuffle takes memory that grows with an input split."""
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "w"), ("b", None, "y")], "id string, n int, s string")
    top = latest.greatest_per_key(rows, ["id"], ["n", "s"])
    assert sorted(map(tuple, top.collect())) == [("a", 2, "w"), ("b", None, "y")]
    plan = top._jdf.queryExecution().sparkPlan().toString() + top._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[-1]
    assert "Sort" not in final[final.rindex("Exchange"):]


def test_unneeded_columns_do_not_change_the_current_transaction(spark):
    """Made-up deliveries that tie in file day and amount."""
    columns = [f.name for f in DROP_SCHEMAS["transactions"]]
    rows = [
        ("T", "20260101", "2026-01-01 10:00:00", sender, "R", 5.0, "USD", kind, text, "ATM")
        for sender, kind, text in (("A", "Wire", "z"), ("B", "Payment", "y"), ("B", "Transfer", "a"), ("B", "Transfer", "b"))
    ]
    drops = spark.createDataFrame(rows, DROP_SCHEMAS["transactions"]).withColumn("file_day", F.lit("2026-01-01").cast("date"))
    assert drops.columns[:-1] == columns
    whole = latest.current_transactions(drops)
    for needed in (["transaction_ts"], ["account_from", "amount"], ["transaction_type", "file_day"], ["description"]):
        some = latest.current_transactions(drops, needed)
        assert some.collect() == whole.select(some.columns).collect()
        assert set(some.columns) == {"transaction_id", *needed}


def test_larger_inputs_are_sorted_in_more_parts(spark, scratch, monkeypatch):
    path = str(scratch / "many-ids")
    spark.range(4000).selectExpr("id % 3000 AS id", "id AS n").write.parquet(path)
    picked = lambda: latest.greatest_per_key(spark.read.parquet(path), ["id"], ["n"])
    few = picked()
    assert latest.parts_for(spark.read.parquet(path)) is None and latest.parts_for(spark.createDataFrame([(1,)], "id int")) is None
    monkeypatch.setattr(latest, "PART_BYTES", 500)
    parts = latest.parts_for(spark.read.parquet(path))
    assert parts > 8 and picked().rdd.getNumPartitions() == parts
    assert sorted(picked().collect()) == sorted(few.collect()) == [(i, i + 3000 if i < 1000 else i) for i in range(3000)]
