"""What delivered rows are expected to hold, checked for all columns at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A named condition on one column. Only ``filled`` judges NULLs; the others skip them."""

    column: str
    name: str
    holds: Column

    def checked(self) -> Column:
        return F.lit(True) if self.name == "filled" else F.col(self.column).isNotNull()

    def fails(self) -> Column:
        return self.checked() & ~F.coalesce(self.holds, F.lit(False))


def filled(column: str) -> Expectation:
    return Expectation(column, "filled", F.col(column).isNotNull())


def accepted(column: str, values: Sequence[str]) -> Expectation:
    """One of some values, exact in case and blanks."""
    return Expectation(column, "accepted", F.col(column).isin(*values))


def within(column: str, low: int, high: int) -> Expectation:
    return Expectation(column, "range", F.col(column).between(low, high))


def readable(column: str, parsed: Column) -> Expectation:
    """Text that ``parsed`` can read."""
    return Expectation(column, "format", parsed.isNotNull())


def failures_per_file(rows: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """For each file, column and expectation, how many rows were checked and how many failed: one pass over the rows."""
    counts = [c for i, e in enumerate(expectations) for c in (F.count_if(e.checked()).alias(f"_c{i}"), F.count_if(e.fails()).alias(f"_f{i}"))]
    line = lambda i, e: F.struct(
        F.lit(e.column).alias("column_name"), F.lit(e.name).alias("expectation"), F.col(f"_c{i}").alias("checked_rows"), F.col(f"_f{i}").alias("failed_rows")
    )
    per_file = rows.groupBy(F.col("file_name").alias("filename")).agg(*counts)
    report = per_file.select("filename", F.inline(F.array(*[line(i, e) for i, e in enumerate(expectations)])))
    return report.withColumn("passed", F.col("failed_rows") == 0)


def failing_rows(rows: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Rows that fail anything, with ``failed``: what they fail, as ``column: expectation``."""
    failed = F.array_compact(F.array(*[F.when(e.fails(), F.lit(f"{e.column}: {e.name}")) for e in expectations]))
    return rows.withColumn("failed", failed).where(F.size("failed") > 0)
