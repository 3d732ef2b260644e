"""Data-quality reports over the drop tables: file row counts, repeated
keys, schema checks, references to unknown ids and late rows.

Every report aggregates first (map-side partial aggregation), so a key or
file that carries a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import compact_day, file_day
from ..schemas import DROP_SCHEMAS, SPECS


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_counts(drops: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys of every drop file, per table."""
    parts = []
    for table, df in drops.items():
        keys = SPECS[table].keys
        parts.append(
            df.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("rows_loaded"), F.count_distinct(*keys).alias("distinct_keys")
            ).select(
                F.lit(table).alias("table_name"),
                F.col("file_name").alias("filename"),
                file_day("file_name").alias("file_date"),
                "rows_loaded",
                "distinct_keys",
            )
        )
    return _union(parts)


def duplicate_keys(drops: Mapping[str, DataFrame]) -> DataFrame:
    """Keys delivered more than once within one file, and whether all the
    copies are equal in every column (NULL equal to NULL).

    Copies are compared by two 64-bit fingerprints of the whole row, so a
    key's copies combine before the shuffle and rows stay out of it.
    """
    parts = []
    for table, df in drops.items():
        keys = list(SPECS[table].keys)
        # a hash passes over NULLs, so their places are hashed too
        row = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
        first, second = (F.xxhash64(F.lit(seed), *row) for seed in (1, 2))
        agg = df.groupBy("file_name", *keys).agg(
            F.count(F.lit(1)).alias("copies"),
            ((F.min(first) == F.max(first)) & (F.min(second) == F.max(second))).alias("identical"),
        )
        parts.append(
            agg.where(F.col("copies") >= 2).select(
                F.lit(table).alias("table_name"),
                F.col("file_name").alias("filename"),
                F.concat_ws(",", *keys).alias("key_text"),
                "copies",
                "identical",
            )
        )
    return _union(parts)


def schema_check(drops: Mapping[str, DataFrame]) -> DataFrame:
    """Each file's columns against its table's declared columns, by name.

    Missing columns load as NULL; a file with unknown columns is rejected.
    The columns of a file are those of the table it was stacked into.
    """
    parts = []
    for table, df in drops.items():
        declared = [f.name for f in DROP_SCHEMAS[table]]
        present = [c for c in df.columns if c != "file_name"]
        missing = [c for c in declared if c not in present]
        unknown = [c for c in present if c not in declared]
        parts.append(
            df.select("file_name").distinct().select(
                F.lit(table).alias("table_name"),
                F.col("file_name").alias("filename"),
                _text_array(missing).alias("missing_columns"),
                _text_array(unknown).alias("unknown_columns"),
                F.lit(not unknown).alias("accepted"),
            )
        )
    return _union(parts)


def _text_array(values: list[str]):
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


#: Columns that refer to accounts or customers, per referring table.
REFERENCES = (
    ("transactions", "account_from", "account"),
    ("transactions", "account_to", "account"),
    ("account_customer", "account_id", "account"),
    ("account_customer", "customer_id", "customer"),
    ("customer_customer", "customer_id1", "customer"),
    ("customer_customer", "customer_id2", "customer"),
)


def orphan_references(drops: Mapping[str, DataFrame]) -> DataFrame:
    """References to account or customer ids that no snapshot lists."""
    known = {
        "account": drops["accounts"].select(F.col("account_id").alias("ref_id")).distinct(),
        "customer": drops["customers"].select(F.col("customer_id").alias("ref_id")).distinct(),
    }
    parts = []
    for source, column, kind in REFERENCES:
        counts = (
            drops[source]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("ref_id"))
            .agg(F.count(F.lit(1)).alias("references"))
        )
        parts.append(
            counts.join(known[kind], "ref_id", "left_anti").select(
                F.lit(source).alias("source"), F.lit(column).alias("column_name"), "ref_id", "references"
            )
        )
    return _union(parts)


def late_rows(drop_transactions: DataFrame) -> DataFrame:
    """Per file, the earlier transaction days it delivers rows for."""
    rows = drop_transactions.select(
        "file_name", file_day("file_name").alias("file_day"), compact_day("transaction_date").alias("tx_day")
    ).where(F.col("tx_day").isNotNull() & (F.col("tx_day") < F.col("file_day")))
    agg = rows.groupBy("file_name", "file_day", "tx_day").agg(F.count(F.lit(1)).alias("late_rows"))
    return agg.select(
        F.col("file_name").alias("filename"),
        "file_day",
        F.col("tx_day").alias("transaction_date"),
        "late_rows",
        F.datediff("file_day", "tx_day").alias("days_late"),
    )
