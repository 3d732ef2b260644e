"""Reading the stacked drop tables and the control tables of a landing area.

A landing area is a folder holding one Parquet table per input:
``drop_customers``, ``drop_accounts``, ``drop_account_customer``,
``drop_customer_customer`` and ``drop_transactions`` (the rows of many daily
drop files, each row carrying its ``file_name``), plus the listing
``drop_files`` and the control tables ``file_process_status``,
``logging_table`` and ``layer_cursor``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import file_day, iso_day
from ..schemas import DROP_SCHEMAS, bronze_schema
from .listing import list_landing
from .tables import read_or_empty


class Landing:
    """Lazy access to the tables of one landing folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base_dir}/{name}.parquet")

    def drop(self, table: str) -> DataFrame:
        """Rows of one drop table (``customers``, ``accounts``, ...)."""
        return self.table(f"drop_{table}")

    def drop_with_day(self, table: str) -> DataFrame:
        """Drop rows with ``file_day``, the date encoded in ``file_name``."""
        return self.drop(table).withColumn("file_day", file_day("file_name"))

    def drop_files(self, table: str, names: list[str], day=None) -> DataFrame:
        """Rows of the named drop files of one table (``day`` is not needed:
        every row carries its file name)."""
        return self.drop(table).where(F.col("file_name").isin(names))

    @property
    def files(self) -> DataFrame:
        return self.table("drop_files")

    @property
    def ledger(self) -> DataFrame:
        return self.table("file_process_status")

    @property
    def audit(self) -> DataFrame:
        return self.table("logging_table")

    @property
    def cursor(self) -> DataFrame:
        return self.table("layer_cursor")


class BronzeSource:
    """The drop rows a warehouse's bronze layer holds, read like a landing
    folder: each bronze table typed back to its drop schema.

    Bronze keeps every value as text. Dates were written as ISO text, whole
    numbers as digits and doubles in Spark's shortest form, which reads back
    as the same double, so typing them back is lossless. This lets the
    silver and gold jobs run on what was loaded into bronze, as the layers
    intend, instead of on the landing folder.
    """

    def __init__(self, spark: SparkSession, warehouse_root: str):
        self.spark = spark
        self.root = warehouse_root.rstrip("/")

    def drop(self, table: str) -> DataFrame:
        bronze = read_or_empty(self.spark, f"{self.root}/bronze/{table}", bronze_schema(table))
        cols = [_typed(F.col(f.name), f.dataType).alias(f.name) for f in DROP_SCHEMAS[table]]
        return bronze.select(*cols, "file_name")

    def drop_with_day(self, table: str) -> DataFrame:
        return self.drop(table).withColumn("file_day", file_day("file_name"))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return iso_day(text)
    return text.try_cast(dtype)


class FolderLanding:
    """A landing folder on disk in the daily layout
    ``<root>/<yyyyMMdd>/<table>_<yyyyMMdd>.parquet``, read like
    :class:`Landing` by the bronze load: ``files`` lists it, and
    ``drop_files`` reads exactly the named files of one day's folder (no
    other file is listed or opened), adding ``file_name``. The control
    tables (ledger, audit log, cursor) are the warehouse's own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def files(self) -> DataFrame:
        return list_landing(self.spark, self.root)

    def drop_files(self, table: str, names: list[str], day) -> DataFrame:
        folder = f"{self.root}/{day:%Y%m%d}"
        # the files' own columns (merged over the few files of the day), so a
        # file with undeclared columns is seen and refused by the load
        rows = self.spark.read.option("mergeSchema", "true").parquet(*[f"{folder}/{n}" for n in names])
        name = F.regexp_extract(F.col("_metadata.file_path"), rf"/({table}_[0-9]{{8}}\.parquet)(/|$)", 1)
        return rows.withColumn("file_name", name)
