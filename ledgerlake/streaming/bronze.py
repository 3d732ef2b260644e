"""Bronze loading as a stream: each drop file exactly once, late files too.

The file sink commits each micro-batch to its ``_spark_metadata`` log
together with the source offsets in the checkpoint, so a restart neither
skips nor repeats a file, and readers of the table see only committed
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import DROP_SCHEMAS
from .drops import drop_stream


def bronze_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The drop stream as bronze rows: source columns as text, the file
    name, and ``_load_date`` (the file's day)."""
    rows = drop_stream(spark, root, table, max_files_per_trigger)
    cols = [F.col(f.name).cast("string").alias(f.name) for f in DROP_SCHEMAS[table]]
    return rows.select(*cols, "file_name", F.col("file_day").alias("_load_date"))


def start_bronze_stream(
    spark: SparkSession,
    root: str,
    table: str,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts appending one table's drop files to its bronze folder,
    partitioned by load day."""
    writer = (
        bronze_stream(spark, root, table, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("_load_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
