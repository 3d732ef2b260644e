"""Listing a landing folder as a table, in the shape of ``drop_files``.

The landing layout is ``<root>/<yyyyMMdd>/<name>``, where a drop written by
Spark is a folder of part files rather than one file. The listing reads file
metadata only: the ``binaryFile`` source reads a file's bytes only when its
``content`` column is selected, so selecting path, time and length lists the
folder without reading any data, spread over tasks like any scan. Part files
are rolled up to the drop they belong to (latest modification time, total
length), so a folder drop is one row, as a single-file drop is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landing(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """``file_path``, ``modified_at`` and ``length`` of every entry under
    ``root`` (one day folder ``yyyyMMdd`` when ``day`` is given).

    ``file_path`` is ``<root>/<day>/<name>`` with the scheme removed, the
    same form the landing listing uses, so the routing, pending-file and
    late-file reports apply to it unchanged.
    """
    base = root.rstrip("/")
    pattern = f"{base}/{day}/*" if day else f"{base}/*/*"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(pattern)
        .select("path", "modificationTime", "length")
    )
    # the drop an entry belongs to: the path up to the entry right under the day folder
    plain = F.regexp_replace("path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    drop = F.regexp_extract(plain, r"^(.*/[0-9]{8}/[^/]+)", 1)
    return (
        files.select(drop.alias("file_path"), "modificationTime", "length")
        .where(F.col("file_path") != "")
        .groupBy("file_path")
        .agg(F.max("modificationTime").alias("modified_at"), F.sum("length").alias("length"))
    )
