"""Spark session settings and the shared work folder.

Jobs that write tables (bronze, silver, gold, ledgers, stream checkpoints)
put them under the cluster's shared folder named by ``spark.checkpoint.dir``.
It is read from the session; only a local session without one gets a fresh
folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall-clock times, AQE for runtime
#: re-planning (partition coalescing, skew-join splits, broadcast of sides
#: measured small at runtime).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "ledgerlake") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local-mode session without the
    setting gets a new folder, which becomes its checkpoint folder too;
    a cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    path = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's tables."""
    base = shared_dir(spark)
    return "/".join([base, *parts])
