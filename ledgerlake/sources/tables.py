"""Layer tables on plain Parquet: versioned replace and partitioned append.

Plain Parquet has no UPDATE, MERGE or atomic overwrite, and overwriting a
path that the same plan reads deletes the input first. So a table that is
replaced whole (silver history, gold marts, the cursor) is written as a new
``v=<n>`` folder beside the old ones; readers take the highest version that
has Spark's ``_SUCCESS`` marker, so they see the old rows or the new rows,
never a mix, and a failed write leaves the old version current. A version
may also be a list of files written earlier (see ``buckets``), so that a
small change rewrites a small part of a large table. Event tables (ledger,
audit log) and bronze only ever append.

Folder listings go through the Hadoop FileSystem of the session, so the same
code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.hashing import hash_diff, hash_pk
from ..session import job_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock, _writing = threading.Lock(), {"writes": 0, "before": "false"}


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frees the shuffle files of each step inside as soon as it ends, so disks hold those of running steps only.

    Writes may run at once; the session's own setting returns after the last.
    """
    with _lock:
        if not _writing["writes"]:
            _writing["before"] = spark.conf.get(FREE_SHUFFLES)
            spark.conf.set(FREE_SHUFFLES, "true")
        _writing["writes"] += 1
    try:
        yield
    finally:
        with _lock:
            _writing["writes"] -= 1
            if not _writing["writes"]:
                spark.conf.set(FREE_SHUFFLES, _writing["before"])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it is absent)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def versions(spark: SparkSession, path: str) -> list[int]:
    """Completed versions of a versioned table, ascending."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker) and name[2:].isdigit():
                found.append(int(name[2:]))
    return sorted(found)


def all_versions(spark: SparkSession, path: str) -> list[int]:
    """Every version folder, complete or not (to pick an unused number)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


#: Marker of a version that records a dropped table: it holds no rows, and
#: while it is the newest version the table counts as absent.
DROPPED_MARKER = "_DROPPED"


def is_dropped(spark: SparkSession, path: str) -> bool:
    """True when the newest completed version of a table is a drop."""
    done = versions(spark, path)
    if not done:
        return False
    fs, p, jvm = _fs(spark, f"{path}/v={done[-1]}/{DROPPED_MARKER}")
    return bool(fs.exists(p))


def is_present(spark: SparkSession, path: str) -> bool:
    """A versioned table with a current version that is not a drop."""
    return bool(versions(spark, path)) and not is_dropped(spark, path)


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a versioned table, or None if it has none or
    was dropped (an empty frame of ``schema`` when one is given)."""
    done = versions(spark, path)
    if not done or is_dropped(spark, path):
        return spark.createDataFrame([], schema) if schema is not None else None
    return read_version(spark, path, done[-1])


#: File of a version that lists folders with its rows, instead of holding them.
LIST_FILE = "_FILES"
#: History columns that follow from a row's other columns.
DIGESTS = ("hash_pk", "hash_diff")


def read_list(spark: SparkSession, path: str, version: int) -> dict | None:
    """What :func:`publish_list` recorded for a version, or None for a version that holds its rows itself."""
    fs, p, jvm = _fs(spark, f"{path}/v={version}/{LIST_FILE}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_list(spark: SparkSession, path: str, content: dict, version: int | None = None) -> int:
    """Publishes a version that consists of folders under ``path`` written
    before: ``content`` has their names in ``folders``, the rows' ``schema``
    as JSON, and whatever else belongs to the version. It becomes current at
    once, with all of its content."""
    if version is None:
        used = all_versions(spark, path)
        version = (used[-1] + 1) if used else 1
    fs, p, _ = _fs(spark, f"{path}/v={version}/{LIST_FILE}")
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    publish(spark, path, version)
    return version


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The rows of one version."""
    listed = read_list(spark, path, version)
    if listed is None:
        return spark.read.parquet(f"{path}/v={version}")
    return read_folders(spark, path, listed, listed["folders"])


def read_folders(spark: SparkSession, path: str, listed: dict, folders: list[str]) -> DataFrame:
    """The rows of some of a listed version's folders. A version that names its compared columns in ``attrs``
    holds no digests; they are worked out from those columns where a reader asks for them."""
    schema = T.StructType.fromJson(listed["schema"])
    if not folders:
        return spark.createDataFrame([], schema)
    derived = DIGESTS if listed.get("attrs") else ()
    rows = spark.read.schema(T.StructType([f for f in schema if f.name not in derived])).parquet(*[f"{path}/{f}" for f in folders])
    if derived:
        rows = rows.withColumns({"hash_pk": hash_pk(rows, listed["keys"]), "hash_diff": hash_diff(rows, listed["attrs"])})
    return rows.select(*schema.names)


def write_drop(spark: SparkSession, path: str) -> int:
    """Records a drop as a new, empty version; earlier versions stay on
    disk and nothing is deleted. Returns the version number."""
    used = all_versions(spark, path)
    version = (used[-1] + 1) if used else 1
    for marker in (DROPPED_MARKER, "_SUCCESS"):
        fs, p, _ = _fs(spark, f"{path}/v={version}/{marker}")
        fs.create(p, True).close()
    return version


def write_version(df: DataFrame, path: str, version: int | None = None) -> int:
    """Writes ``df`` as a new version and returns its number.

    A caller that may replay (a streaming micro-batch) passes its own
    ``version`` so the replay writes the same folder again instead of adding
    one; otherwise the next unused number is taken.
    """
    spark = df.sparkSession
    if version is None:
        used = all_versions(spark, path)
        version = (used[-1] + 1) if used else 1
    with freeing_shuffles(spark):
        df.write.mode("overwrite").parquet(f"{path}/v={version}")
    return version


def write_unpublished(df: DataFrame, path: str) -> int:
    """Writes ``df`` as the next version without the ``_SUCCESS`` marker, so
    readers do not see it yet; :func:`publish` makes it current. This lets a
    caller check the written rows before anyone reads them, without
    computing or copying them twice."""
    spark = df.sparkSession
    used = all_versions(spark, path)
    version = (used[-1] + 1) if used else 1
    with freeing_shuffles(spark):
        df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v={version}")
    return version


def publish(spark: SparkSession, path: str, version: int) -> None:
    """Makes a version written by :func:`write_unpublished` current: the
    marker file appears at once, so readers switch atomically."""
    fs, p, _ = _fs(spark, f"{path}/v={version}/_SUCCESS")
    fs.create(p, True).close()


_passing = threading.local()


@contextmanager
def removing_stored(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that :func:`stored` writes inside, in the same thread, once the block ends."""
    outer, _passing.paths = getattr(_passing, "paths", None), []
    try:
        yield
    finally:
        for path in _passing.paths:
            remove(spark, path)
        _passing.paths = outer


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller wrote in the same run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Moves a folder that the caller wrote in the same run to a place where nothing is yet; false if it stays."""
    fs, p, jvm = _fs(spark, target)
    if fs.exists(p):
        return False
    fs.mkdirs(p.getParent())
    return bool(fs.rename(jvm.org.apache.hadoop.fs.Path(source), p))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared folder and read
    back, for a plan that reads it several times: it is computed once, and a
    lost executor's part is read again instead of computed again."""
    path = job_dir(df.sparkSession, "ledgerlake", f"{name}-{uuid.uuid4().hex}")
    if getattr(_passing, "paths", None) is not None:
        _passing.paths.append(path)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A lookup table of at most this many bytes reaches every task whole.
LOOKUP_BYTES = 16 << 20


def lookup(df: DataFrame, name: str) -> DataFrame:
    """``df``, the small side of joins, as a :func:`stored` table.

    Before it is written, its size is a guess that grows with every join
    behind it, so Spark would shuffle the large side as well. Once it is
    known to be small, the large side stays where it is.
    """
    table = stored(df, name)
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return table.hint("broadcast") if size <= LOOKUP_BYTES else table


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replaces only the partitions present in ``df`` (dynamic overwrite),
    so reloading a file replaces its rows instead of adding them twice."""
    with freeing_shuffles(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
