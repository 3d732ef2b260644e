"""Loads that write the warehouse: layer setup, bronze ingestion, silver
history, gold refresh, writing daily drops, and related-party grouping.

Each load records what it did in append-only ledger and audit tables and
moves its layer cursor only after it succeeded. Every registered ``run_*``
function works in a new warehouse folder under the session's shared folder,
seeded with the control tables of the landing folder, so it can be rerun
freely; the loads themselves take any :class:`Warehouse`.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, file_day, lit_day
from ..operators import control, graph, latest, risk, scd2, silver
from ..schemas import DROP_SCHEMAS, GOLD_KEYS, SPECS, TABLE_NAMES, TableSpec
from ..session import job_dir, shared_dir
from ..sources import tables
from ..sources.drops import Landing
from . import marts
from .warehouse import Warehouse, conform_gold, key_check


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _stamp(ts: _dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def new_warehouse(spark: SparkSession, land: Landing) -> Warehouse:
    """A fresh warehouse under the shared folder, adopting the landing
    folder's cursor, ledger and audit log."""
    wh = Warehouse.new(spark)
    wh.initialize(cursor=land.cursor, ledger=land.ledger, audit=land.audit)
    return wh


# ------------------------------------------------------------------ layers


def run_initialize_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates the layer tables and seeds missing cursors; returns the
    cursor table after initialization."""
    land = Landing(spark, base_dir)
    wh = Warehouse.new(spark)
    return wh.initialize(cursor=land.cursor)


# ------------------------------------------------------------------ bronze

_INGEST_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def bronze_rows(rows: DataFrame, table: str, day: _dt.date) -> DataFrame:
    """Drop rows as bronze: every declared column as text (absent ones
    NULL), the source file name and the load day."""
    cols = [
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast("string").alias(f.name)
        for f in DROP_SCHEMAS[table]
    ]
    return rows.select(*cols, F.col("file_name"), F.lit(day).alias("_load_date"))


class FileLoad:
    """One run that loads drop files into bronze and records each in the ledger and the audit log.

    A file is written as its own ``(_load_date, file_name)`` partition with
    dynamic overwrite, so a rerun after a crash replaces a half-recorded load
    instead of doubling it, and a bad file fails alone. ``files`` are rows
    with ``filename``, ``table_name``, ``file_date`` and ``folder_date``, at
    most one per table and day. ``report`` has a row per file once loaded.
    """

    def __init__(self, land: Landing, wh: Warehouse, files: list, run_id: str):
        self.land, self.wh, self.files, self.run_id = land, wh, files, run_id
        self.started = _now()
        self.report: list[tuple] = []
        wh.log_files(run_id, self.started, "In-Progress", [f["filename"] for f in files])
        wh.log_audit([self._audit(f["filename"], f["table_name"], f["file_date"]) for f in files])

    def _audit(self, name: str, table: str, day: _dt.date, **rest) -> dict:
        return dict(run_id=self.run_id, run_start_time=_stamp(self.started), schema_name="bronze", object_name=table,
                    start_date=day.isoformat(), end_date=day.isoformat(), filename=name, **rest)

    def _load(self, file) -> tuple:
        name, table, day = file["filename"], file["table_name"], file["folder_date"]
        try:
            source = self.land.drop_files(table, [name], day)
            unknown = [c for c in source.columns if c != "file_name" and c not in DROP_SCHEMAS[table].names]
            if unknown:
                raise ValueError(f"unknown columns {unknown}")
            tables.overwrite_partitions(bronze_rows(source, table, day), self.wh.bronze_path(table), ("_load_date", "file_name"))
            loaded = self.wh.bronze(table).where((F.col("_load_date") == F.lit(day)) & (F.col("file_name") == name)).count()
            return name, table, file["file_date"], loaded, "success", None
        except Exception as exc:  # recorded for the file; the others still load
            return name, table, file["file_date"], -1, "failed", str(exc)

    def load(self) -> list[tuple]:
        """Writes every file to bronze. Tables have folders of their own, so they load as concurrent jobs."""
        by_table: dict[str, list] = {}
        for f in self.files:
            by_table.setdefault(f["table_name"], []).append(f)
        with ThreadPoolExecutor(max_workers=max(len(by_table), 1)) as pool:
            self.report = [row for rows in pool.map(lambda files: [self._load(f) for f in files], by_table.values()) for row in rows]
        return self.report

    def fail(self, table: str, reason: str) -> None:
        """Counts a table's files as failed because a later step of the same run failed for it."""
        self.report = [(*r[:3], -1, "failed", reason) if r[1] == table and r[4] == "success" else r for r in self.report]

    def close(self) -> bool:
        """Records how each file ended. True if all of them were loaded."""
        finished = _now()
        for status in ("success", "failed"):
            self.wh.log_files(self.run_id, finished, status, [r[0] for r in self.report if r[4] == status])
        self.wh.log_audit(
            [self._audit(*r[:3], run_end_time=_stamp(finished), inserted_records=r[3], updated_records=0, comments=r[5] or "Loaded") for r in self.report]
        )
        return all(r[4] == "success" for r in self.report)


def ingest_day(land: Landing, wh: Warehouse, day=None, run_id: str | None = None) -> DataFrame:
    """Loads every pending data file of one day's folder into bronze once.

    Pending means listed in the day's folder with no ``success`` in the
    ledger. The ledger gets ``In-Progress`` then ``success`` or ``failed``
    per file, the audit log an opening and a closing row per file, and the
    bronze cursor moves on when every file of the day it stands at is
    loaded; loading any other day leaves it.
    """
    spark = wh.spark
    day = as_date(day) if day is not None else wh.next_day("bronze")
    candidates = control.data_files_in_folder(land.files, day).select("filename", "table_name", "file_date", "folder_date").distinct()
    pending = control.pending_files(candidates, wh.ledger()).collect()  # at most one file per table and day
    if not pending:
        # a run that stopped between the last file and the cursor is caught up here
        if candidates.limit(1).count():
            wh.advance_cursor("bronze", day)
        return spark.createDataFrame([], _INGEST_SCHEMA)
    run = FileLoad(land, wh, pending, run_id or f"bronze_{uuid.uuid4().hex[:12]}")
    report = run.load()
    if run.close():
        wh.advance_cursor("bronze", day)
    return spark.createDataFrame([r[:5] for r in report], _INGEST_SCHEMA)


def run_ingest_day_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    return ingest_day(land, new_warehouse(spark, land))


# ------------------------------------------------------------------ silver

_HISTORIZE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_keys", T.LongType()),
        T.StructField("inserted_versions", T.LongType()),
        T.StructField("expired_versions", T.LongType()),
        T.StructField("active_rows", T.LongType()),
    ]
)


def historize_day(land: Landing, wh: Warehouse, day=None, run_id: str | None = None, specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Merges one day's batch of every table in ``specs`` into its silver history.

    A table without silver history starts from the history of its drop
    files dated before the day. Only buckets of keys whose history changes
    are written; the old version stays readable until the new one is
    complete. A day older than the latest one merged takes its own place in
    the history. Each table gets an opening and a closing audit row under
    the same key with the real counts. The silver cursor moves on after all
    tables succeeded, if it stands at this day; a failed table is recorded,
    the others still run, and the failure is raised at the end.
    """
    spark = wh.spark
    day = as_date(day) if day is not None else wh.next_day("silver")
    run_id = run_id or f"silver_{uuid.uuid4().hex[:12]}"

    started = _stamp(_now())
    keys = {
        table: dict(run_id=run_id, run_start_time=started, schema_name="silver", object_name=table,
                    start_date=day.isoformat(), end_date=day.isoformat())
        for table in specs
    }
    wh.log_audit(list(keys.values()))  # one append opens every table's run

    def merge_table(table: str) -> tuple[tuple | None, str | None]:
        spec = specs[table]
        try:
            batches = latest.daily_batches(land.drop_with_day(table), spec)
            wh.start_history(spec, batches, day)
            with tables.removing_stored(spark):
                counts = scd2.change_counts(silver.merge_days(batches, wh.silver_path(table), spec, [day]), day).first()
            keys = batches.where(F.col("file_day") == lit_day(day)).count()
            return (table, keys, *counts, scd2.active(wh.silver(table)).count()), None
        except Exception as exc:  # recorded, raised after the other tables
            return None, f"{table}: {exc}"

    # each table has its own history folder, so the merges run as concurrent
    # jobs; the shared audit log is appended once before and once after
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        outcomes = dict(zip(specs, pool.map(merge_table, specs)))
    finished = _stamp(_now())
    closing = []
    for table, (row, err) in outcomes.items():
        if row is not None:
            closing.append(dict(keys[table], run_end_time=finished, inserted_records=row[2], updated_records=row[3],
                                comments="Merged"))
        else:
            closing.append(dict(keys[table], run_end_time=finished, inserted_records=-1, updated_records=-1,
                                comments=err))
    wh.log_audit(closing)
    results = [row for row, _ in outcomes.values() if row is not None]
    failures = [err for _, err in outcomes.values() if err is not None]
    if failures:
        raise RuntimeError("historize failed for " + "; ".join(failures))
    wh.advance_cursor("silver", day)
    return spark.createDataFrame(results, _HISTORIZE_SCHEMA)


def run_historize_day(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    return historize_day(land, new_warehouse(spark, land))


# ------------------------------------------------------------------ gold

_GOLD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("key_violations", T.LongType()),
    ]
)

GOLD_BUILDERS = {
    "daily_account_summary": marts.daily_account_summary,
    "customer_risk_profile": marts.customer_risk_profile,
    "monthly_customer_metrics": marts.monthly_customer_metrics,
    "high_risk_entities": marts.high_risk_entities,
    "transaction_monitoring": marts.transaction_monitoring,
    "monitoring_alerts": marts.monitoring_alerts,
}


def refresh_gold(land: Landing, wh: Warehouse, as_of=marts.DEFAULT_AS_OF, parallelism: int = 3,
                 rules: tuple[risk.Rule, ...] = risk.DEFAULT_RULES) -> DataFrame:
    """Rebuilds every gold mart for one day and replaces each table whole.

    The shared inputs (current transactions, owners, customers and accounts
    as of the day) are computed once and written under the warehouse, which
    cuts their lineage; every mart reads them back. Each mart is conformed
    to its declared types and defaults and written once, as a version that
    readers do not see yet; its key is checked on the written files (key
    columns only) and the version is published only without violations,
    so readers see the old rows or the new rows, never a mix or a bad
    load. ``loaded_at`` is one value for the whole run. The marts are
    independent, so a few are built concurrently. All count suspicious
    transactions by the same ``rules``; the alerts are then read
    from the monitoring rows just written, as they are its fired rules.
    """
    spark = wh.spark
    d = as_date(as_of)
    loaded_at = F.lit(_now()).cast("timestamp_ntz")
    shared = {
        "current_transactions": latest.current_transactions(land.drop_with_day("transactions")),
        "owners": latest.resolve_owners(land.drop_with_day("account_customer"), d),
        "customers": latest.current_customers(land.drop_with_day("customers"), d),
        "accounts": latest.current_accounts(land.drop_with_day("accounts"), d),
    }
    read_back = {}
    for name, df in shared.items():
        path = wh.work_path(name)
        read_back[name] = spark.read.parquet(f"{path}/v={tables.write_version(df, path)}")
    inputs = marts.MartInputs(
        as_of=d,
        tx=read_back["current_transactions"],
        owners=read_back["owners"],
        customers=read_back["customers"],
        accounts=read_back["accounts"],
        loaded_at=loaded_at,
        rules=rules,
    )

    written: dict[str, str] = {}

    def build(name: str) -> tuple:
        with tables.removing_stored(spark):
            return build_one(name, GOLD_BUILDERS[name](inputs))

    def build_one(name: str, mart: DataFrame) -> tuple:
        path = wh.gold_path(name)
        version = tables.write_unpublished(conform_gold(mart, name), path)
        written[name] = f"{path}/v={version}"
        rows, bad = key_check(spark.read.parquet(written[name]), GOLD_KEYS[name])
        if bad == 0:
            tables.publish(spark, path, version)
        return (name, rows if bad == 0 else 0, bad)

    # alerts are the fired rules of the monitoring rows: read them from the
    # monitoring rows just written instead of enriching every transaction again
    first = [n for n in GOLD_BUILDERS if n != "monitoring_alerts"]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = dict(zip(first, pool.map(build, first)))
    if done["transaction_monitoring"][2]:
        # refused monitoring rows give no alerts; readers keep those of the last good run
        done["monitoring_alerts"] = ("monitoring_alerts", 0, 0)
    else:
        monitored = spark.read.parquet(written["transaction_monitoring"]).where(F.col("is_suspicious"))
        done["monitoring_alerts"] = build_one("monitoring_alerts", risk.monitoring_alerts(monitored, rules))
    return spark.createDataFrame([done[n] for n in GOLD_BUILDERS], _GOLD_SCHEMA)


def run_gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    return refresh_gold(land, new_warehouse(spark, land))


# ------------------------------------------------------------------ drops

_SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def split_into_daily_drops(
    land: Landing, root: str, parallelism: int = 8, only: tuple[str, ...] = TABLE_NAMES
) -> DataFrame:
    """Writes each drop file's rows (without ``file_name``) to
    ``<root>/<yyyyMMdd>/<file_name>``, replacing an earlier copy.

    One job per table writes all of its files to a new folder under ``root``,
    so the rows are read once however many files there are. Each file is then
    moved to its place, or written over an earlier copy there. The list of
    file names is small (a handful per day).
    """
    spark = land.spark
    plan, apart = [], f"{root}/_apart-{uuid.uuid4().hex}"
    for table in only:
        rows = land.drop(table)
        counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), file_day("file_name").alias("d"))
        for r in counts.where(F.col("d").isNotNull()).collect():
            plan.append((table, r["file_name"], r["d"], r["n"]))
        # a digest names the folder, as a file name may hold characters that folders spell otherwise
        files = rows.withColumn("_file", F.md5("file_name")).drop("file_name")
        tables.overwrite_partitions(files.hint("rebalance", "_file"), f"{apart}/{table}", ("_file",))

    schemas = {table: land.drop(table).drop("file_name").schema for table in only}

    def place(item):
        table, name, day, _ = item
        source, target = f"{apart}/{table}/_file={hashlib.md5(name.encode()).hexdigest()}", f"{root}/{day:%Y%m%d}/{name}"
        if not tables.move(spark, source, target):
            spark.read.schema(schemas[table]).parquet(source).write.mode("overwrite").parquet(target)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(place, plan))
    tables.remove(spark, apart)
    out = [(f"{day:%Y%m%d}/{name}", table, int(n)) for table, name, day, n in plan]
    return spark.createDataFrame(out, _SPLIT_SCHEMA)


def run_split_into_daily_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    return split_into_daily_drops(land, job_dir(spark, "ledgerlake", f"drops-{uuid.uuid4().hex}"))


# ------------------------------------------------------------------ graph


def run_related_party_groups(spark: SparkSession, base_dir: str, as_of=marts.DEFAULT_AS_OF) -> DataFrame:
    land = Landing(spark, base_dir)
    shared_dir(spark)  # checkpoints of the rounds go to the shared folder
    return graph.related_party_groups(
        land.drop_with_day("customers"),
        land.drop_with_day("customer_customer"),
        land.drop_with_day("account_customer"),
        as_of,
    )
