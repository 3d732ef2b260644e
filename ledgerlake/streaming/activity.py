"""Daily account summaries and alerts maintained from streaming transaction
files, late and corrected rows included.

Both handlers store the micro-batch's rows in partitions keyed by batch id
(a replay rewrites the same partitions) and derive their result from the
store, so restarts and replays change nothing.

* :class:`SummaryUpdater` recomputes only the transaction days a batch
  touches: the days of every stored row of a transaction id the batch
  delivers (its old and new current day), and replaces only those day
  partitions of the summary.
* :class:`AlertRecorder` checks every distinct delivered row version
  against the rules and appends the alerts; the alert table keeps, per
  transaction and rule, the latest file's version that fired it, so a
  correction that no longer fires never withdraws an alert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import compact_day
from ..operators import latest, risk
from ..plans import marts
from ..schemas import DROP_SCHEMAS
from ..sources import tables
from .drops import drop_stream

_TX_COLUMNS = [f.name for f in DROP_SCHEMAS["transactions"]]
#: Tie-break order among versions of one file: amount, then the text columns.
_ORDER = ["amount"] + [c for c in _TX_COLUMNS if c not in ("transaction_id", "amount")]


def _store(df: DataFrame, path: str, batch_id: int) -> None:
    rows = df.select(*_TX_COLUMNS, "file_name", "file_day").withColumn("batch_id", F.lit(batch_id))
    tables.overwrite_partitions(rows, path, ("batch_id",))


class SummaryUpdater:
    """``foreachBatch`` handler keeping ``<state>/summary`` current.

    Delivered rows are stored partitioned by transaction day and batch id,
    and the summary is partitioned by transaction day. A micro-batch changes
    only the days on which any version of a transaction it delivers is
    dated (a correction can move a transaction between days), so only those
    days are recomputed and only their partitions are replaced, by dynamic
    partition overwrite. The work of a batch grows with the days it touches,
    not with the whole history.

    The rows needed for a touched day are every stored version of every
    transaction with a version on that day; versions dated elsewhere are
    found from a scan of two columns, and their days' partitions are read
    too. A batch that touches every stored day, as the first one does, needs
    all rows and no such search. A touched day that ends with no rows gets one placeholder row
    (``account_id`` NULL), so its old rows are replaced all the same;
    :meth:`current` leaves placeholders out. A replayed micro-batch stores
    the same partitions again and recomputes the same days from the same
    rows, so it changes nothing.
    """

    def __init__(self, dims: marts.MartInputs, state: str):
        self.dims = dims
        self.raw_path = f"{state}/delivered"
        self.summary_path = f"{state}/summary"

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = df.select(*_TX_COLUMNS, "file_name", "file_day").withColumns(
            {"_day": compact_day("transaction_date"), "batch_id": F.lit(batch_id)}
        )
        # a batch spans many days: rebalance groups each day's rows into a few
        # right-sized tasks (AQE splits a large day), so each day gets a few files
        tables.overwrite_partitions(rows.hint("rebalance", "_day"), self.raw_path, ("_day", "batch_id"))
        stored = spark.read.parquet(self.raw_path).where(F.col("batch_id") <= batch_id)
        id_days = stored.select("transaction_id", "_day")
        # partition values only: no row is read for them
        held = stored.select("_day", "batch_id").distinct().collect()
        all_days = sorted({r["_day"] for r in held if r["_day"] is not None})
        # the days a batch can change: a small, bounded list of dates
        if all(r["batch_id"] == batch_id for r in held):
            days = all_days
        else:
            touched = stored.where(F.col("batch_id") == batch_id).select("transaction_id").distinct()
            days = _days(id_days.join(touched, "transaction_id", "left_semi"))
        if not days:
            return
        candidates = stored
        if days != all_days:
            ids = stored.where(F.col("_day").isin(days)).select("transaction_id").distinct()
            # versions of those transactions dated on other days live in other partitions
            reach = sorted(set(days) | set(_days(id_days.join(ids, "transaction_id", "left_semi"))))
            # a later version with an unreadable date (NULL day) replaces a dated one, so those rows count too
            in_reach = F.col("_day").isin(reach) | F.col("_day").isNull()
            candidates = stored.where(in_reach).join(ids, "transaction_id", "left_semi")
        # rules on amounts need no other columns than the summary does
        needed = marts.ACTIVITY if all(isinstance(r, risk.Rule) for r in self.dims.rules) else None
        current = latest.current_transactions(candidates, needed).where(F.col("transaction_date").isin(days))
        with tables.removing_stored(spark):
            fresh = marts.summarize_days(self.dims, current, self.dims.loaded_at)
            placeholders = spark.createDataFrame([(d,) for d in days], "transaction_date date")
            empty = placeholders.join(fresh.select("transaction_date").distinct(), "transaction_date", "left_anti")
            out = fresh.unionByName(empty, allowMissingColumns=True)
            tables.overwrite_partitions(out.hint("rebalance", "transaction_date"), self.summary_path, ("transaction_date",))

    def current(self, spark: SparkSession) -> DataFrame | None:
        if not tables.exists(spark, self.summary_path):
            return None
        table = spark.read.parquet(self.summary_path).where(F.col("account_id").isNotNull())
        return table.select(*_SUMMARY_COLUMNS)


_SUMMARY_COLUMNS = [
    "account_id", "transaction_date", "account_type", "total_transactions", "total_amount", "avg_amount",
    "max_amount", "suspicious_count", "high_value_count", "distinct_counterparties", "loaded_at",
]


def _days(id_days: DataFrame) -> list:
    """The distinct non-null days of ``_day``, as Python dates."""
    return sorted(r[0] for r in id_days.select("_day").where(F.col("_day").isNotNull()).distinct().collect())


class AlertRecorder:
    """``foreachBatch`` handler appending alerts to ``<state>/alert_events``."""

    def __init__(self, profile: DataFrame, state: str, rules: Sequence[risk.Rule] = risk.DEFAULT_RULES):
        self.profile = profile
        self.rules = rules
        self.events_path = f"{state}/alert_events"

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        versions = df.select(*_TX_COLUMNS, "file_name", "file_day").distinct()
        raw = {f"_raw_{c}": F.col(c) for c in _TX_COLUMNS}
        typed = latest.type_transactions(versions.withColumns(raw))
        flagged = risk.with_sender(typed, self.profile).withColumns(risk.rule_columns(self.rules))
        fired = flagged.select("*", F.explode("rule_triggered").alias("alert_type"))
        events = fired.select(
            "transaction_id",
            "alert_type",
            "file_day",
            *[f"_raw_{c}" for c in _ORDER],
            "customer_from",
            "account_from",
            "transaction_date",
            F.lit(batch_id).alias("batch_id"),
        )
        tables.overwrite_partitions(events, self.events_path, ("batch_id",))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """One alert per transaction and rule that fired for any version:
        the latest file's version wins, then the greatest amount, then the
        greatest row, as for current transactions."""
        # declared, as no file exists until a rule has fired
        raw = [f"_raw_{c} {DROP_SCHEMAS['transactions'][c].dataType.simpleString()}" for c in _ORDER]
        schema = ", ".join(["transaction_id string, alert_type string, file_day date", *raw, "customer_from string, account_from string, transaction_date date, batch_id int"])
        events = spark.read.schema(schema).parquet(self.events_path)
        order = ["file_day"] + [f"_raw_{c}" for c in _ORDER]
        top = events.groupBy("transaction_id", "alert_type").agg(
            F.max(F.struct(*order, "customer_from", "account_from", "transaction_date")).alias("_v")
        )
        monitored = top.select(
            "transaction_id",
            F.col("_v.customer_from").alias("customer_from"),
            F.col("_v.account_from").alias("account_from"),
            F.col("_v.transaction_date").alias("transaction_date"),
            F.array("alert_type").alias("rule_triggered"),
        )
        return risk.monitoring_alerts(monitored, self.rules)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_summary_stream(
    spark: SparkSession, root: str, dims: marts.MartInputs, state: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, SummaryUpdater]:
    handler = SummaryUpdater(dims, state)
    return _start(drop_stream(spark, root, "transactions", max_files_per_trigger), handler, checkpoint, available_now), handler


def start_alert_stream(
    spark: SparkSession, root: str, profile: DataFrame, state: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, AlertRecorder]:
    handler = AlertRecorder(profile, state)
    return _start(drop_stream(spark, root, "transactions", max_files_per_trigger), handler, checkpoint, available_now), handler
