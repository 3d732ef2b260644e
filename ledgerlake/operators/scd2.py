"""Type 2 history for any keyed table.

A version holds a key's attribute values over a closed day interval
``[rec_start, rec_end]``; the open end is 9999-12-31 and only the last
version of a key is active. A batch opens a new version when its attributes
differ from the key's active version (NULL equals NULL, text compares
exactly, so case or blank changes count and an old value that returns is a
new version). A key missing from a batch keeps its version; nothing is
deleted.

Two ways to build it give the same rows:

* :func:`history_from_batches` walks all daily batches at once with
  ``lag``/``lead`` over a window partitioned by key, one shuffle and sort;
* :func:`merge_day` applies one day's batch to an existing history with a
  single full outer join of the active versions against the batch; closed
  versions bypass the join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import OPEN_END, lit_day
from ..functions.hashing import hash_diff, hash_pk
from ..schemas import HISTORY_COLUMNS, TableSpec
from ..sources import tables

HISTORY = [f.name for f in HISTORY_COLUMNS]


def _same(left: str, right: str, attrs: Sequence[str]) -> Column:
    """All attributes equal, NULL equal to NULL."""
    cond = F.lit(True)
    for a in attrs:
        cond = cond & F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}"))
    return cond


def stamp(df: DataFrame, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    """Adds both digests and an open, active interval starting ``day``."""
    return df.withColumns(
        {
            "hash_pk": hash_pk(df, spec.keys),
            "hash_diff": hash_diff(df, spec.attrs),
            "rec_start": lit_day(day),
            "rec_end": F.lit(OPEN_END),
            "is_active": F.lit(True),
        }
    )


def add_missing_columns(df: DataFrame, columns=HISTORY_COLUMNS) -> DataFrame:
    """Adds each history column as a typed NULL, only where it is absent."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in columns if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def history_from_batches(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions of every key from its daily batches (``file_day`` column).

    A batch is kept when it is the key's first or differs from the previous
    batch: the previous batch always equals the active version, because a
    batch equal to it opens nothing.
    """
    keys, attrs, extra = list(spec.keys), list(spec.attrs), list(spec.untracked)
    w = Window.partitionBy(*keys).orderBy("file_day")
    prev = batches.withColumn("_prev", F.lag(F.struct(*attrs)).over(w))
    changed = F.col("_prev").isNull()
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    opened = prev.where(changed).drop("_prev")
    nxt = F.lead("file_day").over(w)
    versions = opened.withColumns(
        {
            "rec_start": F.col("file_day"),
            "rec_end": F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)),
            "is_active": nxt.isNull(),
        }
    )
    versions = versions.withColumns({"hash_pk": hash_pk(versions, keys), "hash_diff": hash_diff(versions, attrs)})
    return versions.select(*keys, *attrs, *extra, *HISTORY)


def active(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_active"))


def as_of(history: DataFrame, day: str | _dt.date) -> DataFrame:
    """The version of every key that was valid on ``day``: a point-in-time
    snapshot. A key keeps its last version after it stops being delivered,
    and keys first delivered after ``day`` are absent."""
    d = lit_day(day)
    return history.where((F.col("rec_start") <= d) & (d <= F.col("rec_end")))


def expire_changed(history: DataFrame, batch: DataFrame, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    """Active versions that ``batch`` closes because their attributes changed."""
    keys = list(spec.keys)
    t = active(history).alias("t")
    b = batch.alias("b")
    hit = t.join(b, _same_key("t", "b", keys), "inner").where(~_same("t", "b", spec.attrs))
    return hit.select(*[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.rec_start"), F.date_sub(lit_day(day), 1).alias("rec_end"))


def new_versions(history: DataFrame, batch: DataFrame, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    """Batch rows that open a version: new keys and changed keys."""
    keys = list(spec.keys)
    t = active(history).alias("t")
    b = batch.alias("b")
    fresh = b.join(t, _same_key("t", "b", keys) & _same("t", "b", spec.attrs), "left_anti")
    return fresh.select(*[F.col(f"b.{c}").alias(c) for c in spec.columns if c in batch.columns]).withColumn(
        "rec_start", lit_day(day)
    )


def _same_key(left: str, right: str, keys: Sequence[str]) -> Column:
    """Key equality in which NULL parts match, as they group together when a
    history is built from batches. Still an equi-join for the planner."""
    return _and([F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_day(history: DataFrame, batch: DataFrame, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    """The whole history after applying one day's batch (one row per key).

    Each active version meets its batch row in one full outer join and
    yields one or two rows through ``inline``: kept as is, closed at
    ``day - 1`` plus a new open version, or a new version for a new key.
    A batch dated before a key's active ``rec_start`` raises an error; such
    input goes through :func:`late_changes` instead.
    """
    keys, attrs = list(spec.keys), list(spec.attrs)
    cols = list(spec.columns)  # untracked columns are carried, not compared
    d = lit_day(day)
    closed = history.where(~F.col("is_active")).select(*cols, *HISTORY)
    t = active(history).select(*cols, *HISTORY).alias("t")
    stamped = stamp(batch.select(*cols), spec, day).alias("b")
    on = _same_key("t", "b", keys)
    j = t.join(stamped, on, "full_outer")

    has_t = F.col("t.rec_start").isNotNull()
    has_b = F.col("b.rec_start").isNotNull()
    same = _same("t", "b", attrs)

    def row(side: str, rec_end: Column | None = None, is_active: Column | None = None) -> Column:
        fields = [F.col(f"{side}.{c}").alias(c) for c in cols + ["hash_pk", "hash_diff", "rec_start"]]
        fields.append((rec_end if rec_end is not None else F.col(f"{side}.rec_end")).alias("rec_end"))
        fields.append((is_active if is_active is not None else F.col(f"{side}.is_active")).alias("is_active"))
        return F.struct(*fields)

    kept = row("t")
    new = row("b")
    expired = row("t", F.date_sub(d, 1), F.lit(False))
    late = has_t & has_b & (F.col("t.rec_start") > d)
    rows = (
        F.when(late, F.raise_error(F.lit(f"batch of {day} is older than an active version")))
        .when(~has_b, F.array(kept))
        .when(~has_t, F.array(new))
        .when(same, F.array(kept))
        .otherwise(F.array(expired, new))
    )
    merged = j.select(F.inline(rows))
    return closed.unionByName(merged)


def _versions(df: DataFrame, spec: TableSpec, gone: bool | Column) -> DataFrame:
    return df.select(*spec.columns, *HISTORY, F.lit(gone).alias("_gone"))


def day_changes(history: DataFrame, batch: DataFrame, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    """What :func:`merge_day` changes: the rows it drops (``_gone``) and adds.

    Keys that are new or whose attributes changed give rows, all others
    none. A changed key drops its active version and adds it again, closed,
    with a new one.
    """
    # digests follow from the other columns, so they are added to the changed rows only
    keys, cols = list(spec.keys), [*spec.columns, "rec_start", "rec_end", "is_active"]
    # the history's other keys are left out first, where it is read if the batch is small enough to reach every task
    delivered = batch.select(*keys).alias("d")
    t = active(history).select(*cols).alias("h").join(delivered, _same_key("h", "d", keys), "left_semi").alias("t")
    b = stamp(batch.select(*spec.columns), spec, day).select(*cols).alias("b")
    old, new = ([F.col(f"{side}.{c}").alias(c) for c in cols] for side in "tb")
    closed = [*old[:-2], F.date_sub(lit_day(day), 1).alias("rec_end"), F.lit(False).alias("is_active")]
    row = lambda values, gone: F.struct(*values, F.lit(gone).alias("_gone"))
    fresh = F.col("t.rec_start").isNull()
    late = F.col("t.rec_start") >= lit_day(day)
    rows = (
        F.when(fresh, F.array(row(new, False)))
        .when(late, F.raise_error(F.lit(f"batch of {day} isn't later than an active version")))
        .otherwise(F.array(row(old, True), row(closed, False), row(new, False)))
    )
    joined = b.join(t, _same_key("t", "b", keys), "left")
    changed = joined.where(fresh | ~_same("t", "b", spec.attrs)).select(F.inline(rows))
    return _versions(changed.withColumns({"hash_pk": hash_pk(changed, keys), "hash_diff": hash_diff(changed, spec.attrs)}), spec, F.col("_gone"))


def late_changes(history: DataFrame, late: DataFrame, batches: DataFrame, spec: TableSpec) -> DataFrame:
    """What changes when batches arrive after later ones: the rows that drop out (``_gone``) and those that come in.

    ``late`` holds the late batches and ``batches`` all of them, the late
    ones included, both with ``file_day``. The keys of late rows get their
    versions anew, since a later batch that opened nothing may open a version
    now. Keys are told by a short hash, small enough to reach every task even
    when many rows are late, so other rows are left out where they are read.
    A key that only shares a hash comes out as it was.
    """
    keys, cols = list(spec.keys), [*spec.columns, "rec_start", "rec_end", "is_active"]
    touched = tables.stored(late.select(F.hash(*keys).alias("_key")).distinct(), "late-keys")
    of_touched = lambda df: df.withColumn("_key", F.hash(*keys)).join(touched, "_key", "left_semi").drop("_key")
    # kept as a table, so its shuffle files are gone before the batches are shuffled
    before = tables.stored(of_touched(history).select(*cols), "late-before")
    after = history_from_batches(of_touched(batches), spec).select(*cols)
    sides = before.withColumn("_gone", F.lit(True)).unionByName(after.withColumn("_gone", F.lit(False)))
    changed = sides.groupBy(*cols).agg(F.min("_gone").alias("_gone"), F.max("_gone").alias("_also")).where("_gone = _also")
    # digests follow from the other columns, so only changed rows get them
    return _versions(changed.withColumns({"hash_pk": hash_pk(changed, keys), "hash_diff": hash_diff(changed, spec.attrs)}), spec, F.col("_gone"))


def integrity_problems(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys whose versioning is broken: ``no_active``, ``several_active``,
    ``overlap`` (two versions share a day) or ``open_not_last`` (an active
    version not ending 9999-12-31). A correct history gives no rows."""
    keys = list(spec.keys)
    w = Window.partitionBy(*keys).orderBy("rec_start", "rec_end")
    ordered = history.withColumn(
        "_max_end_before", F.max("rec_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    per_key = ordered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_active")).alias("_actives"),
        F.count_if(F.col("_max_end_before") >= F.col("rec_start")).alias("_overlaps"),
        F.count_if(F.col("is_active") & (F.col("rec_end") != F.lit(OPEN_END))).alias("_open_not_last"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_actives") == 0, F.lit("no_active")),
            F.when(F.col("_actives") > 1, F.lit("several_active")),
            F.when(F.col("_overlaps") > 0, F.lit("overlap")),
            F.when(F.col("_open_not_last") > 0, F.lit("open_not_last")),
        )
    )
    return per_key.select(*keys, F.explode(problems).alias("problem"), "versions")


def status_changes(history: DataFrame, key: str = "account_id", status: str = "status") -> DataFrame:
    """Status transitions across each key's versions, compared trimmed and
    lower-cased; versions with a NULL status are skipped."""
    norm = history.select(key, "rec_start", F.lower(F.trim(F.col(status))).alias("_s")).where(F.col("_s").isNotNull())
    w = Window.partitionBy(key).orderBy("rec_start")
    prev = norm.withColumn("_prev", F.lag("_s").over(w))
    return prev.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_s"))).select(
        key,
        F.col("rec_start").alias("change_date"),
        F.col("_prev").alias("old_status"),
        F.col("_s").alias("new_status"),
    )


def change_counts(changes: DataFrame, day: str | _dt.date) -> DataFrame:
    """Of the changes that a day's batch made, as one row: versions it opened and versions it closed."""
    d, side = lit_day(day), F.when(F.col("_gone"), -1).otherwise(1)
    gained = lambda hit: F.coalesce(F.sum(F.when(hit, side)), F.lit(0))
    return changes.agg(
        gained(F.col("rec_start") == d).alias("inserted_versions"),
        gained(~F.col("is_active") & (F.col("rec_end") == F.date_sub(d, 1))).alias("expired_versions"),
    )
