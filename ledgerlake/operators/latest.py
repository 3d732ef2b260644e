"""Picking one row per key: daily batches, as-of snapshots and current rows.

All of these are one ``groupBy`` with ``max(struct(...))``. Spark compares
structs field by field with NULL lowest and strings by code point, which is
the tie-break order the warehouse defines. A struct buffer is not
fixed-width, so Spark runs it as a sort-based aggregate. Most keys come once
or a few times, so combining rows before the shuffle would sort every input
split whole, in memory that grows with the split, and save next to nothing.
So rows are dealt out by key first and sorted once, in the parts that the
shuffle made.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import lit_day, transaction_ts
from ..functions.numeric import exact_decimal10
from ..schemas import DROP_SCHEMAS, SPECS, TableSpec


#: Bytes of input files for each part that rows are dealt into. A part is sorted in memory, where it takes many times that.
PART_BYTES = 16 << 20


def parts_for(df: DataFrame) -> int | None:
    """How many parts keep each small enough to sort in memory, if that is more than the session's number of shuffle partitions."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    parts = sum(s for s in sizes if s < 1 << 62) // PART_BYTES  # rows that don't come from files have no known size
    return parts if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, compared
    left to right with NULL lowest. Only ``keys`` and ``order`` columns are
    kept. Rows are dealt out by ``by``, some of the keys (default all), so a
    later step per ``by`` needs no shuffle of its own. Larger inputs are dealt
    into more parts, so that the memory of a task doesn't grow with them."""
    keys, order = list(keys), list(order)
    rows, parts = df.select(*keys, *order), parts_for(df)
    dealt = rows.repartition(parts, *(by or keys)) if parts else rows.repartition(*(by or keys))
    return dealt.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_top")).select(*keys, "_top.*")


def batch_order(spec: TableSpec) -> list[str]:
    """Tie-break order inside one drop file: the delivery date column first
    (``record_date`` or ``start_date``), then the other attributes in order,
    then any untracked columns (kept, never compared for change)."""
    stored = list(spec.attrs) + list(spec.untracked)
    dated = [a for a in stored if a in ("record_date", "start_date")]
    return dated + [a for a in stored if a not in dated]


def daily_batches(drops: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key and file day, as the history merge expects.

    ``drops`` carries ``file_day``. Repeats and same-day corrections inside a
    file collapse to the greatest row.
    """
    out = greatest_per_key(drops, list(spec.keys) + ["file_day"], batch_order(spec), by=spec.keys)
    return out.select(*spec.columns, "file_day")


def day_batch(drops: DataFrame, spec: TableSpec, day: str | _dt.date) -> DataFrame:
    """The batch of one file day reduced to one row per key."""
    one_day = drops.where(F.col("file_day") == lit_day(day))
    return greatest_per_key(one_day, spec.keys, batch_order(spec)).select(*spec.columns)


def as_of_snapshot(drops: DataFrame, spec: TableSpec, as_of: str | _dt.date) -> DataFrame:
    """Attributes of every key as of a day, from the latest file on or before
    that day that lists the key. Keys that vanish later are kept.

    Output: keys, attributes and ``file_day`` of the file used.
    """
    eligible = drops.where(F.col("file_day") <= lit_day(as_of))
    out = greatest_per_key(eligible, spec.keys, ["file_day"] + batch_order(spec))
    return out.select(*spec.columns, "file_day")


def current_customers(drop_customers: DataFrame, as_of: str | _dt.date) -> DataFrame:
    return as_of_snapshot(drop_customers, SPECS["customers"], as_of)


def current_accounts(drop_accounts: DataFrame, as_of: str | _dt.date) -> DataFrame:
    return as_of_snapshot(drop_accounts, SPECS["accounts"], as_of)


_TX_TEXT = [f.name for f in DROP_SCHEMAS["transactions"] if f.name not in ("transaction_id", "amount")]


def type_transactions(raw: DataFrame) -> DataFrame:
    """Typed columns of transaction rows: dates, minute-or-second timestamps
    and exact ``decimal(28,10)`` amounts. Unparsable values become NULL."""
    return raw.withColumns(
        {
            "transaction_date": F.when(
                F.col("transaction_date").rlike(r"^\d{8}$"), F.try_to_date("transaction_date", "yyyyMMdd")
            ),
            "transaction_ts": transaction_ts("transaction_timestamp"),
            "amount": exact_decimal10("amount"),
        }
    )


def typed_transactions(drop_transactions: DataFrame) -> DataFrame:
    """Every raw transaction row, typed, with a count of values that failed to
    parse (a non-null date or timestamp text that gives NULL)."""
    typed = type_transactions(drop_transactions.withColumn("_raw_date", F.col("transaction_date")))
    errors = (
        F.when(F.col("_raw_date").isNotNull() & F.col("transaction_date").isNull(), 1).otherwise(0)
        + F.when(F.col("transaction_timestamp").isNotNull() & F.col("transaction_ts").isNull(), 1).otherwise(0)
    ).cast("int")
    return typed.select(
        "transaction_id",
        "transaction_date",
        "transaction_ts",
        "account_from",
        "account_to",
        "amount",
        "currency",
        "transaction_type",
        "description",
        "channel",
        "file_name",
        errors.alias("parse_errors"),
    )


def unreadable_values(drop_transactions: DataFrame) -> DataFrame:
    """Per file, the non-null dates and timestamps that can't be read."""
    typed = type_transactions(drop_transactions.withColumn("_raw_date", F.col("transaction_date")))
    return typed.groupBy("file_name").agg(
        F.count_if(F.col("_raw_date").isNotNull() & F.col("transaction_date").isNull()).alias("bad_dates"),
        F.count_if(F.col("transaction_timestamp").isNotNull() & F.col("transaction_ts").isNull()).alias("bad_times"),
    )


def current_transactions(drops: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """One current, typed row per transaction id.

    The latest file's delivery wins; within it the greatest amount, then the
    greatest row by the other source columns. Re-sent copies change nothing.
    ``drops`` carries ``file_day``. The dedupe is one aggregate on the id.

    ``needed`` names the columns to return besides the id (default all). A
    source column only settles ties among those before it, so the ones after
    the last needed one are left out of the shuffle.
    """
    texts = _TX_TEXT
    if needed is not None:
        sources = {"transaction_timestamp" if c == "transaction_ts" else c for c in needed}
        # typing reads the date and the timestamp, which come first
        texts = _TX_TEXT[: max([2, *(_TX_TEXT.index(c) + 1 for c in sources if c in _TX_TEXT)])]
    rows = greatest_per_key(drops, ["transaction_id"], ["file_day", "amount"] + texts)
    return _typed(rows, needed)


def latest_per_file(drops: DataFrame) -> DataFrame:
    """One typed row per transaction id and file day: the current transaction if that file were the last one."""
    return _typed(greatest_per_key(drops, ["transaction_id", "file_day"], ["amount"] + _TX_TEXT, by=["transaction_id"]))


_TYPED = (
    "transaction_date", "transaction_ts", "account_from", "account_to", "amount", "currency", "transaction_type", "description",
    "channel", "file_day",
)


def _typed(rows: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    return type_transactions(rows).select("transaction_id", *[c for c in _TYPED if needed is None or c in needed])


#: Ownership role precedence, strongest first; other values and NULL rank last.
ROLE_ORDER = ("primary owner", "joint owner", "authorized", "beneficiary")


def _role_rank(c: str) -> F.Column:
    norm = F.lower(F.trim(F.col(c)))
    expr = F.lit(len(ROLE_ORDER) + 1)
    for rank, role in reversed(list(enumerate(ROLE_ORDER, start=1))):
        expr = F.when(norm == role, rank).otherwise(expr)
    return expr


def resolve_owners(drop_account_customer: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """One owning customer per account as of a day.

    From the latest file on or before ``as_of`` that lists the account: the
    greatest ``start_date``, then the strongest role (trimmed, any case), then
    the smallest customer id. Encoded as one ``max(struct)`` aggregate on the
    account: the role rank and the customer id are negated by ordering keys
    that grow as they should win.
    """
    rows = _ranked_owners(drop_account_customer.where(F.col("file_day") <= lit_day(as_of)))
    top = greatest_per_key(rows, ["account_id"], ["file_day", *_OWNER_ORDER])
    return top.select("account_id", "customer_id", "relationship_type")


_OWNER_ORDER = ("start_date", "_role_win", "_id_win", "customer_id", "relationship_type")


def _ranked_owners(rows: DataFrame) -> DataFrame:
    # smallest customer id wins: compare an inverted form of the id
    return rows.withColumns({"_role_win": -_role_rank("relationship_type"), "_id_win": _descending_text("customer_id")})


def owner_changes(drop_account_customer: DataFrame) -> DataFrame:
    """The owner of each account from each file that lists it (``file_day``) to the day before the next (``last_day``).

    It is the owner that :func:`resolve_owners` gives for those days.
    """
    rows = _ranked_owners(drop_account_customer.where("file_day IS NOT NULL"))
    owners = greatest_per_key(rows, ["account_id", "file_day"], _OWNER_ORDER, by=["account_id"])
    following = F.lead("file_day").over(Window.partitionBy("account_id").orderBy("file_day"))
    return owners.select("account_id", "customer_id", "file_day", F.coalesce(F.date_sub(following, 1), F.lit("9999-12-31").cast("date")).alias("last_day"))


def _descending_text(c: str) -> F.Column:
    """An array that orders text in reverse code point order.

    Each code point is negated and a sentinel greater than all of them ends
    the array, so a prefix sorts after its extensions, as it should when the
    order is reversed.
    """
    cps = F.transform(F.split(F.col(c), ""), lambda ch: -F.ascii(ch))
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.concat(cps, F.array(F.lit(1))))
