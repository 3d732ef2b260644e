"""Packing of documents into as few fixed-size token sequences as best fit needs.

The plan is made from counts of piece lengths alone, so it costs the same for any number of documents. It
gives runs of slots for each length. Pieces are numbered within their length and take the slots of their
numbers.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import TextEncoder
from .store import slices, written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest pieces first, over ``counts`` of each length.

    Sequences with equal contents are one range, so a length takes whole ranges at a time: at most about
    three steps a length, however many pieces there are. A row (length, first rank, end rank, m, sequence,
    offset) places pieces of those ranks m to a sequence, from that sequence and offset on.
    """
    slots, sequences = [], 0
    room: list[int] = []  # free sizes, ascending
    ranges: dict[int, list[tuple[int, int]]] = {}  # of sequences with that free size: first, number

    def keep(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in ranges:
                insort(room, free)
            ranges.setdefault(free, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(room, length)
            if at < len(room):
                free = room[at]
                first, number = ranges[free].pop()
                if not ranges[free]:
                    del ranges[free], room[at]
            else:
                free, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = free // length
            full = min(number, left // each)
            if full:
                slots.append((length, rank, rank + full * each, each, first, capacity - free))
                keep(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < number:
                slots.append((length, rank, rank + left, left, first + full, capacity - free))
                keep(free - left * length, first + full, 1)
                full, left = full + 1, 0
            keep(free, first + full, number - full)
    return slots


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of each document's ids, ``end_id`` included, at most ``capacity`` ids each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                rows += [(doc_id, k, at, len(p := ids[at : at + capacity]), zlib.crc32(p)) for k, at in enumerate(range(0, len(ids), capacity))]
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, rows_per_group: int = 100_000) -> DataFrame:
    """Places every document's ids in sequences of at most ``capacity`` ids.

    Returns a row per piece with its ``sequence_id`` and ``offset``. Only documents longer than
    ``capacity`` are cut. A null text counts as empty and is its end id alone. Rows that share a
    ``doc_id`` are packed each on its own; an empty table gives no rows. Pieces of one length are numbered
    in groups of about ``rows_per_group``, so a length that most pieces share is no single task.
    """
    spark = docs.sparkSession
    pieces = written(cut_into_pieces(docs, tokenizer, end_id, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, capacity), SLOTS))  # a few rows a length
    groups = F.broadcast(spark.createDataFrame([(n, -(-c // rows_per_group)) for n, c in counts.items()], "length long, groups long"))
    grouped = pieces.join(groups, "length").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "groups")).drop("groups")
    sizes = grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "group", (F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")).alias("before"))
    in_group = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("n", F.row_number().over(in_group) - 1).join(before, ["length", "group"]).withColumn("rank", F.col("before") + F.col("n"))
    place = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(slots, (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
        .select(
            "doc_id", "piece", "start", ranked["length"], "ids_crc32",
            (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + place % F.col("per_sequence") * ranked["length"]).alias("offset"),
        )
    )


def run_packing(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs documents encoded with the lower-case word vocabulary; id 1 ends a document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack(docs, file.read(), end_id=1)
