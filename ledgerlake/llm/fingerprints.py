"""Near-duplicate documents by SimHash fingerprints, linked exactly through vantage-point trees.

A fingerprint is cut into four parts. Two fingerprints that differ in few bits differ in at most a quarter of
them in some part, so each part has a tree of its own with that small search radius. A tree splits the
values of its part by their Hamming distance from a vantage point, again and again, down to shards of
similar size. A search leaves out branches that the triangle inequality rules out. So a fingerprint goes to its own
shard and to those of later ones that hold a value within the radius, where it is compared in full.
A part has 65,536 values at most, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.graph import components
from .store import slices, written

PARTS, PART_BITS = 4, 16
#: Fingerprints that a shard is meant to hold, and the most that a task compares others with at once.
SHARD, BLOCK = 256, 1 << 15
#: Pairs of fingerprints compared at once.
AT_ONCE = 1 << 21
SEED = 42


def fingerprint(text: str | None, size: int) -> int:
    """64 bits, each set if more than half of the text's hashed ``size``-word shingles have it."""
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(data)][size - 1 :] or [len(data)]
    hashes = np.fromiter((xxh64_intdigest(data[s:e], SEED) for s, e in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t.as_py(), size) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "mark"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(mark, "doc_id long, mark long")


def shards(values: np.ndarray, weights: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Splits ``values`` by a vantage-point tree. Yields the numbers of each shard's values and of all within ``radius`` of one."""
    everything = np.arange(len(values))
    branches = [(everything, everything)] if len(values) else []
    while branches:
        own, near = branches.pop()
        if len(own) == 1 or weights[own].sum() <= SHARD:
            close = np.bitwise_count(values[near][:, None] ^ values[own]) <= radius
            yield own, near[close.any(axis=1)]
            continue
        vantage = values[own[0]]
        away, near_away = np.bitwise_count(values[own] ^ vantage).astype(int), np.bitwise_count(values[near] ^ vantage).astype(int)
        order = np.argsort(away, kind="stable")
        half = np.searchsorted(np.cumsum(weights[own[order]]), weights[own].sum() / 2)
        border = min(away[order[half]], away.max() - 1)
        branches.append((own[away > border], near[near_away > border - radius]))
        branches.append((own[away <= border], near[near_away <= border + radius]))


@dataclass
class Shards:
    """Where the values of one part belong: ``visits[first[v]:first[v + 1]]`` are the shards of value v, its own first."""

    first: np.ndarray
    visits: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray, radius: int) -> Shards:
        at, shard, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        home = np.zeros(len(values), np.int64)
        found = list(shards(values, weights, radius))
        for i, (own, _) in enumerate(found):
            home[own] = i
            sizes.append(int(weights[own].sum()))
        for i, (_, near) in enumerate(found):
            near = near[home[near] <= i]  # of two shards, the later one compares
            at.append(near)
            shard.append(np.full(len(near), i))
        at, shard = np.concatenate(at), np.concatenate(shard)
        order = np.lexsort((shard, at))
        first = np.searchsorted(values[at[order]], np.arange((1 << PART_BITS) + 1))
        return cls(first, shard[order].astype(np.int32), np.array([-(-s // BLOCK) for s in sizes], np.int64))


def parts_of(marks: np.ndarray) -> list[np.ndarray]:
    return [(marks.view(np.uint64) >> np.uint64(PART_BITS * i)).astype(np.int64) & (1 << PART_BITS) - 1 for i in range(PARTS)]


def sent(marks: np.ndarray, part: int, values: np.ndarray, plan: Shards) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the blocks that fingerprints go to, whether they belong there, and the fingerprints."""
    n = plan.first[values + 1] - plan.first[values]
    row = np.repeat(np.arange(len(marks)), n)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    shard = plan.visits[plan.first[values[row]] + nth]
    own = (marks[row] * 0x9E3779B1 >> 20) % plan.blocks[shard]
    # in its own shard a fingerprint belongs to one block and meets those before it, elsewhere it meets all
    blocks = np.where(nth == 0, own + 1, plan.blocks[shard])
    each = np.repeat(np.arange(len(row)), blocks)
    block = np.arange(len(each)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    place = (part << 60) + (shard[each].astype(np.int64) << 32) + block
    return place, (nth[each] == 0) & (block == own[each]), marks[row[each]]


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links each value of any pair with the smallest it is connected with, so that fewer links connect the same."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        while (label[label] != label).any():
            label = label[label]
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def linked(placed: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that meet in a block. Those that belong to the block come first."""

    def near(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = max(1, AT_ONCE // max(len(b), 1))
        for i in range(0, len(a), rows):
            x, y = np.nonzero(np.bitwise_count(a[i : i + rows, None] ^ b) <= distance)
            x, y = a[i + x], b[y]
            if (x != y).any():
                yield stars(x[x != y], y[x != y])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, members = None, np.empty(0, np.int64)
        for batch in batches:
            place, own, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "own", "mark"))
            cuts = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
            found = []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end > start:
                    if place[start] != last:
                        last, members = place[start], np.empty(0, np.int64)
                    members = np.concatenate([members, marks[start:end][own[start:end]]])
                    found += near(marks[start:end], members)
            if found:
                a, b = stars(*(np.concatenate(c) for c in zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["src", "dst"])

    return placed.repartition("place").sortWithinPartitions("place", F.desc("own")).mapInArrow(compare, "src long, dst long")


def near_fingerprints(docs: DataFrame, size: int = 5, distance: int = 4) -> DataFrame:
    """Links documents whose fingerprints differ in ``distance`` bits or fewer; all such links are found.

    Returns for each row of ``docs`` its ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` it is linked with through any number of links. Case of A to Z
    and the kind of blanks between words don't count. A text of fewer than ``size`` words is one shingle. A
    null, empty or blank text has fingerprint zero and is linked like any other. Rows that share a ``doc_id``
    count each by its own text. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = written(fingerprints(docs, size), "fingerprints")
    marks = written(rows.groupBy("mark").agg(F.min("doc_id").alias("first_doc")), "marks")
    part = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("mark", PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1).alias("value")) for i in range(PARTS)]))
    counts = marks.select(part.alias("p")).groupBy("p.part", "p.value").count().orderBy("part", "value").toArrow()
    own, value, n = (counts.column(c).to_numpy() for c in ("part", "value", "count"))
    plans = spark.sparkContext.broadcast([Shards.of(value[own == i], n[own == i], distance // PARTS) for i in range(PARTS)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy()
            for i, values in enumerate(parts_of(marks)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in sent(marks, i, values, plans.value[i])], ["place", "own", "mark"])

    links = written(linked(marks.select("mark").mapInArrow(deal, "place long, own boolean, mark long"), distance), "links")
    groups = components(links.select(F.col("src").alias("node")), links).withColumnRenamed("node", "mark")
    found = marks.join(groups, "mark", "left").withColumn("group_id", F.coalesce("group_id", "mark"))
    smallest = found.groupBy("group_id").agg(F.min("first_doc").alias("component_id"))
    named = found.join(smallest, "group_id").select("mark", "component_id")
    return rows.join(named, "mark").select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents by fingerprints of four-word shingles."""
    return near_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4)
