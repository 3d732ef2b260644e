"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles. A document's sketch is its ``SKETCH`` smallest shingle hashes.
Documents with equal shingle sets fall together first. The others enter the inverted lists of their rarest
sketch values; similar documents have so many values in common that they meet in one of these. Lists are
ordered by the sketch values that follow, so similar documents stand next to each other however long a list
is, and each is compared with its neighbours. A second pass compares what is left in a list with the list's
best-linked document, a third all documents of a list that are not yet in one group. Sketches of the union
estimate each pair's similarity; pairs that may reach the threshold are confirmed on their full shingle sets.
Long lists are compared in blocks, on full sets at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import components
from .store import new_path, remove, save, slices, written
from .words import LARGEST, mixed, words_of

SKETCH = 32
#: Neighbours on either side that a document is compared with in each list.
NEIGHBOURS = 2
#: Five standard deviations of an estimate from a sketch of 32 at a similarity of 0.8.
MARGIN = 0.35
#: Lists of up to this many sets are compared pair by pair in the last pass, longer ones in blocks.
SHORT = 32
#: Shingles in a block, and what each set counts for at least.
BLOCK, LEAST_WEIGHT = 1 << 19, 1 << 10


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending; a text of fewer words is one shingle, one without words none."""
    words = words_of(texts)
    shingles = words.shingles(size)
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= size:
            yield np.unique(shingles[start : end - size + 1])
        else:
            own = words.hashes[start:end] * np.arange(3, 2 * (end - start) + 3, 2, np.uint64)
            yield mixed(own.sum(dtype=np.uint64, keepdims=True)) if end > start else own


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a shingle set."""
    parts = np.array([len(shingles), shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)], np.uint64)
    return int(mixed(mixed(mixed(parts[:1]) + parts[1:2]) + parts[2:]).view(np.int64)[0])


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the number of its shingles, the fingerprint of their set, and the sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(len(s), set_id(s) if len(s) else None, s[:SKETCH].tobytes()) for s in shingle_sets(batch.column("text"), size)]
            n, ids, tops = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(tops, pa.binary())], ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_id long, sketch binary")


def postings(sets: DataFrame) -> DataFrame:
    """``value, next, set_id, k`` for each of a sketch's k values; ``next`` packs the leading bits of the four values after it."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(s, np.uint64) for s in batch.column("sketch").to_pylist()]
            n = np.array([len(p) for p in parts], np.int64)
            values = np.concatenate([*parts, np.zeros(4, np.uint64)])
            left = np.repeat(np.cumsum(n), n) - np.arange(n.sum())
            after = np.zeros(n.sum(), np.uint64)
            for k in range(1, 5):
                after |= np.where(left > k, values[k : len(after) + k] >> np.uint64(48), np.uint64(0)) << np.uint64(64 - 16 * k)
            ids = np.repeat(batch.column("set_id").to_numpy(), n)
            yield pa.RecordBatch.from_arrays([pa.array(values[: len(after)].view(np.int64)), pa.array(after.view(np.int64)), pa.array(ids), pa.array(np.repeat(n, n).astype(np.int32))], ["value", "next", "set_id", "k"])

    return sets.select("set_id", "sketch").mapInArrow(post, "value long, next long, set_id long, k int")


def rarest(lists: DataFrame, threshold: float) -> DataFrame:
    """``value, next, set_id`` of the values that a set has to be listed under.

    Two sets at the threshold have at least ``common`` sketch values in common, five standard deviations
    below what is expected. So one of those is among the rarest ``SKETCH - common + 1`` of either. Values
    that no other set has are the rarest and need no list.
    """
    common = max(1, floor(SKETCH * threshold - 5 * sqrt(SKETCH * threshold * (1 - threshold))))
    shared = lists.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = lists.join(shared, "value").groupBy("set_id").agg(F.first("k").alias("k"), F.sort_array(F.collect_list(F.struct("n", "value", "next"))).alias("own"))
    left = F.greatest(F.lit(0), F.lit(SKETCH - common + 1) - F.col("k") + F.size("own"))
    return own.select("set_id", F.inline(F.slice("own", F.lit(1), left))).select("value", "next", "set_id")


def neighbours(lists: DataFrame) -> DataFrame:
    """Pairs of sets that stand next to each other in an inverted list."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = ids = np.empty(0, np.int64)
        for batch in batches:
            value = np.concatenate([value[-NEIGHBOURS:], batch.column("value").to_numpy()])
            ids = np.concatenate([ids[-NEIGHBOURS:], batch.column("set_id").to_numpy()])
            found = [np.stack([ids[:-k], ids[k:]])[:, value[:-k] == value[k:]] for k in range(1, NEIGHBOURS + 1) if len(ids) > k]
            if found:
                both = np.sort(np.concatenate(found, axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    return lists.repartitionByRange("value", "next", "set_id").sortWithinPartitions("value", "next", "set_id").mapInArrow(pair, "a long, b long").where("a != b").distinct()


def _stacked(sketch: pa.Array) -> np.ndarray:
    out = np.full((len(sketch), SKETCH), LARGEST)
    for i, s in enumerate(sketch.to_pylist()):
        out[i, : len(s) // 8] = np.frombuffer(s, np.uint64)
    return out


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity of pairs of sets by the sketch of their union. Sketches are rows, padded with the largest hash."""
    union = np.sort(np.concatenate([a, b], axis=1), axis=1)
    real = union != LARGEST
    twice = np.zeros_like(real)
    twice[:, 1:] = (union[:, 1:] == union[:, :-1]) & real[:, 1:]
    inside = real & (np.cumsum(real & ~twice, axis=1) <= SKETCH)
    return (twice & inside).sum(axis=1) / np.maximum((inside & ~twice).sum(axis=1), 1)


def likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sizes allow the threshold and whose estimate comes near it."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = estimated(_stacked(batch.column("sketch_a")), _stacked(batch.column("sketch_b"))) >= threshold - MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(near))

    side = lambda s: sets.select(F.col("set_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b"))
        .select("a", "b", "sketch_a", "sketch_b").mapInArrow(keep, "a long, b long")
    )


def full_sets(ids: DataFrame, docs: DataFrame, sets: DataFrame, size: int, path: str) -> DataFrame:
    """``set_id, shingles`` for each ``set_id`` asked for, written to ``path``. One document of each set gives its shingles."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(set_id(s), s.tobytes()) for s in shingle_sets(batch.column("text"), size) if len(s)]
            ids, values = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.binary())], ["set_id", "shingles"])

    asked = ids.distinct().join(sets.select("set_id", "first_doc"), "set_id")
    texts = docs.select(F.col("doc_id").cast("long").alias("first_doc"), "text").join(asked.select("first_doc").distinct(), "first_doc")
    # rows that share a doc_id may hold other sets, and repeated rows the same
    save(texts.select("text").mapInArrow(shingle, "set_id long, shingles binary"), path)
    return docs.sparkSession.read.schema("set_id long, shingles binary").parquet(path).dropDuplicates(["set_id"])


def members(pairs: DataFrame) -> DataFrame:
    """``set_id`` of both sides of each pair."""
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id"))


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                close.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    side = lambda s: full.select(F.col("set_id").alias(s), F.col("shingles").alias(f"shingles_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two different sets have in common; the diagonal has no meaning."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, at, times = np.unique(values, return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    owner, at = owner[times[at] > 1], place[at[times[at] > 1]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, columns):
        own = slice(*np.searchsorted(at, [low, low + columns]))
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[own], at[own] - low] = 1
        out += has @ has.T
    return out.astype(np.int64)


def in_blocks(rows: DataFrame, full: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups of each list, by comparing full sets block by block.

    ``rows`` holds ``value, set_id, group_id`` and the list's largest group, ``main``. Sets of that group are
    compared with the others only, so a list that is nearly one group takes work in proportion to its length.
    """

    def compare(cell: pa.Table) -> pa.Table:
        ids, groups = cell.column("set_id").to_numpy(), cell.column("group_id").to_numpy()
        full = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("shingles")]
        n, both = np.array([len(s) for s in full]), overlaps(full)
        close = (100 * both >= percent * (n[:, None] + n - both)) & (groups[:, None] < groups)
        a, b = np.nonzero(close)
        # one link joins two groups
        _, first = np.unique(np.stack([groups[a], groups[b]]), axis=1, return_index=True)
        return pa.table({"a": ids[a[first]], "b": ids[b[first]]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    rows = rows.join(sets.select("set_id", "n_shingles"), "set_id").withColumn("inside", F.col("group_id") == F.col("main"))
    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT))
    blocks = lambda inside: F.ceil(F.sum(F.when(F.col("inside") == inside, weight).otherwise(0)) / BLOCK)
    counts = rows.groupBy("value").agg(blocks(True).alias("n_inside"), blocks(False).alias("n_others"))
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("inside"), F.col("n_inside")).otherwise(F.col("n_others")))
    placed = rows.join(counts, "value").withColumn("block", own + F.when(F.col("inside"), F.col("n_others")).otherwise(0))
    partners = F.sequence(F.lit(0).cast("long"), F.col("n_others") + F.when(F.col("inside"), 0).otherwise(F.col("n_inside")) - 1)
    cells = placed.withColumn("partner", F.explode(partners)).select("value", F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"), "set_id", "group_id")
    return cells.join(full, "set_id").groupBy("value", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for each row of ``docs`` its ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` it is linked with through any number of links) and ``kept`` (it is that document). A text of
    fewer words is one shingle. A null, empty or blank text has none and is linked with nothing. Rows that
    share a ``doc_id`` count each by its own text. Other columns are ignored; an empty table gives no rows.
    """
    rows = written(sketches(docs, size), "sketches")
    # a set of n shingles is n / (n + 1) like one with a shingle more, and less like any other
    smallest = -(-percent // max(100 - percent, 1))
    sets = written(rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "sets")
    lists = written(rarest(postings(sets.where(F.col("n_shingles") >= smallest)), percent / 100), "lists")
    first = written(likely(neighbours(lists), sets, percent / 100), "pairs")
    # full sets are large: each table of them goes once its pairs are compared
    spark, paths = docs.sparkSession, [new_path(docs.sparkSession, "shingles") for _ in range(3)]
    links = written(confirmed(first, full_sets(members(first), docs, sets, size, paths[0]), percent), "links")
    remove(spark, paths[0])
    group = lambda edges: components(edges.select(F.col("a").alias("node")), edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("node", "set_id")
    grouped = lambda named: lists.select("value", "set_id").join(named, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    # what is left in each list against its best-linked member
    known = grouped(members(links).groupBy("set_id").count().join(group(links), "set_id", "left"))
    hubs = known.where("count is not null").groupBy("value").agg(F.max(F.struct("count", "set_id", "group_id")).alias("hub"))
    rest = known.join(hubs, "value").where("group_id != hub.group_id").select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct()
    second = written(likely(rest.join(first, ["a", "b"], "left_anti"), sets, percent / 100), "pairs")
    links = links.unionByName(written(confirmed(second, full_sets(members(second), docs, sets, size, paths[1]), percent), "links"))
    remove(spark, paths[1])
    # lists of more than one group, all members of different groups against each other
    known = grouped(group(links))
    mixed = known.groupBy("value", "group_id").count().groupBy("value").agg(F.sum("count").alias("n"), F.count("*").alias("groups"), F.max_by("group_id", F.struct("count", "group_id")).alias("main")).where((F.col("groups") > 1) & (F.col("n") > NEIGHBOURS + 1))
    left = written(known.join(mixed, "value").select("value", "set_id", "group_id", "n", "main"), "mixed-lists")
    short = left.where(F.col("n") <= SHORT)
    other = short.select("value", F.col("set_id").alias("b"), F.col("group_id").alias("other"))
    third = short.withColumnRenamed("set_id", "a").join(other, "value").where("a < b and group_id != other").select("a", "b").distinct()
    third = written(likely(third.join(first.unionByName(second), ["a", "b"], "left_anti"), sets, percent / 100), "pairs")
    long = left.where(F.col("n") > SHORT)
    full = full_sets(members(third).unionByName(long.select("set_id")), docs, sets, size, paths[2])
    links = links.unionByName(written(confirmed(third, full, percent), "links")).unionByName(written(in_blocks(long, full, sets, percent), "links"))
    remove(spark, paths[2])
    found = sets.select("set_id", "first_doc").join(group(links), "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    smallest = found.groupBy("group_id").agg(F.min("first_doc").alias("component_id"))
    named = found.join(smallest, "group_id").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4)
