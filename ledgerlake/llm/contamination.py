"""Benchmark passages in training documents, found by winnowing.

Of every window of consecutive k-gram hashes the smallest is kept, on both sides. Two texts that share a
span of k-grams as long as a window keep the same one there, so joining the kept hashes meets every long
enough shared span. Each hit is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import slices, written
from .words import LARGEST, LETTERS_AND_DIGITS, Words, mixed, words_of

GRAM = 5
#: Bits of the filter made of the benchmark's fingerprints: 16 MB, whatever the benchmark's size.
FILTER_BITS = 27


def fingerprints(words: Words, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the k-grams that are smallest in some run of ``window`` k-grams."""
    hashes = words.shingles(gram)
    hashes[words.left() < gram] = LARGEST
    if not len(hashes):
        return np.empty(0, np.int64), hashes
    padded = np.concatenate([np.full(window - 1, LARGEST), hashes, np.full(window - 1, LARGEST)])
    smallest = np.lib.stride_tricks.sliding_window_view(padded, window)
    least = smallest[:, 0].copy()
    for k in range(1, window):
        np.minimum(least, smallest[:, k], out=least)
    most = least[: len(hashes)].copy()
    for k in range(1, window):
        np.maximum(most, least[k : len(hashes) + k], out=most)
    at = np.flatnonzero((most == hashes) & (hashes != LARGEST))
    return at, mixed(hashes[at] + np.uint64(gram))


def around(words: Words, at: np.ndarray, reach: int, width: int, outside: int) -> np.ndarray:
    """Word hashes from ``reach`` before each place on, ``width`` of them; beyond the text ``outside``."""
    text = np.searchsorted(words.first, at, "right") - 1
    places = at[:, None] + np.arange(-reach, width - reach)
    inside = (places >= words.first[text][:, None]) & (places < words.first[text + 1][:, None])
    return np.where(inside, words.hashes[np.clip(places, 0, len(words.hashes) - 1)], np.uint64(outside))


def benchmark_fingerprints(benchmark: DataFrame, span: int) -> DataFrame:
    """``hash, gram, item_id, words`` of each kept k-gram; an item shorter than ``span`` is one gram of all its words."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), LETTERS_AND_DIGITS)
            n = words.counts()
            for gram, short in [(GRAM, False), *((g, True) for g in np.unique(n[(n > 0) & (n < span)]).tolist())]:
                at, hashes = fingerprints(words, gram, 1 if short else span - GRAM + 1)
                text = np.searchsorted(words.first, at, "right") - 1
                fits = n[text] == gram if short else n[text] >= span
                at, hashes, text = at[fits], hashes[fits], text[fits]
                near = around(words, at, span - gram, 2 * span - gram, 1)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), gram, np.int32)), pa.array(np.full(len(at), short)), batch.column("item_id").take(pa.array(text)), pa.array([r.tobytes() for r in near], pa.binary())], ["hash", "gram", "short", "item_id", "item_words"])

    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(take, "hash long, gram int, short boolean, item_id string, item_words binary")


def filter_of(prints: DataFrame) -> np.ndarray:
    """A bit for each value of the leading ``FILTER_BITS`` bits of a fingerprint that the benchmark has."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = prints.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[row["word"]] = row["bits"]
    return bits


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Finds every run of ``span`` words that a document shares with a benchmark item.

    An item of fewer words counts as one run. Words are runs of letters, digits and characters beyond
    ASCII; case of A to Z doesn't count. Returns for each row of ``docs`` its ``doc_id``, ``n_words``,
    ``n_hit`` (words in any shared run), ``item_ids`` (of the items found, as text, ascending) and
    ``contaminated``. A null text has no words. Rows that share a ``doc_id`` count each by its own text.
    Other columns are ignored; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    prints = written(benchmark_fingerprints(benchmark, span), "benchmark")
    grams = sorted((r["gram"], r["short"]) for r in prints.select("gram", "short").distinct().collect())  # fewer than 2 * span
    asked = spark.sparkContext.broadcast(filter_of(prints))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = asked.value
        for batch in slices(batches):
            words = words_of(batch.column("text"), LETTERS_AND_DIGITS)
            hits = [[] for _ in range(batch.num_rows)]
            for gram, short in grams:
                at, hashes = fingerprints(words, gram, 1 if short else span - GRAM + 1)
                place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                found = bits[place >> 6] >> (place & 63) & 1 != 0
                at, hashes = at[found], hashes[found].view(np.int64)
                text = np.searchsorted(words.first, at, "right") - 1
                near = around(words, at, span - gram, 2 * span - gram, 0)
                for i, h, p, w in zip(text.tolist(), hashes.tolist(), (at - words.first[text]).tolist(), near, strict=True):
                    hits[i].append({"hash": h, "gram": gram, "short": short, "at": p, "doc_words": w.tobytes()})
            kind = pa.list_(pa.struct([("hash", pa.int64()), ("gram", pa.int32()), ("short", pa.bool_()), ("at", pa.int64()), ("doc_words", pa.binary())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts()), pa.array(hits, kind)], ["doc_id", "n_words", "hits"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, at = batch.column("gram").to_numpy(), batch.column("at").to_numpy()
            start, end = at.copy(), at.copy()
            for g in np.unique(gram).tolist():
                own = np.flatnonzero(gram == g)
                doc, item = (np.frombuffer(b"".join(batch.column(c).take(pa.array(own)).to_pylist()), np.uint64).reshape(len(own), -1) for c in ("doc_words", "item_words"))
                same, reach = doc == item, span - g
                start[own] -= np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
                end[own] += np.logical_and.accumulate(same[:, reach:], axis=1).sum(axis=1)
            whole = (end - start >= span) | batch.column("short").to_numpy(zero_copy_only=False) & (end - start >= gram)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(start), pa.array(end), batch.column("item_id")], ["row", "start", "end", "item_id"]).filter(pa.array(whole))

    hit = "array<struct<hash:bigint,gram:int,short:boolean,at:bigint,doc_words:binary>>"
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, n_words long, hits {hit}")
    rows = written(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned")
    joined = rows.select("row", F.inline("hits")).join(prints, ["hash", "gram", "short"]).select("row", "gram", "short", "at", "doc_words", "item_id", "item_words")
    runs = joined.mapInArrow(extend, "row long, start long, end long, item_id string").distinct()
    found = runs.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("runs"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, r: F.struct((a.n + F.greatest(F.lit(0), r.end - F.greatest(r.start, a.reach))).alias("n"), F.greatest(a.reach, r.end).alias("reach")),
        lambda a: a.n,
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        rows.drop("hits").join(found.select("row", covered.alias("n_hit"), "item_ids"), "row", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), (n_hit > 0).alias("contaminated"))
    )


def run_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages of ten words in all documents, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
