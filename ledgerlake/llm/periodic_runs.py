"""Stretches of words that repeat themselves: all maximal periodic runs of each text.

A run holds a square: some words said twice in a row. For each power of two, catchers keep the completed
blocks of so many words. Each further word compares the text's new suffix of that length with the two
catchers at the right distance. A hit is a possible square; it is followed in both directions, and hits of
one period merge into one run. Texts pass through all catchers of a size at once, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import slices
from .words import EXACT, mixed, words_of

#: Comparisons of suffixes with catchers that are made at once.
AT_ONCE = 1 << 21


@dataclass
class Runs:
    """Runs by number: first word, the word after the last, and the smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in the direction of ``step``, equal the word a period further."""
    length, left, size = np.zeros(len(at), np.int64), np.arange(len(at)), 1
    while len(left):
        places = (at[left] + step * length[left])[:, None] + step * np.arange(size)
        ahead = places + period[left][:, None]
        inside = (places >= 0) & (ahead < len(words))
        same = inside & (words[np.clip(places, 0, len(words) - 1)] == words[np.clip(ahead, 0, len(words) - 1)])
        n = np.logical_and.accumulate(same, axis=1).sum(axis=1)
        length[left] += n
        left = left[n == size]
        size = max(1, min(2 * size, AT_ONCE // max(len(left), 1)))
    return length


def caught(suffixes: np.ndarray, block: int, furthest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks, by first word, and distances at which a later suffix equals them.

    ``suffixes`` has a hash of the ``block`` words from each word on. Distances go from ``2 * block - 1`` to
    ``4 * block - 2``: the first half of a square with such a period holds a whole block. A suffix inside the
    first ``furthest`` words from its block on lies in a run of a smaller period and tells nothing new.
    """
    distances, found = np.arange(2 * block - 1, 4 * block - 1), []
    starts = np.arange(0, max(len(suffixes) - distances[0], 0), block)
    rows = max(1, AT_ONCE // len(distances))
    for own in (starts[i : i + rows] for i in range(0, len(starts), rows)):
        later = own[:, None] + distances
        equal = suffixes[np.minimum(later, len(suffixes) - 1)] == suffixes[own][:, None]
        at, distance = np.nonzero(equal & (later < len(suffixes)) & (later + block > furthest[own][:, None]))
        found.append((own[at], distances[distance]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (starts, starts)


def runs_of(words: np.ndarray, longest: int) -> Runs:
    """All runs of two periods or more among ``words``, of which no run is longer than ``longest`` words."""
    found = [(np.empty(0, np.int64),) * 3]
    furthest = np.zeros(len(words) + 1, np.int64)
    suffixes, block = words, 1
    while 4 * block - 2 <= longest and len(suffixes) > 2 * block - 1:
        at, period = caught(suffixes, block, furthest)
        # neighbouring blocks at one distance belong to one run
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        first = np.ones(len(at), bool)
        first[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + block)
        last = np.append(np.flatnonzero(first)[1:] - 1, len(at) - 1) if len(at) else np.empty(0, np.int64)
        start, after, period = at[first], at[last] + block, period[first]
        start = start - reach(words, start - 1, period, -1)
        end = after + reach(words, after, period, 1) + period
        square = end - start >= 2 * period
        found.append((start[square], end[square], period[square]))
        np.maximum.at(furthest, start[square & (period <= 2 * block)], end[square & (period <= 2 * block)])
        np.maximum.accumulate(furthest, out=furthest)
        suffixes = mixed(mixed(suffixes[:-block]) + suffixes[block:])
        block *= 2
    start, end, period = (np.concatenate(c) for c in zip(*found, strict=True))
    # a multiple of a run's period gives the same run again
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return Runs(start[new], end[new], period[new])


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Finds every run of ``shortest`` words or more in each text, and the text without its repetitions.

    A run is a stretch of consecutive words with a smallest period of at most half its length that neither
    neighbouring word continues. Words are split at blanks and compared exactly. Returns for each row of
    ``docs`` its ``doc_id``, ``n_words``, ``runs`` (``start`` as a word's number from 0, ``length`` and
    ``period``, by start, then period) and ``collapsed``: the words, joined by one blank, without those that
    any run holds after its first period. A null, empty or blank text has no words, no runs and an empty
    ``collapsed``. Rows that share a ``doc_id`` count each by its own text. Other columns are ignored; an
    empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), values=EXACT)
            counts = words.counts()
            # a word of its own after each text, so that no run goes from one text to the next
            place = np.arange(len(words.hashes)) + words.text()
            joined = mixed(np.arange(len(words.hashes) + len(counts), dtype=np.uint64))
            joined[place] = words.hashes
            runs = runs_of(joined, int(counts.max(initial=0)))
            long = runs.end - runs.start >= shortest
            start, end, period = runs.start[long], runs.end[long], runs.period[long]
            order = np.lexsort((period, start))
            start, end, period = start[order], end[order], period[order]
            text = np.searchsorted(words.first[1:] + np.arange(len(counts)), start, "left")
            first = words.first[:-1] + np.arange(len(counts))
            drop = np.zeros(len(joined) + 1, np.int64)
            np.add.at(drop, start + period, 1)
            np.add.at(drop, end, -1)
            kept = np.cumsum(drop)[place] == 0
            entries = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(end - start), pa.array(period)], fields=list(kind.value_type))
            ends = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), entries).cast(kind), pa.array(collapsed(batch.column("text"), words, kept), pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, "doc_id long, n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def collapsed(texts: pa.Array, words, kept: np.ndarray) -> Iterator[str]:
    """Each text's kept words, joined by one blank."""
    offset = 0
    for i, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        own = slice(words.first[i], words.first[i + 1])
        if kept[own].all():
            yield b" ".join(data.split()).decode()
        else:
            spans = zip((words.starts[own][kept[own]] - offset).tolist(), (words.ends[own][kept[own]] - offset).tolist(), strict=True)
            yield b" ".join([data[s:e] for s, e in spans]).decode()
        offset += len(data)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each text, and digests of all its runs and of the text without repetitions."""
    rows = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return rows.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
