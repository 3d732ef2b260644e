"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network predicts each word from the ``SIDE`` words on both sides of it: first a class, then a token within
the class. The most frequent words are tokens of their own; all others share tokens by their endings, and a
word's share of its token comes from counts over all documents. So every word has a probability of its own, and
the network and the counts that tasks hold have a fixed size, whatever the corpus. Tasks train on the windows of
their own documents; after each pass over all documents the parameters are averaged. A document's score is the
sum of its words' conditional log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import slices, written
from .words import words_of

#: Token ids: 0 stands beyond either end of a text, then come endings of rare words, then the most frequent words.
ENDINGS, FREQUENT = 256, 3839
#: Counts of rare words are kept in two places each of this many, as a power of two; the smaller one counts.
PLACES = 20
#: Tokens on either side, and numbers that stand for a token.
SIDE, WIDTH = 3, 24
PASSES, RATE = 2, 0.05
#: Logarithms beyond this don't fit the sums of 32-bit floats.
LARGEST_LOG = np.float32(80)
#: Tokens in a training step, and the fewest steps of a task in a pass. A task with less text goes over it again, but so few times that it does not learn single texts by heart.
STEP, LEAST_STEPS = 1 << 14, 4


def count_places(hashes: np.ndarray) -> np.ndarray:
    """The two places of each word's count."""
    low = np.uint64((1 << PLACES) - 1)
    return np.stack([hashes & low, (hashes >> np.uint64(PLACES) & low) + low + np.uint64(1)]).astype(np.int64)


@dataclass
class Vocabulary:
    """Hashes of the frequent words, ascending, their token ids, how often each token id occurs, and counts of all words."""

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts with ``SIDE`` zeros around each text, the places of the tokens, where each text's
        tokens start, and the logarithm of each word's share of its token."""
        words = words_of(texts)
        own, endings = words.part(2, last=True)
        ids = np.ones(len(words.hashes), np.int64)
        ids[own] += (endings % np.uint64(ENDINGS)).astype(np.int64)
        frequent = np.zeros(len(ids), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            frequent = self.hashes[at] == words.hashes
            ids = np.where(frequent, self.ids[at], ids)
        shares = np.zeros(len(ids))
        rare = np.flatnonzero(~frequent)
        found = self.words[count_places(words.hashes[rare])].min(axis=0)
        shares[rare] = np.log(np.clip(found, 0.5, None) / np.maximum(self.counts[ids[rare]], np.maximum(found, 1)))
        places = np.arange(len(ids)) + SIDE * (words.text() + 1)
        spread = np.zeros(len(ids) + SIDE * len(words.first), np.int64)
        spread[places] = ids
        return spread, places, words.first, shares


def count_words(docs: DataFrame) -> Vocabulary:
    """Counts every word of all documents, as a table in the shared folder, and takes the vocabulary from it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            own, endings = words.part(2, last=True)
            token = np.ones(len(words.hashes), np.int64)
            token[own] += (endings % np.uint64(ENDINGS)).astype(np.int64)
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(token[first]), pa.array(n)], ["word", "token", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, token long, n long").groupBy("word").agg(F.first("token").alias("token"), F.sum("n").alias("n"))
    counted = written(counted, "word-counts")
    frequent = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes, n = frequent.column("word").to_numpy().astype(np.int64).view(np.uint64), frequent.column("n").to_numpy()
    ids, by_hash = np.arange(len(hashes)) + ENDINGS + 1, np.argsort(hashes)
    # sums of fixed numbers of places and of endings
    counts = np.zeros(ENDINGS + 1 + len(hashes))
    for row in counted.groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row["token"]] = row["n"]
    np.subtract.at(counts, frequent.column("token").to_numpy(), n)
    counts[ENDINGS + 1 :] = n
    low = (1 << PLACES) - 1
    place = F.explode(F.array(F.col("word").bitwiseAND(low), F.shiftrightunsigned("word", PLACES).bitwiseAND(low) + low + 1))
    sums = counted.select(place.alias("place"), "n").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    words = np.zeros(2 << PLACES, np.float32)
    words[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
    return Vocabulary(hashes[by_hash], ids[by_hash], counts, words)


class Network:
    """Parameters as rows of one matrix: tokens as context, tokens as outcome, classes, places. The last column is a bias."""

    def __init__(self, counts: np.ndarray, seed: int = 0) -> None:
        size = len(counts)
        classes = int(np.ceil(np.sqrt(size)))
        roots = np.cumsum(np.sqrt(counts))
        # frequent tokens stand in small classes
        self.class_of = np.minimum((roots - np.sqrt(counts)) / max(roots[-1], 1) * classes, classes - 1).astype(np.int64)
        self.bounds = np.searchsorted(self.class_of, np.arange(classes + 1))
        self.cuts = np.cumsum([0, size, size, classes, 2 * SIDE])
        self.rows = np.random.default_rng(seed).normal(0, 0.1, (self.cuts[-1], WIDTH + 1)).astype(np.float32)
        _, outcome, of_class, places = self.parts(self.rows)
        outcome[:, -1] = np.log(counts + 0.1)
        of_class[:, -1] = np.log(np.bincount(self.class_of, counts, classes) + 0.1)
        # each place sees a token in its own way, so that the order of words counts
        places[:] = np.random.default_rng(seed + 1).choice([-1, 1], places.shape)

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[a:b] for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]

    def step(self, ids: np.ndarray, squares: np.ndarray | None = None) -> np.ndarray:
        """Log-probabilities of the tokens in ``ids`` but for ``SIDE`` at either end; 0 for places between texts.

        With ``squares``, the sums of squared slopes so far, the parameters take a step towards these tokens.
        """
        context, outcome, of_class, places = self.parts(self.rows)
        n = len(ids) - 2 * SIDE
        shifts = [*range(SIDE), *range(SIDE + 1, 2 * SIDE + 1)]
        seen = context[ids, :-1]
        real = np.flatnonzero(ids[SIDE : SIDE + n])
        target = ids[SIDE + real]
        real, target = (x[np.argsort(self.class_of[target].astype(np.uint16), kind="stable")] for x in (real, target))
        own = self.class_of[target]
        inner = np.ones((len(real), WIDTH + 1), np.float32)
        around, part = np.zeros((n, WIDTH), np.float32), np.empty((n, WIDTH), np.float32)
        for k, p in zip(shifts, places, strict=True):
            around += np.multiply(seen[k : k + n], p[:-1], out=part)
        np.tanh(around[real], out=inner[:, :-1])

        def predict(x: np.ndarray, weights: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Log-probabilities of the right columns, and each column's probability less the outcome."""
            p = x @ weights.T
            np.minimum(p, LARGEST_LOG, out=p)
            at = np.arange(len(x)), right
            chosen = p[at]
            np.exp(p, out=p)
            total = p @ np.ones(p.shape[1], np.float32)
            if squares is not None:
                p /= total[:, None]
                p[at] -= 1
            return chosen - np.log(total), p

        found, error = predict(inner, of_class, own)
        slopes = [None, np.zeros_like(outcome), error.T @ inner, np.zeros_like(places)] if squares is not None else []
        back = error @ of_class if slopes else None
        ends = np.flatnonzero(np.r_[own[1:] != own[:-1], True][: len(own)]) + 1
        for a, b in zip(np.r_[0, ends[:-1]], ends, strict=False):
            low, high = self.bounds[own[a]], self.bounds[own[a] + 1]
            logs, error = predict(inner[a:b], outcome[low:high], target[a:b] - low)
            found[a:b] += logs
            if slopes:
                slopes[1][low:high] = error.T @ inner[a:b]
                back[a:b] += error @ outcome[low:high]
        out = np.zeros(n, np.float32)
        out[real] = found
        if slopes:
            spread = np.zeros((n, WIDTH), np.float32)
            spread[real] = back[:, :-1] * (1 - inner[:, :-1] ** 2)
            to = np.zeros_like(seen)
            for i, k in enumerate(shifts):
                to[k : k + n] += np.multiply(spread, places[i, :-1], out=part)
                slopes[3][i, :-1] = np.einsum("ij,ij->j", spread, seen[k : k + n])
            order = np.argsort(ids.astype(np.uint16), kind="stable")  # short keys sort fastest
            first = np.flatnonzero(np.r_[True, np.diff(ids[order]) > 0])
            slopes[0] = np.zeros_like(context)
            slopes[0][ids[order[first]], :-1] = np.add.reduceat(to[order], first)
            for values, slope, sums in zip(self.parts(self.rows), slopes, self.parts(squares), strict=True):
                changed = np.flatnonzero(slope.any(axis=1))
                own_slope = slope[changed]
                sums[changed] += own_slope**2
                values[changed] -= RATE * own_slope / np.sqrt(sums[changed])
        return out

    def over(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """``ids`` in parts of ``STEP`` tokens, each with the tokens beside it."""
        for start in range(0, len(ids) - 2 * SIDE, STEP):
            yield ids[start : start + STEP + 2 * SIDE]


def train(docs: DataFrame, vocabulary: Vocabulary) -> Network:
    """A network trained on the windows of all documents."""
    network = Network(vocabulary.counts)
    size = len(vocabulary.counts)
    for _ in range(PASSES):
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words, given = shared.value
            # the worker may run other tasks with the same broadcast
            own = Network(words.counts)
            own.rows = given.rows.copy()
            squares, kept, steps = np.ones_like(own.rows), [], 0
            counts = np.zeros(size, np.int64)
            for batch in slices(batches):
                ids, places, *_ = words.tokens(batch.column("text"))
                counts += np.bincount(ids[places], minlength=size)
                for part in own.over(ids) if len(places) else ():
                    own.step(part, squares)
                    steps += 1
                    if steps < LEAST_STEPS:
                        kept.append(part)
            while kept and steps < LEAST_STEPS:
                own.step(kept[steps % len(kept)], squares)
                steps += 1
            # a row counts by how often the task has seen its token
            weights = np.concatenate([counts, counts, np.bincount(own.class_of, counts, own.cuts[3] - own.cuts[2]), np.full(2 * SIDE, counts.sum())]).astype(np.float32)
            weights[0] = counts.sum()
            seen = np.flatnonzero(weights)
            values = np.column_stack([own.rows[seen] * weights[seen, None], weights[seen]]).astype(np.float32)
            for a in range(0, len(seen), 10000):
                yield pa.RecordBatch.from_arrays([pa.array(seen[a : a + 10000]), pa.array([v.tobytes() for v in values[a : a + 10000]], pa.binary())], ["row", "sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    row = batch.column("row").to_numpy()
                    first = np.flatnonzero(np.r_[True, np.diff(row) > 0])
                    sums = np.add.reduceat(np.frombuffer(b"".join(batch.column("sums").to_pylist()), np.float32).reshape(len(row), -1), first)
                    yield pa.RecordBatch.from_arrays([pa.array(row[first]), pa.array([s.tobytes() for s in sums], pa.binary())], ["row", "sums"])

        kind = "row long, sums binary"
        totals = np.zeros((len(network.rows), WIDTH + 2), np.float64)
        for batch in docs.select("text").mapInArrow(learn, kind).repartition("row").sortWithinPartitions("row").mapInArrow(add, kind).toArrow().to_batches():
            if batch.num_rows:
                np.add.at(totals, batch.column("row").to_numpy(), np.frombuffer(b"".join(batch.column("sums").to_pylist()), np.float32).reshape(batch.num_rows, -1))
        seen = totals[:, -1] > 0
        network.rows[seen] = totals[seen, :-1] / totals[seen, -1:]
    return network


def score(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood`` and its mean ``score`` for each row of ``docs``; a text without words has no mean."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = shared.value
        for batch in slices(batches):
            ids, places, first, shares = words.tokens(batch.column("text"))
            logs = np.concatenate([np.zeros(SIDE), *map(network.step, network.over(ids))])[places] + shares if len(places) else np.zeros(0)
            sums = np.concatenate([[0], np.cumsum(logs, dtype=np.float64)])
            n, total = np.diff(first), sums[first[1:]] - sums[first[:-1]]
            mean = np.divide(total, n, out=np.zeros(len(n)), where=n > 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(total), pa.array(mean, mask=n == 0)], ["doc_id", "n_tokens", "log_likelihood", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id long, n_tokens long, log_likelihood double, score double")


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Trains on all of ``docs`` and scores each of its rows.

    Tokens are words, whatever the case of A to Z. A null text has no tokens. Repeated rows count
    and are scored each; other columns are ignored; an empty table gives no rows.
    """
    vocabulary = count_words(docs)
    return score(docs, vocabulary, train(docs, vocabulary))


def run_pseudo_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of all documents under a model of all documents."""
    return pseudo_likelihood(spark.read.parquet(f"{sf_dir}/documents.parquet"))
