"""Toxicity by a chain of linear classifiers over labelled categories.

Categories are predicted one after another. Each classifier also gets the log-odds that the earlier ones
give. For training these come from folds that did not see the document, as they will when it is new.
Features are the presence of words, of word beginnings (insults bend with their endings) and of the marks
that words end in.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import slices
from .words import LETTERS_AND_DIGITS, words_of

FOLDS = 3
#: Labelled documents that a feature has to be in.
LEAST_DOCUMENTS = 5


@dataclass
class Link:
    """One classifier: its features' hashes, ascending, and their weights; the last weights are those of earlier log-odds and the bias."""

    features: np.ndarray
    weights: np.ndarray


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and feature hashes, a pair for each time a feature occurs."""
    words, marked = words_of(texts, LETTERS_AND_DIGITS), words_of(texts)
    found = [(words.text(), words.hashes)]
    for source, n, last in ((words, 4, False), (words, 5, False), (words, 6, False), (marked, 2, True)):
        own, hashes = source.part(n, last)
        found.append((source.text()[own], hashes))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def informative(text: np.ndarray, features: np.ndarray, positive: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` features, as small numbers, whose presence tells most about the label, ascending. Pairs are distinct.

    ``positive`` is the label of each text, or NaN for texts that have no say.
    """
    asked = ~np.isnan(positive)
    at, size = features[asked[text]], int(features.max(initial=-1)) + 1
    yes = np.bincount(features[(positive > 0)[text]], minlength=size)
    n, n_yes = asked.sum(), np.nansum(positive)
    have = np.bincount(at, minlength=size)
    expected = have * n_yes / max(n, 1)
    score = (yes - expected) ** 2 / np.maximum(expected * (1 - n_yes / max(n, 1)) * (1 - have / max(n, 1)), 1e-9)
    score[have < LEAST_DOCUMENTS] = 0
    return np.sort(np.argsort(-score, kind="stable")[:most])


def presence(text: np.ndarray, hashes: np.ndarray, n: int, features: np.ndarray) -> np.ndarray:
    """A row for each text, a column for each feature."""
    out = np.zeros((n, len(features)), np.float32)
    for i in range(0, len(hashes) if len(features) else 0, 1 << 20):
        part = hashes[i : i + (1 << 20)]
        at = np.minimum(np.searchsorted(features, part), len(features) - 1)
        own = features[at] == part
        out[text[i : i + (1 << 20)][own], at[own]] = 1
    return out


def fit(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Logistic regression with a ridge penalty by Newton steps; the last column is the bias and is not penalised."""
    weights = np.zeros(rows.shape[1])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + penalty * weights
        curve = (rows * (p * (1 - p))[:, None].astype(rows.dtype)).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return weights


def train_link(text: np.ndarray, hashes: np.ndarray, earlier: np.ndarray, wanted: np.ndarray, most: int) -> Link:
    """A classifier for one category. Texts whose label is NaN are left out, also when features are chosen."""
    features, own = informative(text, hashes, wanted, most), ~np.isnan(wanted)
    rows = np.concatenate([presence(text, hashes, len(wanted), features), earlier, np.ones((len(wanted), 1), np.float32)], axis=1)
    return Link(features, fit(rows[own], wanted[own]))


def odds(link: Link, text: np.ndarray, hashes: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """A classifier's log-odds for each text, as a column."""
    rows = np.concatenate([presence(text, hashes, len(earlier), link.features), earlier, np.ones((len(earlier), 1), np.float32)], axis=1)
    return np.clip(rows @ link.weights, -8, 8)[:, None].astype(np.float32)


def unseen_odds(text: np.ndarray, hashes: np.ndarray, earlier: np.ndarray, wanted: np.ndarray, fold: np.ndarray, most: int) -> np.ndarray:
    """Each text's log-odds from a classifier that knows no label of the text's fold."""
    out = np.zeros((len(wanted), 1), np.float32)
    for k in range(FOLDS):
        link = train_link(text, hashes, earlier, np.where(fold == k, np.nan, wanted), most)
        out[fold == k] = odds(link, text, hashes, earlier)[fold == k]
    return out


def train_chain(text: np.ndarray, hashes: np.ndarray, labels: np.ndarray, fold: np.ndarray, most: int = 400) -> list[Link]:
    """A classifier for each column of ``labels``, in order."""
    links, earlier = [], np.zeros((len(labels), 0), np.float32)
    for wanted in labels.T.astype(float):
        links.append(train_link(text, hashes, earlier, wanted, most))
        if len(links) < labels.shape[1]:
            earlier = np.concatenate([earlier, unseen_odds(text, hashes, earlier, wanted, fold, most)], axis=1)
    return links


def scores(links: Sequence[Link], text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """The log-odds of each category for each text."""
    known = np.zeros(1 << 20, bool)
    for link in links:
        known[link.features & np.uint64(0xFFFFF)] = True
    near = known[hashes & np.uint64(0xFFFFF)]
    text, hashes = text[near], hashes[near]
    out = np.zeros((n, 0), np.float32)
    for link in links:
        out = np.concatenate([out, odds(link, text, hashes, out)], axis=1)
    return out


def learn(docs: DataFrame, labels: DataFrame, chain: Sequence[str], max_rows: int = 8000) -> list[Link]:
    """Trains on the labelled documents, or on ``max_rows`` of them chosen by a hash of their id if there are more.

    ``labels`` holds 0 or 1 in each column of ``chain``; rows with a null there are left out.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            text, hashes = features_of(batch.column("text"))
            order = np.argsort(text, kind="stable")
            own = [np.unique(h).tobytes() for h in np.split(hashes[order], np.searchsorted(text[order], np.arange(1, batch.num_rows)))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *chain)), pa.array(own, pa.binary())], ["doc_id", *chain, "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (doc_id, own, np.frombuffer(features, np.uint64))
            for batch in batches
            for doc_id, features, *own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "features", *chain)), strict=True)
        ]
        rows.sort(key=lambda r: (r[0], len(r[2])))
        if rows:
            labels, fold, sets = np.array([r[1] for r in rows]), np.array([r[0] % FOLDS for r in rows]), [r[2] for r in rows]
            del rows
            common = _common(sets, LEAST_DOCUMENTS)
            for i, own in enumerate(sets):
                # features by their number among the common ones, which takes half the memory
                sets[i] = np.searchsorted(common, own[_among(own, common)]).astype(np.int32)
            text = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets])
            links = train_chain(text, np.concatenate(sets), labels, fold)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(links)), pa.int32()), *(pa.array([v.tobytes() for v in c]) for c in ([common[k.features] for k in links], [k.weights for k in links]))], ["place", "features", "weights"])

    wanted = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in chain)).dropna().dropDuplicates(["doc_id"])
    wanted = F.broadcast(wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    found = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", *chain, "text").mapInArrow(collect, ", ".join(["doc_id long", *(f"{c} int" for c in chain), "features binary"]))
    # one task trains on the bounded rows, and only weights reach the driver
    links = found.repartition(1).mapInArrow(train, "place int, features binary, weights binary").collect()
    return [Link(np.frombuffer(r["features"], np.uint64), np.frombuffer(r["weights"])) for r in sorted(links)]


def _common(sets: Sequence[np.ndarray], least: int, parts: int = 16) -> np.ndarray:
    """The values in ``least`` or more of the ascending sets, ascending.

    Most features are in very few documents and tell nothing. They are left out part by part of the hash
    range, so all features are never copied at once.
    """
    found = []
    for k in range(parts):
        low, high = (np.uint64(min((k + i) * 2**64 // parts, 2**64 - 1)) for i in (0, 1))
        values = np.sort(np.concatenate([s[np.searchsorted(s, low) : np.searchsorted(s, high)] for s in sets]))
        found.append(np.unique(values[least - 1 :][values[least - 1 :] == values[: max(0, len(values) - least + 1)]]))
    return np.concatenate(found)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is ascending."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def classify(docs: DataFrame, links: Sequence[Link], chain: Sequence[str]) -> DataFrame:
    """``doc_id`` and a probability for each category, for each row of ``docs``.

    A null text has no features and gets the probabilities of an empty one. Without ``links``, as for a
    table without labels, every probability is 0. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            if links:
                found = scores(links, *features_of(batch.column("text")), batch.num_rows).astype(float)
            else:
                found = np.full((batch.num_rows, len(chain)), -np.inf)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(1 / (1 + np.exp(-o))) for o in found.T)], ["doc_id", *chain])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, ", ".join(["doc_id long", *(f"{c} double" for c in chain)]))


#: The labelled categories, in the order of the chain; the last decides.
CHAIN = ("quality", "toxic")


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the probabilities of good quality and of toxicity, and ``rejected`` for each document.

    Rows that share a ``doc_id`` count each by its own text. Without labels nothing is rejected; an empty
    table gives no rows.
    """
    return classify(docs, learn(docs, labels, CHAIN), CHAIN).withColumn("rejected", F.col("toxic") >= 0.5)


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxic_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
