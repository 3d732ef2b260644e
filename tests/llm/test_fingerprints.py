import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import fingerprints
from ledgerlake.llm.fingerprints import fingerprint, near_fingerprints, shards, stars

from .samples import ODD_TEXTS, documents, passage, vocabulary


def components_of(marks: list[int], distance: int) -> list[int]:
    """The smallest number reachable, comparing every pair."""
    array, label = np.array(marks, np.int64), np.arange(len(marks))
    while True:
        low = np.array([label[np.bitwise_count(array ^ m) <= distance].min() for m in array])
        if (low == label).all():
            return label.tolist()
        label = np.minimum(low, label)


def test_fingerprints_equal_counted_bits(spark):
    pick, words = random.Random(3), vocabulary(90)
    texts = [*ODD_TEXTS, *[passage(pick, n, words) for n in (3, 4, 5, 50, 400)], "A b C d", "a B c D"]
    shingles = []
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles += [(i, " ".join(own[k : k + 4])) for k in range(max(len(own) - 3, min(len(own), 1)))]
    hashed = spark.createDataFrame(shingles, "i long, shingle string").select("i", F.xxhash64("shingle").alias("h"))
    per_text = {r["i"]: r["h"] for r in hashed.groupBy("i").agg(F.collect_list("h").alias("h")).collect()}
    for i, text in enumerate(texts):
        own = per_text.get(i, [])
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))
        assert fingerprint(text, 4) % 2**64 == want, text


def test_shards_hold_every_value_once_and_miss_no_neighbour():
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(0, 1 << 16, 5000))
    weights, seen = draw.integers(1, 60, len(values)), []
    for own, near in shards(values, weights, 1):
        seen += own.tolist()
        close = (np.bitwise_count(values[:, None] ^ values[own]) <= 1).any(axis=1)
        assert np.array_equal(np.sort(near), np.flatnonzero(close))
    assert sorted(seen) == list(range(len(values)))
    assert list(shards(values[:0], weights[:0], 1)) == []


def test_stars_connect_what_pairs_connect():
    a, b = stars(np.array([5, 9, 7, 30]), np.array([9, 7, 8, 31]))
    assert {*zip(a.tolist(), b.tolist(), strict=True)} == {(9, 5), (7, 5), (8, 5), (31, 30)}


def test_links_equal_all_pairs(spark, monkeypatch):
    """Chains, dense groups and lone fingerprints, in shards small enough to be split into blocks."""
    draw = np.random.default_rng(7)
    near = lambda m, n: m ^ sum(1 << int(b) for b in draw.choice(64, n, replace=False))
    marks = [int(m) for m in draw.integers(0, 2**63, 800, np.uint64)]
    for centre in marks[:20]:
        chain = [centre]
        for _ in range(20):
            chain.append(near(chain[-1], int(draw.integers(3, 7))))
        marks += [*chain, centre]
    marks += [near(marks[0], int(draw.integers(1, 4))) for _ in range(700)]
    marks = [m - 2**64 if m >= 2**63 else m for m in marks]
    monkeypatch.setattr(fingerprints, "BLOCK", 50)
    monkeypatch.setattr(fingerprints, "fingerprints", lambda docs, size: docs.select("doc_id", F.col("text").cast("long").alias("mark")))
    docs = documents(spark, [str(m) for m in marks])
    for distance in (4, 3):
        got = {r["doc_id"]: r["component_id"] for r in near_fingerprints(docs, distance=distance).collect()}
        assert [got[i] for i in range(len(marks))] == components_of(marks, distance)


def test_documents_and_odd_texts(spark):
    pick, words = random.Random(5), vocabulary(2000)
    texts = [*ODD_TEXTS]
    for n in (80, 400, 3000):
        base = passage(pick, n, words)
        texts += [base, base.upper(), f"{base} more", base.replace(" ", "\t")]
    docs = documents(spark, texts)
    want = components_of([fingerprint(t, 4) for t in texts], 4)
    rows = near_fingerprints(docs.unionAll(docs), size=4).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert r["component_id"] == want[r["doc_id"]] and r["fingerprint"] == f"{fingerprint(texts[r['doc_id']], 4) % 2**64:016x}"
    assert near_fingerprints(docs.where("false")).count() == 0
