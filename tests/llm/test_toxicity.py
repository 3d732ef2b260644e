import random

import numpy as np

from ledgerlake.llm.toxicity import FOLDS, toxic_documents, unseen_odds

from .samples import ODD_TEXTS, documents, passage, vocabulary


def test_no_fold_sees_its_own_labels():
    """Labels drawn at random can't be predicted, unless they were known when features were chosen."""
    draw = np.random.default_rng(6)
    text, feature = np.nonzero(draw.random((300, 4000)) < 0.1)
    labels, none = (draw.random(300) < 0.5).astype(float), np.zeros((300, 0), np.float32)
    odds = unseen_odds(text, feature, none, labels, np.arange(300) % FOLDS, 50)[:, 0]
    right = (odds[labels > 0][:, None] > odds[labels == 0]).mean()
    assert 0.38 < right < 0.62


def test_chain_rejects_unlabelled_toxic_documents(spark):
    """Made-up insults: a few invented words stand for them."""
    pick, words = random.Random(4), vocabulary(300)
    insults, texts, toxic = vocabulary(6, seed=99), [], []
    for i in range(400):
        own = passage(pick, pick.randint(20, 80), words).split(" ")
        toxic.append(int(pick.random() < 0.3))
        for _ in range(4 * toxic[-1]):
            own.insert(pick.randrange(len(own)), pick.choice(insults))
        texts.append(" ".join(own))
    labels = spark.createDataFrame([(i, pick.choice([0, 1]), toxic[i], "x") for i in range(250)] + [(3, None, 1, "x"), (251, None, 1, "x")], "doc_id long, quality int, toxic int, text string")
    docs = documents(spark, [*texts, *ODD_TEXTS])
    got = {r["doc_id"]: r["rejected"] for r in toxic_documents(docs.unionAll(docs.where("doc_id = 1")), labels).collect()}
    held_out = [got[i] == bool(toxic[i]) for i in range(250, 400)]
    assert np.mean(held_out) > 0.97
    assert not any(got[400 + i] for i in range(len(ODD_TEXTS)))


def test_no_labels_and_no_documents(spark):
    docs, none = documents(spark, ["one two", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["rejected"] for r in toxic_documents(docs, none).collect()] == [False, False]
    assert toxic_documents(docs.where("false"), none).count() == 0
