import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.periodic_runs import periodic_runs, runs_of

from .samples import ODD_TEXTS, documents, passage, vocabulary


def expected_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run of two periods or more, period by period: start, length, period."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        start = None
        for i in range(n - p + 1):
            if i < n - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                if i - start >= p:
                    found.setdefault((start, i + p - start), p)
                start = None
    return sorted((s, length, p) for (s, length), p in found.items())


def check(words: list) -> None:
    ids = np.array([hash(w) & 0xFFFFFFFFFFFF for w in words], np.uint64)
    runs = runs_of(ids, len(words))
    got = sorted(zip(runs.start.tolist(), (runs.end - runs.start).tolist(), runs.period.tolist(), strict=True))
    assert got == expected_runs(words), words


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_runs_of_few_letters(words):
    check(words)


def test_runs_of_known_words():
    fibonacci, morse = ["a", "ab"], [0]
    for _ in range(11):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for _ in range(9):
        morse += [1 - b for b in morse]
    for words in ([*fibonacci[-1]], morse, ["x"] * 300, ["x", "y"] * 100 + ["x"], [*range(50)] * 3, [], ["x"]):
        check(words)


def test_runs_with_repeated_passages():
    pick = random.Random(2)
    for _ in range(60):
        words = [pick.randrange(5) for _ in range(pick.randrange(300))]
        for _ in range(3):
            a, p = pick.randrange(len(words) + 1), pick.randrange(1, 60)
            part = words[a : a + p]
            words[a:a] = part * pick.randrange(4)
        check(words)


def test_texts_equal_a_plain_search(spark):
    pick, words = random.Random(9), vocabulary(300)
    texts = [*ODD_TEXTS, "a b c " * 4, "A b " * 3 + "a b " * 6, "a\tb  c\n" * 50 + "d e f g " * 3, "é " * 12, "x " * 11]
    for n in (30, 200, 900):
        base = passage(pick, n, words)
        texts += [base, f"{base} {base}", f"{passage(pick, 20, words)} {base} {base} {base[:40]} {passage(pick, 9, words)}"]
    docs = documents(spark, texts)
    for row in periodic_runs(docs.unionAll(docs)).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        want = [r for r in expected_runs(own) if r[1] >= 12]
        assert row["n_words"] == len(own) and [tuple(r) for r in row["runs"]] == sorted(want, key=lambda r: (r[0], r[2]))
        gone = {i for s, length, p in want for i in range(s + p, s + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_very_long_texts_and_no_texts(spark):
    line = " ".join(vocabulary(1000))
    docs = documents(spark, [f"{line} " * 1200, "start " + "again " * 900_000])
    rows = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in rows[0]["runs"]] == [(0, 1_200_000, 1000)] and rows[0]["collapsed"] == line
    assert [tuple(r) for r in rows[1]["runs"]] == [(1, 900_000, 1)] and rows[1]["collapsed"] == "start again"
    assert periodic_runs(docs.where("false")).count() == 0
