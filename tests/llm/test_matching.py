import random
import re

import numpy as np

from ledgerlake.llm.contamination import contamination
from ledgerlake.llm.near_duplicates import near_duplicates, overlaps

from .samples import ODD_TEXTS, documents, passage, vocabulary


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def mutated(pick: random.Random, text: str, share: float, words: list[str]) -> str:
    return " ".join(pick.choice(words) if pick.random() < share else w for w in text.split(" "))


def expected_components(texts: list, size: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def test_near_duplicates_equal_all_pairs(spark):
    pick, words = random.Random(11), vocabulary(3000)
    common = passage(pick, 40, words)
    texts = [*ODD_TEXTS, "a b c d e f g h", "a b c d e f g", "A B C D E F G H"]
    for n in (20, 60, 300, 1200):
        base = passage(pick, n, words)
        texts += [base, base.upper(), *[mutated(pick, base, pick.choice([0.01, 0.03, 0.05]), words) for _ in range(12)]]
    texts += [f"{passage(pick, 50, words)} {common} {passage(pick, 50, words)}" for _ in range(60)]
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), size=4).collect()}
    for i, (n, group) in enumerate(expected_components(texts, 4, 80)):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (n, group, i == group), texts[i]


def test_near_duplicates_of_one_original_with_many_copies(spark):
    """Copies near the threshold: some are linked with the original alone, some with one other copy, some with none."""
    pick, words = random.Random(5), vocabulary(3000)
    base = passage(pick, 150, words)
    texts = [mutated(pick, base, pick.choice([0.02, 0.03, 0.04, 0.06]), words) for _ in range(150)]
    texts.insert(70, base)
    want = expected_components(texts, 4, 80)
    assert len({group for _, group in want}) > 10
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), size=4).collect()}
    assert [got[i] for i in range(len(texts))] == [group for _, group in want]


def test_small_sets_link_below_the_usual_threshold(spark):
    texts = ["a b c d e f g", "a b c d e f", "a b c d e", "p q r s t"]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), size=4, percent=70).collect()}
    assert [got[i] for i in range(4)] == [g for _, g in expected_components(texts, 4, 70)] == [0, 0, 2, 3]


def test_overlaps_equal_intersections():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, n).astype(np.uint64)) for n in (1, 5, 30, 80, 200)] + [np.array([99], np.uint64)]
    found = overlaps(sets, columns=7)
    for i, a in enumerate(sets):
        assert all(found[i, j] == len(np.intersect1d(a, b)) for j, b in enumerate(sets) if i != j)


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    docs = documents(spark, ["one two three four five six", None])
    assert near_duplicates(docs.where("false")).count() == 0
    assert near_duplicates(docs.unionAll(docs)).count() == 4


def expected_hits(text: str | None, items: list, span: int) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    words, hit, found = split(text), set(), set()
    for k, item in enumerate(items):
        own = split(item)
        n = min(span, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= {*range(i, i + n)}
                found.add(str(k))
    return len(words), len(hit), sorted(found)


def test_contamination_equals_search_of_every_window(spark):
    pick, words = random.Random(7), vocabulary(500)
    items = [passage(pick, n, words) for n in (*range(0, 14), 40, 60, 200)] + [None, "", "...", "Same Same same", "日本 x é"]
    items.append(items[15])
    texts = [*ODD_TEXTS]
    for item in items:
        split = (item or "").split()
        a = pick.randint(0, max(0, len(split) - 12))
        part = " ".join(split[a : a + pick.choice([9, 10, 11, 30])])
        texts += [f"{passage(pick, 20, words)} {part.upper()} {passage(pick, 5, words)}", part, f"{part} - {part}"]
    bench = spark.createDataFrame([(k, t, 0) for k, t in enumerate(items)], "item_id long, text string, hash int")
    got = {r["doc_id"]: r for r in contamination(documents(spark, texts), bench).collect()}
    for i, t in enumerate(texts):
        want = expected_hits(t, items, 10)
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"], got[i]["contaminated"]) == (*want, want[1] > 0), t
    assert not any(r["n_hit"] for r in contamination(documents(spark, texts), bench.where("false")).collect())
    assert contamination(documents(spark, texts).where("false"), bench).count() == 0
