"""Texts made up for the tests: invented words, with the odd rows that real tables hold."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", "   ", "\n\t \x0b", "one", "Two words", "a  b   c", " lead", "trail \n", "Ünïcode wörds ünd 日本語 テキスト, 👩‍👩‍👧 x²", "same same same same same same", "it's 's l'a", "x\x00y \x85 z w", "...", "0 1 2 3 4"]


def vocabulary(n: int = 400, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(n)]


def passage(pick: random.Random, n: int, words: list[str]) -> str:
    return " ".join(pick.choice(words) + pick.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


def documents(spark, texts: list, first: int = 0):
    """A documents table with columns whose names the operators use themselves."""
    rows = [(first + i, t, "en", i, b"x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, hits binary, n_words double")
