"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, fp string, spans string"


def prose(seed: int, words: int) -> str:
    """Invented prose without repeated passages."""
    rng = random.Random(seed)
    syllables = ["an", "the", "or", "in", "ti", "wh", "ea", "st", "nd", "ou", "é", "ß"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def frame(spark, rows):
    """Documents from (doc_id, text, source), with columns whose names clash
    with results of the operators."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y", None) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    long = prose(1, 30_000)
    shared = prose(2, 60)
    return [
        (1, prose(3, 80), "a"), (2, prose(3, 80), "a"), (2, prose(3, 80), "a"),  # copies, and a repeated row
        (3, f"{prose(4, 40)}\n{shared}\n{prose(5, 40)}", "a"), (4, f"{shared} {prose(6, 30)}", None),
        (5, None, "b"), (6, "", "b"), (7, " \t\n ", None), (8, "one", "b"), (None, prose(7, 50), "b"), (None, None, None),
        (9, long, "c"), (10, "ab " * 400, "c"), (11, "İß é́ \x00 </s>", "c"), (12, prose(8, 25), "a"), (12, prose(9, 25), "a"),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return frame(spark, odd_rows)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
