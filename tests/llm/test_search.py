"""Ranked search against scores computed one document and one query at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from riffhouse.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    total, held = sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc, often, n in counted:
            m = 25 + 75 * n * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10**9 * often[t] // (1000 * often[t] + 8 * m))
                for t in terms(text) if often[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out |= {(item, at, None if none else doc, -s) for at, (s, none, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [4_000_000, 2_000])
def test_equals_scores_by_hand(spark, odd, odd_rows, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_CHARS", block)
    monkeypatch.setattr(search, "CELLS", 5000)  # several batches of documents
    docs = [(i, t) for i, t, _ in odd_rows]
    rng = random.Random(5)
    vocabulary = [w for _, t in docs for w in (t or "").split()[:300]]
    # Made-up queries: ones that share terms, repeat them, and odd ones.
    common = rng.sample(vocabulary, 6)
    items = [(i, " ".join(common[: i % 7] + rng.choices(vocabulary, k=i % 5))) for i in range(25)]
    items += [(30, None), (31, "?!"), (32, "an AN an, an"), (33, "nowhere-to-be-found"), (None, "one"), (32, "an AN an, an")]
    found = search.rank(odd, spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == by_hand(docs, set(items), 4)


def test_shared_sums_are_computed_once():
    queries = [[0, 1, 2, 3], [0, 1, 2, 3, 4], [0, 1, 5], [6], [6, 6, 6]]
    sums = search.SharedSums(queries, 7)
    assert sums.size - 7 < sum(len(q) - 1 for q in queries)
    values = search.np.arange(1, 8)[:, None] ** 2
    assert sums.evaluate(values)[:, 0].tolist() == [sum((t + 1) ** 2 for t in q) for q in queries]


def test_empty_tables(spark, odd, empty):
    none = spark.createDataFrame([], "item_id string, text string")
    one = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert search.rank(odd, none).count() == 0
    assert search.rank(empty, one).count() == 0
