"""MinHash near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riffhouse.llm import minhash
from tests.llm.conftest import frame, prose


def word_sets(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").replace("\f", " ")
    words = [w for part in words.split("\n") for t in part.split("\t") for r in t.split("\r") for w in r.split(" ") if w]
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_hand(docs):
    """(doc_id, n_shingles, component_id) of (doc_id, text) rows."""
    sets = [word_sets(t) for _, t in docs]
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    out = []
    for i, (doc_id, _) in enumerate(docs):
        ids = [d for j, (d, _) in enumerate(docs) if root(j) == root(i) and d is not None]
        out.append((doc_id, len(sets[i]), min(ids) if ids and sets[i] else doc_id))
    return sorted(out, key=str)


def edited(text, edits, rng):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = prose(rng.randrange(10**6), 1)
    return " ".join(words)


@pytest.mark.parametrize(("block", "crowd"), [(500_000, 20_000), (2_500, 20_000), (2_500, 5)])
def test_equals_all_pairs(spark, odd_rows, monkeypatch, block, crowd):
    monkeypatch.setattr(minhash, "BLOCK", block)
    monkeypatch.setattr(minhash, "CROWD", crowd)
    rng = random.Random(3)
    docs = [(i, t) for i, t, _ in odd_rows]
    base = [prose(100 + i, 120) for i in range(4)]
    for text in base:  # clusters whose members are near some of the others only
        docs += [(100 + len(docs), edited(text, rng.randrange(8), rng)) for _ in range(45)]
    docs += [(500 + i, f"{base[0]} {prose(900 + i, 60 + i)}") for i in range(20)]  # one shared passage
    rng.shuffle(docs)
    found = minhash.groups(frame(spark, [(i, t, "a") for i, t in docs]).repartition(5))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(docs)


def test_signatures_estimate_similarity():
    rng = random.Random(1)
    apart = []
    for i in range(60):
        text = prose(i, 200)
        a, b = (minhash.shingles(t) for t in (text, edited(text, 5, rng)))
        same = len(np.intersect1d(a, b))
        values = [np.frombuffer(minhash.signature(s), "<u2") for s in (a, b)]
        apart.append((values[0] != values[1]).mean() - (1 - same / (len(a) + len(b) - same)))
    assert abs(np.mean(apart)) < 0.03


def test_empty_table(spark, empty):
    assert minhash.groups(empty).count() == 0
