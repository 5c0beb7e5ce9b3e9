"""Repeated passages and near duplicates against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from riffhouse.llm import simhash, substring_dedup

from .conftest import frame, prose


def test_run_length_index_finds_what_occurs_further_left():
    rng = np.random.default_rng(1)
    for _ in range(150):
        text = np.append(rng.integers(0, 3, rng.integers(1, 60)), 0).astype(np.int64)
        length = int(rng.integers(1, 5))
        seen, expected = set(), []
        for i in range(len(text)):
            window = tuple(text[i : i + length])
            whole = len(window) == length and 0 not in window
            expected.append(whole and window in seen)
            if whole:
                seen.add(window)
        assert substring_dedup.repeated(text, length).tolist() == expected


def kept_by_brute_force(rows):
    """(doc_id, removed, spans, rest) of distinct documents, in order."""
    seen, out = set(), []
    order = {(i if i is not None else 1 << 63, t or "") for i, t, _ in rows}
    hashed = {t: xxhash.xxh64_intdigest(t.encode(), 42) for _, t in order}
    signed = {t: h - (1 << 64) if h >> 63 else h for t, h in hashed.items()}
    for i, t in sorted(order, key=lambda r: (r[0], _second_hash(signed[r[1]], r[0]))):
        data = t.encode()
        marks = np.zeros(len(data) + 1, int)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                marks[at] += 1
                marks[at + 100] -= 1
            seen.add(window)
        gone = np.cumsum(marks[:-1]) > 0 if data else np.zeros(0, bool)
        rest = bytes(np.frombuffer(data, np.uint8)[~gone])
        out.append((i, int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)), rest))
    return sorted(out)


def _second_hash(text_key: int, doc_id: int) -> int:
    """Hash of two 64-bit numbers as Spark's xxhash64 chains them."""
    first = xxhash.xxh64_intdigest(text_key.to_bytes(8, "little", signed=True), 42)
    second = xxhash.xxh64_intdigest(min(doc_id, (1 << 63) - 1).to_bytes(8, "little"), first)
    return second - (1 << 64) if second >> 63 else second


@pytest.mark.parametrize("crowd", [1, 20_000])
def test_repeated_passages_equal_brute_force(spark, odd_rows, crowd):
    rows = odd_rows + [(20 + i, f"{prose(50 + i, 30)} {prose(2, 60)} {prose(90 + i, 30)}", "d") for i in range(12)]
    found = substring_dedup.distinct_kept(frame(spark, rows), crowd).collect()
    firsts = {}
    for i, n, s, rest in kept_by_brute_force(rows):
        firsts.setdefault((min(i, (1 << 63) - 1), n, s, rest), 0)
    assert {(r.id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} <= set(firsts)
    assert len(found) == len({t or "" for _, t, _ in rows})


def test_copies_are_removed_whole(spark, odd):
    rows = substring_dedup.remove_repeats(odd).collect()
    assert len(rows) == odd.count()
    assert [(r.n_removed == 0, bytes(r.kept) == b"") for r in rows if r.doc_id == 1] == [(True, False)]
    assert [(r.n_removed == r.n_bytes, bytes(r.kept)) for r in rows if r.doc_id == 2] == [(True, b"")] * 2


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_groups_equal_brute_force(odd, odd_rows):
    found = simhash.groups(odd.select("doc_id", "text")).collect()
    prints = {(i, fingerprint(t)) for i, t, _ in odd_rows}
    assert {(r.doc_id, r.fp % (1 << 64)) for r in found} == prints
    roots = components({p for _, p in prints})
    names = {}
    for i, p in prints:
        if i is not None:
            names[roots[p]] = min(i, names.get(roots[p], i))
    assert all(r.component_id == names.get(roots[r.fp % (1 << 64)]) for r in found)


@pytest.mark.parametrize("dense", [2, 20_000])
def test_links_connect_clusters(spark, dense):
    """Chains of fingerprints a few bits apart, far from each other."""
    rng = np.random.default_rng(3)
    prints = set()
    for _ in range(6):
        one = int(rng.integers(0, 1 << 63)) * 2 + 1
        for _ in range(40):
            for bit in rng.choice(64, int(rng.integers(1, 6)), replace=False):
                one ^= 1 << int(bit)
            prints.add(one)
    roots = components(prints)
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    links = [(r.src % (1 << 64), r.dst % (1 << 64)) for r in simhash.links(signed, dense).collect()]
    near = {p: p for p in prints}

    def root(x):
        while near[x] != x:
            x = near[x]
        return x

    for a, b in links:
        assert roots[a] == roots[b]
        near[root(a)] = root(b)
    assert len({root(p) for p in prints}) == len(set(roots.values()))


def test_one_of_each_group_stays(odd):
    kept = simhash.keep_one(odd)
    assert kept.columns == odd.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[1] == 1 and ids[2] == 0 and ids[5] == 1 and ids[6] == 0


def test_empty_tables(empty):
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert simhash.groups(empty.select("doc_id", "text")).count() == 0
    assert simhash.keep_one(empty).count() == 0
