"""Misspelt names against the distances of all pairs. All names are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riffhouse.operators import names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    found = {"", "a", "abcd", "abce", "Ünder", "ünde", "(((((", "ab\\cd", "ab.cd"}
    for size in (5, 6, 9, 10, 11, 14, 29, 30, 31, 32, 33, 34, 35, 60, 200):
        for _ in range(3):
            name = "".join(rng.choices("abé 'x", k=size)).strip() + "z"
            found.add(name)
            for _ in range(6):
                other = list(name)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(other))
                    other[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "w"])
                found.add("".join(other).strip())
    counts = {n: rng.randint(1, 3) for n in sorted(found)}
    rows = [(100 * i + j, f" {n.upper() if n.isascii() else n}\t", "x") for i, (n, c) in enumerate(counts.items()) for j in (*range(c), 0)]
    bands = spark.createDataFrame(rows, "source_band_id long, band_name string, genre string")
    expected = set()
    for a in counts:
        for b in counts:
            if a < b and (d := edits(a, b)) <= 2 and 5 * d <= min(len(a), len(b)):
                rare, common = sorted((a, b), key=lambda n: (counts[n], n))
                expected.add((rare, common, d, counts[rare], counts[common]))
    assert len(expected) > 100
    got = names.misspelt_names(names.band_names(bands)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    one = names.misspelt_names(names.band_names(bands), max_distance=1)
    assert {tuple(r) for r in one.collect()} == {r for r in expected if r[2] == 1}


def test_no_names(spark):
    bands = spark.createDataFrame([(1, "alone")], "source_band_id long, band_name string")
    assert names.misspelt_names(names.band_names(bands)).count() == 0
    assert names.misspelt_names(names.band_names(bands.where(F.lit(False)))).count() == 0
