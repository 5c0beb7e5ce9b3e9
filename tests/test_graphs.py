"""Distances, core numbers and families of small made-up graphs, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from riffhouse.operators import graphs
from riffhouse.plans import jobs
from tests.conftest import data_dir


def random_pairs(seed, vertices, pairs):
    rng = random.Random(seed)
    return sorted({tuple(sorted(rng.sample(range(vertices), 2))) for _ in range(pairs)})


def neighbours(pairs):
    around = {}
    for a, b in pairs:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    return around


@pytest.fixture(params=[1, 20])
def graph(request, spark, monkeypatch):
    monkeypatch.setattr(graphs, "HUB_LINKS", request.param)  # with and without spread vertices
    pairs = random_pairs(request.param, 60, 75) + [(100, i) for i in range(101, 130)] + [(200, 201)]
    return pairs, graphs.both_ways(spark.createDataFrame([*pairs, *pairs[:5], (7, 7)], "src long, dst long"))


def test_distances(graph):
    pairs, links = graph
    around, start = neighbours(pairs), 100
    for start in (100, pairs[0][0]):
        level, expected, distance = {start}, {start: (0, None)}, 0
        while level:
            distance += 1
            level = {b for a in level for b in around[a]} - set(expected)
            expected |= {b: (distance, min(a for a in around[b] if expected.get(a, (distance,))[0] == distance - 1)) for b in level}
        found = {r["id"]: (r["distance"], r["via"]) for r in graphs.distances(links, start).collect()}
        assert found == expected


def test_core_numbers(graph):
    pairs, links = graph
    around, expected, k = neighbours(pairs), {}, 0
    while around:
        k += 1
        while lonely := [v for v, others in around.items() if len(others) < k]:
            for v in lonely:
                expected[v] = k - 1
                for other in around.pop(v):
                    if other in around:
                        around[other].discard(v)
    assert {r["id"]: r["core"] for r in graphs.core_numbers(links).collect()} == expected


def measure(families, weights):
    """Modularity of a division, by its definition."""
    total = sum(weights.values())
    inside = sum(w for (a, b), w in weights.items() if families[a] == families[b])
    degrees = {}
    for (a, b), w in weights.items():
        for v in (a, b):
            degrees[families[v]] = degrees.get(families[v], 0) + w
    return inside / total - sum((d / (2 * total)) ** 2 for d in degrees.values())


def check_division(families, weights):
    best = measure(families, weights)
    assert best > 0
    for vertex in {v for pair in weights for v in pair}:
        for other in {*families.values(), "a new one"}:
            assert measure({**families, vertex: other}, weights) <= best + 1e-6


def test_no_genre_fits_another_family_better(spark):
    folder = data_dir("sf0.001")
    weights = {(r["genre_a"], r["genre_b"]): r["band_count"] for r in jobs.genre_cooccurrence_weights(spark, folder).collect()}
    rows = jobs.genre_families(spark, folder).collect()
    families = {r["genre_name"]: r["family"] for r in rows}
    assert set(families) == {r["genre_name"] for r in jobs.genre_band_counts(spark, folder).collect()}
    check_division(families, weights)
    members = {f: [g for g in families if families[g] == f] for f in families.values()}
    assert all(r["family"] == min(members[r["family"]]) and r["size"] == len(members[r["family"]]) for r in rows)
    linked = {g for pair in weights for g in pair}
    assert all(len(members[families[g]]) == 1 for g in families if g not in linked)


def test_families_of_two_groups_and_of_none(spark):
    vertices = spark.createDataFrame([(v,) for v in "abcdefgh"], "id string")

    def found(weights):
        edges = spark.createDataFrame([(*pair, w) for pair, w in weights.items()], "src string, dst string, weight long")
        return {r["id"]: r["family"] for r in graphs.families(vertices, edges).collect()}

    two = {**dict.fromkeys(combinations("abcd", 2), 3), **dict.fromkeys(combinations("efg", 2), 2), ("d", "e"): 1}
    assert found(two) == {**dict.fromkeys("abcd", "a"), **dict.fromkeys("efg", "e"), "h": "h"}
    complete = dict.fromkeys(combinations("abcde", 2), 1)  # no division is better than none
    assert found(complete) == {**dict.fromkeys("abcde", "a"), **{v: v for v in "fgh"}}
    assert found({}) == {v: v for v in "abcdefgh"}


def test_band_separation_and_cores(spark):
    folder = data_dir("sf0.001")
    distances = {r["source_band_id"]: (r["distance"], r["via"]) for r in jobs.band_separation(spark, folder).collect()}
    cores = {r["source_band_id"]: r["core"] for r in jobs.band_core_numbers(spark, folder).collect()}
    clusters = {r["source_band_id"]: r["component"] for r in jobs.band_split_components(spark, folder).collect()}
    assert set(cores) == set(clusters) and min(cores.values()) == 1
    start = next(b for b, (d, _) in distances.items() if d == 0)
    assert set(distances) == {b for b in clusters if clusters[b] == clusters[start]}
    assert all(distances[via][0] == d - 1 for d, via in distances.values() if d)
