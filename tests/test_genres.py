"""Genre normalisation and the bridge-based queries against plain-Python
versions of the same rules."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riffhouse.operators import staging
from riffhouse.plans import jobs
from riffhouse.plans.catalogue import Catalogue
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]

CASES = [
    ("Black Metal (early/later), Ambient", {("black", "early"), ("black", "later"), ("ambient", None)}),
    ("Metal", set()),
    ("Grindcore", {("grind", None), ("hardcore", None)}),
    ("Folk Metal (early, demos)", {("folk", "early"), ("folk", None)}),
    ("Doom Metal (early, mid); Hard Rock (later)", {("doom", "early"), ("doom", "mid"), ("hard-rock", "later")}),
    ("Nu Metal/Trip Hop", {("nu-metal", None), ("trip-hop", None)}),
    ("Deathcore/Grindcore", {("deathcore", None), ("grind", None), ("hardcore", None)}),
    ("Rock 'n' Roll", {("rock", None), ("rock'n'roll", None)}),
    ("Blackened Death​ Metal", {("blackened", None), ("death", None)}),
    ("Heavy Metal with Folk influences", {("heavy", None), ("folk", None)}),
    ("Post-Rock, A Cappella", {("post-rock", None), ("a-cappela", None)}),
    ("  Thrash  Metal (Later) ", {("thrash", "later")}),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_brute_rules_on_hand_cases(text, expected):
    assert brute.genre_rows(text) == expected


def test_spark_rules_on_hand_cases(spark):
    # Made-up descriptions covering each rewrite rule, plus a NULL.
    rows = [(i, t) for i, (t, _) in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "source_band_id long, genre string").withColumnRenamed("genre", "genre")
    got = staging.genre_token_map(df.withColumnRenamed("source_band_id", "id"))
    by_raw = defaultdict(set)
    for r in got.collect():
        by_raw[r["raw_genre"]].add((r["genre_name"], r["phase_name"]))
    for text, expected in CASES:
        assert by_raw.get(text, set()) == expected, text


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_map_matches_brute_force(spark, folder):
    got = {tuple(r) for r in jobs.genre_token_map(spark, data_dir(folder)).collect()}
    raws = [r[0] for r in spark.read.parquet(f"{data_dir(folder)}/band_rows.parquet").select("genre").distinct().collect()]
    expected = {(raw, g, p) for raw in raws if raw is not None for g, p in brute.genre_rows(raw)}
    assert got == expected


@pytest.fixture(scope="module", params=FOLDERS)
def cat(request, spark):
    return Catalogue(spark, data_dir(request.param))


@pytest.fixture(scope="module")
def bridge_rows(cat):
    return brute.bridge_from_bands([r.asDict() for r in cat.stg_bands.collect()])


def test_bridge_numbering(cat, bridge_rows):
    got = [(r["stg_band_genre_id"], r["stg_band_id"], r["genre_name"], r["phase_name"])
           for r in cat.stg_band_genres.orderBy("stg_band_genre_id").collect()]
    assert [g[1:] for g in got] == bridge_rows
    assert [g[0] for g in got] == list(range(len(got)))


def test_genre_pairs(cat, bridge_rows):
    ids = {g: i for i, g in enumerate(sorted({g for _, g, _ in bridge_rows}))}
    per_band = defaultdict(list)
    for band, g, _ in bridge_rows:
        per_band[band].append(ids[g])
    combos = sorted((band, min(a, b), max(a, b)) for band, gs in per_band.items() for a, b in combinations(gs, 2))
    got = [tuple(r) for r in cat.stg_genre_combos.orderBy("stg_genre_combination_id").collect()]
    assert [g[0] for g in got] == list(range(len(combos)))
    assert [g[1:] for g in got] == [c[1:] for c in combos]
    perms = sorted(
        [(b, x, y) for b, x, y in combos] + [(b, y, x) for b, x, y in combos]
    )
    got_p = [tuple(r)[1:] for r in cat.stg_genre_permutations.orderBy("stg_genre_permutation_id").collect()]
    assert got_p == [p[1:] for p in perms]


def test_phase_arrays(cat, bridge_rows):
    per_band = defaultdict(lambda: defaultdict(set))
    for band, g, p in bridge_rows:
        per_band[band][p].add(g)
    got = {r["stg_band_id"]: (r["early_phase"], r["mid_phase"], r["later_phase"])
           for r in staging.genre_phase_arrays(cat.stg_band_genres).collect()}
    assert set(got) == set(per_band)
    for band, phases in per_band.items():
        core = sorted(phases[None])
        assert got[band] == tuple(core + sorted(phases[p]) for p in ("early", "mid", "later"))


def test_cooccurrence_and_jaccard(spark, cat, bridge_rows):
    from riffhouse.operators import analytics

    weights = brute.cooccurrence(bridge_rows)
    got = {(r[0], r[1]): r[2] for r in analytics.genre_cooccurrence_weights(cat.genre_facts).collect()}
    assert got == weights
    bands = defaultdict(set)
    for band, g, _ in bridge_rows:
        bands[g].add(band)
    jac = analytics.genre_pair_jaccard(
        analytics.genre_cooccurrence_weights(cat.genre_facts), analytics.genre_band_counts(cat.genre_facts)
    ).collect()
    assert len(jac) == len(weights)
    for r in jac:
        a, b = bands[r["genre_a"]], bands[r["genre_b"]]
        assert r["jaccard"] == pytest.approx(len(a & b) / len(a | b))


def test_graph_components_and_pagerank(spark, cat, bridge_rows):
    from riffhouse.operators import analytics, graphs

    weights = brute.cooccurrence(bridge_rows)
    nodes = {g for _, g, _ in bridge_rows}
    expected = brute.components(nodes, [k for k, w in weights.items() if w >= 2])
    bridge = cat.genre_facts
    vertices = bridge.select(F.col("genre_name").alias("id")).distinct()
    w = analytics.genre_cooccurrence_weights(bridge)
    edges = w.where(F.col("band_count") >= 2).select(F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"))
    got = {r["id"]: (r["component"], r["size"]) for r in graphs.component_sizes(graphs.connected_components(vertices, edges)).collect()}
    assert got == expected
    ranks = brute.pagerank(nodes, weights)
    e2 = w.select(F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"), F.col("band_count").cast("double").alias("weight"))
    got_r = {r["id"]: r["rank"] for r in graphs.pagerank(vertices, e2).collect()}
    assert set(got_r) == set(ranks)
    assert sum(got_r.values()) == pytest.approx(1.0)
    for k, v in ranks.items():
        assert brute.close(got_r[k], v, 1e-4), k


def test_band_identity_separates_null_positions(spark):
    # Made-up rows that differ only in which column holds NULL.
    rows = [(1, "A", None, "Chile", "Active", "u"), (1, "A", "Chile", None, "Active", "u")]
    df = spark.createDataFrame(rows, "source_band_id long, band_name string, genre string, country string, "
                                     "band_status string, band_url string")
    ids = {tuple(r[0]) for r in df.select(staging.band_identity(*df.columns)).collect()}
    assert len(ids) == 2
