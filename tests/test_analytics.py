"""Genre, country and release analytics against plain-Python computations
over the same small tables."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pytest

from riffhouse.operators import analytics, reports, sketches
from riffhouse.plans import jobs
from riffhouse.plans.catalogue import Catalogue
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def world(request, spark):
    folder = data_dir(request.param)
    cat = Catalogue(spark, folder)
    bands = [r.asDict() for r in cat.stg_bands.collect()]
    albums = [r.asDict() for r in cat.stg_albums.collect()]
    bridge = brute.bridge_from_bands(bands)
    return {"folder": folder, "cat": cat, "bands": bands, "albums": albums, "bridge": bridge}


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_genre_band_counts(world):
    per = defaultdict(lambda: [set(), set(), set()])
    for band, g, p in world["bridge"]:
        per[g][0].add(band)
        per[g][1 if p is None else 2].add(band)
    got = {r["genre_name"]: (r["bands"], r["core_bands"], r["phased_bands"])
           for r in rows(analytics.genre_band_counts(world["cat"].genre_facts))}
    assert got == {g: tuple(len(s) for s in v) for g, v in per.items()}


def test_phase_transitions(world):
    early, later = defaultdict(set), defaultdict(set)
    for band, g, p in world["bridge"]:
        if p == "early":
            early[band].add(g)
        if p == "later":
            later[band].add(g)
    counts = defaultdict(int)
    for band in early:
        for a in early[band]:
            for b in later.get(band, ()):
                counts[(a, b)] += 1
    got = {(r["from_genre"], r["to_genre"]): r["band_count"]
           for r in rows(analytics.phase_transitions(world["cat"].genre_facts))}
    assert got == dict(counts)


def _country_genre(world):
    country = {b["stg_band_id"]: b["country"] for b in world["bands"]}
    per = defaultdict(set)
    for band, g, _ in world["bridge"]:
        if country[band] is not None:
            per[(country[band], g)].add(band)
    return country, per


def test_top_genres_and_shares(world):
    country, per = _country_genre(world)
    by_country = defaultdict(dict)
    for (c, g), s in per.items():
        by_country[c][g] = len(s)
    expected = {}
    for c, counts in by_country.items():
        for g, n in counts.items():
            rnk = 1 + sum(1 for m in counts.values() if m > n)
            if rnk <= 5:
                expected[(c, g)] = (n, rnk)
    cat = world["cat"]
    got = {(r["country"], r["genre_name"]): (r["band_count"], r["rnk"])
           for r in rows(analytics.top_genres_per_country(cat.genre_facts))}
    assert got == expected
    tagged = defaultdict(set)
    for (c, _), s in per.items():
        tagged[c] |= s
    shares = {(r["country"], r["genre_name"]): r for r in rows(analytics.genre_share_by_country(cat.genre_facts))}
    assert set(shares) == set(per)
    for k, s in per.items():
        assert shares[k]["bands"] == len(s)
        assert shares[k]["country_bands"] == len(tagged[k[0]])
        assert shares[k]["share"] == pytest.approx(len(s) / len(tagged[k[0]]))


def test_rollup(world):
    country = {b["stg_band_id"]: b["country"] for b in world["bands"]}
    facts = [(country[b], g, p, b) for b, g, p in world["bridge"] if country[b] is not None]
    levels = defaultdict(set)
    for c, g, p, b in facts:
        levels[(0, c, g, p)].add(b)
        levels[(1, c, g, None)].add(b)
        levels[(2, c, None, None)].add(b)
        levels[(3, None, None, None)].add(b)
    cat = world["cat"]
    got = {(r["level"], r["country"], r["genre_name"], r["phase_name"]): r["bands"]
           for r in rows(analytics.country_genre_phase_rollup(cat.genre_facts))}
    assert got == {k: len(v) for k, v in levels.items()}


def _memberships(world):
    source = defaultdict(set)
    by_id = {b["stg_band_id"]: b["source_band_id"] for b in world["bands"]}
    for band, g, _ in world["bridge"]:
        source[by_id[band]].add(g)
    return [(g, a["source_album_id"], a["source_band_id"], a["album_type"], a["year"])
            for a in world["albums"] for g in source.get(a["source_band_id"], ())]


def test_genre_year_trend_and_moving_average(world):
    trend = defaultdict(set)
    for g, album, _, _, year in _memberships(world):
        if year is not None:
            trend[(g, year)].add(album)
    cat = world["cat"]
    got = {(r["genre_name"], r["year"]): r["albums"] for r in rows(jobs.genre_year_trend(cat.spark, world["folder"]))}
    assert got == {k: len(v) for k, v in trend.items()}
    years = defaultdict(dict)
    for (g, y), s in trend.items():
        years[g][y] = len(s)
    expected = {}
    for g, ys in years.items():
        for y in range(min(ys), max(ys) + 1):
            expected[(g, y)] = (ys.get(y, 0), sum(ys.get(x, 0) for x in range(y - 4, y + 1)) / 5.0)
    got_ma = {(r["genre_name"], r["year"]): (r["albums"], r["avg_5y"])
              for r in rows(jobs.genre_trend_moving_average(cat.spark, world["folder"]))}
    assert got_ma.keys() == expected.keys()
    for k, (n, avg) in expected.items():
        assert got_ma[k][0] == n and got_ma[k][1] == pytest.approx(avg)


def test_review_stats_type_mix_and_origin(world, spark):
    mem = _memberships(world)
    album_rows = rows(spark.read.parquet(f"{world['folder']}/album_rows.parquet"))
    scores = {r["source_album_id"]: (r["review_count"], r["review_pct"])
              for r in rows(analytics.album_review_scores(spark.read.parquet(f"{world['folder']}/album_rows.parquet")))}
    assert all(a["source_album_id"] in scores for a in album_rows
               if a["review"] and a["review"].strip().endswith("%)") and a["review"].strip()[0].isdigit())
    per_genre = defaultdict(set)
    for g, album, *_ in mem:
        per_genre[g].add(album)
    expected = {}
    for g, albums in per_genre.items():
        reviewed = [scores[a] for a in albums if a in scores]
        if reviewed:
            n = sum(c for c, _ in reviewed)
            expected[g] = (len(reviewed), n, (sum(c * p for c, p in reviewed) / n) if n else None)
    got = {r["genre_name"]: (r["albums"], r["reviews"], r["avg_pct"])
           for r in rows(jobs.genre_review_stats(spark, world["folder"]))}
    assert got.keys() == expected.keys()
    for g, (a, n, avg) in expected.items():
        assert got[g][:2] == (a, n)
        assert (got[g][2] is None and avg is None) or got[g][2] == pytest.approx(avg)
    mix = defaultdict(set)
    for g, album, _, t, _ in mem:
        mix[(g, t)].add(album)
    got_mix = {(r["genre_name"], r["album_type"]): (r["albums"], r["share"])
               for r in rows(jobs.album_type_mix_by_genre(spark, world["folder"]))}
    assert got_mix.keys() == mix.keys()
    for (g, t), s in mix.items():
        assert got_mix[(g, t)][0] == len(s)
        assert got_mix[(g, t)][1] == pytest.approx(len(s) / len(per_genre[g]))
    first = {}
    for g, _, _, _, y in mem:
        if y is not None:
            first[g] = min(first.get(g, y), y)
    pioneers = defaultdict(set)
    for g, _, band, _, y in mem:
        if y is not None and y == first[g]:
            pioneers[g].add(band)
    got_o = {r["genre_name"]: (r["first_year"], r["pioneer_bands"]) for r in rows(jobs.genre_origin_year(spark, world["folder"]))}
    assert got_o == {g: (first[g], len(pioneers[g])) for g in first}


def test_warehouse_reports(world, spark):
    cat = world["cat"]
    bands = {r["band_id"]: r for r in rows(cat.bands)}
    by_key = defaultdict(list)
    for b in bands.values():
        by_key[(b["source_band_id"], b["band_name"])].append(b["band_id"])
    stg = {b["stg_band_id"]: b for b in world["bands"]}
    genres = []
    for band, g, p in world["bridge"]:
        s = stg[band]
        for bid in by_key[(s["source_band_id"], s["band_name"])]:
            genres.append((bid, g, p))
    countries = {r["country_id"]: r["country_name"] for r in rows(cat.countries)}
    counts = defaultdict(int)
    for bid, g, _ in genres:
        cid = bands[bid]["country_id"]
        if cid is not None:
            counts[(countries[cid], g)] += 1
    got = {(r["country_name"], r["genre_name"]): r["band_count"] for r in rows(jobs.country_genre_counts(spark, world["folder"]))}
    assert got == dict(counts)
    flags = defaultdict(int)
    for bid, _, p in genres:
        flags[bid] = max(flags[bid], int(p is not None))
    expected = sorted(flags)[:100]
    got_f = rows(jobs.changed_genre_flag(spark, world["folder"]))
    assert [r["band_id"] for r in got_f] == expected
    assert all(r["changed_genre"] == flags[r["band_id"]] for r in got_f)
    if genres:
        target = max(bid for bid, _, p in genres if p is not None) if any(p for *_, p in genres) else genres[0][0]
        mine = [(g, p) for bid, g, p in genres if bid == target]
        cores = [g for g, p in mine if p is None] or [None]
        exp = sorted(
            (c or "", g if p == "early" else "", g if p == "mid" else "", g if p == "later" else "")
            for g, p in mine if p is not None for c in cores
        )
        got_t = sorted((r["core_genre"] or "", r["early"] or "", r["mid"] or "", r["later"] or "")
                       for r in rows(reports.genre_phase_timeline(cat.band_genres, target)))
        assert got_t == exp


def test_sketches(world, spark):
    cat = world["cat"]
    country, per = _country_genre(world)
    exact = defaultdict(set)
    for (c, g) in per:
        exact[c].add(g)
    got = {r["country"]: r["distinct_genres"] for r in rows(sketches.approx_distinct_genres_per_country(cat.genre_facts))}
    assert got.keys() == exact.keys()
    for c, gs in exact.items():
        assert abs(got[c] - len(gs)) <= 0.05 * len(gs)
    n = len({b for b, _, _ in world["bridge"]})
    holders = defaultdict(set)
    for b, g, _ in world["bridge"]:
        holders[g].add(b)
    hh = {r["genre_name"]: r["est_bands"] for r in rows(sketches.approx_genre_heavy_hitters(cat.genre_facts))}
    for g, s in holders.items():
        if len(s) >= 0.01 * n:
            assert g in hh and abs(hh[g] - len(s)) <= 0.001 * n
        if len(s) < 0.009 * n:
            assert g not in hh


@pytest.mark.parametrize("block", [sketches.PROFILE_BLOCK, 2])
def test_similar_bands_finds_every_pair(world, monkeypatch, block):
    monkeypatch.setattr(sketches, "PROFILE_BLOCK", block)
    by_id = {b["stg_band_id"]: b["source_band_id"] for b in world["bands"]}
    profile = defaultdict(set)
    for band, g, _ in world["bridge"]:
        profile[by_id[band]].add(g)
    big = {k: v for k, v in profile.items() if len(v) >= 4}
    expected = {}
    for a, b in combinations(sorted(big), 2):
        j = len(big[a] & big[b]) / len(big[a] | big[b])
        if j >= 0.8:
            expected[(a, b)] = j
    cat = world["cat"]
    found = rows(sketches.similar_bands_by_genre(cat.genre_facts))
    got = {(r["band_a"], r["band_b"]): r["jaccard"] for r in found}
    assert len(found) == len(got)
    assert got.keys() == expected.keys()
    for k, j in expected.items():
        assert got[k] == pytest.approx(j)


def test_track_length_quantiles(world, spark):
    tracks = rows(spark.read.parquet(f"{world['folder']}/track_rows.parquet").distinct())
    types = {}
    for a in world["albums"]:
        t = a["album_type"]
        prev = types.get(a["source_album_id"], "￿")
        types[a["source_album_id"]] = t if (prev == "￿" or (t is not None and (prev is None or t < prev))) else prev

    def secs(s):
        import re
        m = re.fullmatch(r"([0-9]+):([0-5][0-9])", s or "")
        if m:
            return int(m[1]) * 60 + int(m[2])
        m = re.fullmatch(r"([0-9]+):([0-5][0-9]):([0-5][0-9])", s or "")
        return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None

    per = defaultdict(list)
    for t in tracks:
        s = secs(t["track_length"])
        if s is not None and t["source_album_id"] in types:
            per[types[t["source_album_id"]]].append(s)
    got = {r["album_type"]: r for r in rows(jobs.approx_track_length_quantiles(spark, world["folder"]))}
    assert got.keys() == per.keys()
    for t, values in per.items():
        values.sort()
        assert got[t]["tracks"] == len(values)
        for q, col in [(0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")]:
            exact_rank = math.ceil(q * len(values))
            tol = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[t][col]]
            assert any(abs(r - exact_rank) <= tol for r in ranks), (t, col)


def test_genre_country_lift(world):
    country = {b["stg_band_id"]: b["country"] for b in world["bands"]}
    holders = defaultdict(set)
    for band, g, _ in world["bridge"]:
        holders[g].add(band)
    tagged = {b for b, _, _ in world["bridge"]}
    cell, in_country = defaultdict(set), defaultdict(set)
    for band, g, _ in world["bridge"]:
        c = country[band]
        if c is not None:
            cell[(c, g)].add(band)
            in_country[c].add(band)
    expected = {}
    for (c, g), s in cell.items():
        if len(s) >= 2:
            lift = (len(s) / len(in_country[c])) / (len(holders[g]) / len(tagged))
            expected[(c, g)] = (len(s), len(in_country[c]), len(holders[g]), lift)
    got = {(r["country"], r["genre_name"]): (r["bands"], r["country_bands"], r["genre_bands"], r["lift"])
           for r in rows(analytics.genre_country_lift(world["cat"].genre_facts, min_bands=2))}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:3] == v[:3] and got[k][3] == pytest.approx(v[3])
