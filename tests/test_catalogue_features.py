"""Band history, title search, best reviewed albums and the track warehouse."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from riffhouse.operators import history
from riffhouse.plans import jobs, refresh
from riffhouse.sources.tables import WH_BANDS
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir


def made_up_bands(spark, rows):
    return spark.createDataFrame([(i, i, name, genre, 1, "Active", None, 0) for i, name, genre in rows], WH_BANDS)


def test_history_covers_every_load(spark):
    loads = [
        [(1, "a", "x"), (2, "b", None), (3, "c", "z")],
        [(1, "a", "y"), (2, "b", None), (4, "d", "w")],
        [(1, "a", "x"), (2, "b", ""), (3, "c", "z"), (4, "d", "w")],
    ]
    found = history.first_history(made_up_bands(spark, loads[0]))
    for number, rows in enumerate(loads[1:], 1):
        found = history.extend_history(found, made_up_bands(spark, rows), number)
    runs = sorted((r["band_id"], r["first_load"], r["last_load"], r["genre"]) for r in found.collect())
    assert runs == [(1, 0, 0, "x"), (1, 1, 1, "y"), (1, 2, None, "x"), (2, 0, 1, None), (2, 2, None, ""), (3, 0, 0, "z"), (3, 2, None, "z"), (4, 1, None, "w")]
    for number, rows in enumerate(loads):
        ok, detail = same_rows(spark_rows(history.bands_at(found, number))[1], spark_rows(made_up_bands(spark, rows))[1])
        assert ok, detail
    moments = spark.createDataFrame([(1, 1, "then"), (3, 1, "gone"), (4, 2, "now")], "band_id long, load int, note string")
    assert sorted((r["note"], r["genre"]) for r in history.values_at(found, moments).collect()) == [("now", "w"), ("then", "y")]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_agrees_with_the_written_snapshots(spark, scratch_dir, folder):
    root = f"{scratch_dir}/history-{folder}"
    found = refresh.band_history(spark, data_dir(folder), root)
    assert found.columns == history.HISTORY_COLUMNS
    written = sorted(r["folder"] for r in spark.read.parquet(f"{root}/v=*/_committed").collect())
    snapshots = [spark.read.parquet(f"{data_dir(folder)}/wh_bands.parquet"), *(refresh.read_snapshot(spark, f)["bands"] for f in written)]
    assert len(snapshots) == 3
    for number, snapshot in enumerate(snapshots):
        ok, detail = same_rows(spark_rows(history.bands_at(found, number))[1], spark_rows(snapshot.select(*WH_BANDS.names))[1])
        assert ok, detail


def searched_by_hand(rows, query, k):
    songs = defaultdict(list)
    for title, album in rows:
        if (title or "").strip():
            songs[title.strip().lower()].append((title, album))

    def words(t):
        return [w.lower() for w in re.findall(r"(?:[^\W_]|')+", t)]

    counted = {s: Counter(words(min(t for t, _ in found))) for s, found in songs.items()}
    average = sum(sum(c.values()) for c in counted.values()) / len(counted)
    scores = {}
    for song, often in counted.items():
        score, length = 0, sum(often.values())
        for word in set(words(query)) & set(often):
            n = sum(word in c for c in counted.values())
            score += math.log(1 + (len(songs) - n + 0.5) / (n + 0.5)) * 2.2 * often[word] / (often[word] + 0.3 + 0.9 * length / average)
        if score:
            scores[song] = score
    return {(s, round(x, 6), len({a for _, a in songs[s]})) for s, x in scores.items() if sum(y > x + 1e-6 for y in scores.values()) < k}


def test_search_equals_a_full_scan(spark, scratch_dir):
    folder = data_dir("sf0.001")
    rows = [(r["track_name"], r["source_album_id"]) for r in spark.read.parquet(f"{folder}/track_rows.parquet").collect()]
    first = refresh.track_search(spark, folder, out_dir=f"{scratch_dir}/titles")
    for query, k in (("the winter wolf", 20), ("The OF the", 3), ("winter", 10**6), ("no such words", 5), ("", 5)):
        found = refresh.search_titles(spark, f"{scratch_dir}/titles", query, k)
        assert {(r["song"], round(r["score"], 6), r["albums"]) for r in found.collect()} == searched_by_hand(rows, query, k), query
    assert {r["song"] for r in first.collect()} == {s for s, *_ in searched_by_hand(rows, "the winter wolf", 20)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_no_album_beats_the_best_reviewed(spark, folder):
    cat = jobs.Catalogue(spark, data_dir(folder))
    scores = {r["source_album_id"]: (r["review_count"], r["review_pct"]) for r in jobs.album_review_scores(spark, data_dir(folder)).collect()}
    genres = defaultdict(set)
    for r in jobs._memberships(cat).collect():
        if r["source_album_id"] in scores:
            genres[r["genre_name"]].add(r["source_album_id"])

    def beaten(a, b):
        return a != b and a[0] <= b[0] and a[1] <= b[1]

    expected = {(g, a, *scores[a]) for g, albums in genres.items() for a in albums if not any(beaten(scores[a], scores[b]) for b in albums)}
    got = jobs.best_reviewed_albums(spark, data_dir(folder)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_track_is_loaded_or_rejected(spark, scratch_dir, folder):
    root = f"{scratch_dir}/tracks-{folder}"
    got = refresh.load_warehouse_tracks(spark, data_dir(folder), root)
    snapshot = refresh.latest_snapshot(spark, root)
    cat = jobs.Catalogue(spark, data_dir(folder))
    source = {r["stg_album_id"] + 1: r["source_album_id"] for r in cat.stg_albums.collect()}
    view, values = cat.albums_view.select("band_id", "album_id").collect(), defaultdict(set)
    for r in cat.stg_tracks.collect():
        values[r["source_album_id"]].add((r["track_number"], r["track_name"], r["track_length"]))
    expected = {(v["band_id"], v["album_id"], *t) for v in view for t in values[source[v["album_id"]]]}
    rows = got.collect()
    assert len(rows) == len(expected) and {tuple(r)[:5] for r in rows} == expected
    rejects = spark.read.parquet(f"{snapshot}/rejects")
    placed = {source[v["album_id"]] for v in view}
    assert rejects.where("reason = 'album without a band'").count() == len(source) - len({v["album_id"] for v in view})
    assert {r["source_album_id"] for r in rejects.where("reason = 'track without an album'").collect()} == set(values) - placed
