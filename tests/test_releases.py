"""Album documents, songs on several albums, genre rules and the retry backlog,
on rows made up for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest

from riffhouse.operators import crawl, releases
from riffhouse.plans import jobs, refresh

from .conftest import data_dir

ALBUMS = "source_band_id long, band_name string, source_album_id long, album_name string, album_type string, year int, review string, album_url string"
TRACKS = "source_band_id long, source_album_id long, track_number int, track_name string, track_length string"


def test_split_album_is_one_document(spark):
    albums = spark.createDataFrame(
        [(2, "B", 7, "Split", "Split", 1999, None, "u7"), (1, "A", 7, "Split", "Split", 1999, "x", "u7"), (3, None, 8, None, None, None, None, None)], ALBUMS
    )
    tracks = spark.createDataFrame([(1, 7, 2, "two", "1:00"), (1, 7, 1, "one", None), (1, 7, 1, "one", None), (9, 9, 1, "else", None)], TRACKS)
    facts = spark.createDataFrame([(1, "doom"), (2, "black"), (2, "doom")], "source_band_id long, genre_name string")
    split, bare = releases.album_documents(albums, tracks, facts).orderBy("source_album_id").collect()
    assert [tuple(b) for b in split.bands] == [(1, "A"), (2, "B")] and split.genres == ["black", "doom"]
    assert [tuple(t) for t in split.tracks] == [(1, "one", None), (2, "two", "1:00")]
    assert [tuple(b) for b in bare.bands] == [(3, None)] and bare.genres == bare.tracks == []


def test_documents_come_back_from_json(spark, tmp_path):
    documents = refresh.album_documents(spark, data_dir("odd"), str(tmp_path / "json"))
    keys = documents.select(*releases.ALBUM_COLUMNS)
    assert keys.count() == keys.distinct().count() > 0
    assert documents.where("bands IS NULL OR genres IS NULL OR tracks IS NULL").count() == 0


def test_songs_on_several_albums(spark):
    titles = [(1, 1, "Dawn"), (1, 2, " DAWN "), (1, 2, "dawn"), (1, 3, "dawn"), (1, 1, "Dusk"), (1, 1, "dusk"), (1, 4, " "), (1, 5, " "), (2, 1, "Dusk")]
    tracks = spark.createDataFrame([(b, a, 1, t, None) for b, a, t in titles], TRACKS)
    albums = spark.createDataFrame([(1, "A", 1, "x", "Demo", 1990, None, "u"), (5, "E", 2, "y", "Demo", 1995, None, "u")], ALBUMS)
    assert [tuple(r) for r in releases.rereleased_songs(tracks, albums).collect()] == [(1, "dawn", 3, 1990, 1995)]


@pytest.mark.parametrize("min_pct", [2, 40])
def test_genre_rules_equal_brute_force(spark, min_pct):
    held = [{"a", "b", "c"}, {"a", "b"}, {"a", "b"}, {"b", "c"}, {"d"}]
    facts = spark.createDataFrame([(i, g) for i, gs in enumerate(held) for g in gs], "band long, genre_name string")
    expected = {}
    for size in (2, 3, 4):
        for group in combinations("abcd", size):
            n = sum(gs.issuperset(group) for gs in held)
            for y in group if n and 100 * n >= min_pct * len(held) else ():
                rest = tuple(g for g in group if g != y)
                confidence = n / sum(gs.issuperset(rest) for gs in held)
                expected[rest, y] = (n, confidence, confidence * len(held) / sum(y in gs for gs in held))
    found = releases.genre_association_rules(facts, min_pct).collect()
    assert {(tuple(r.antecedent), r.consequent): (r.bands, pytest.approx(r.confidence), pytest.approx(r.lift)) for r in found} == expected
    assert len(found) == len(expected)


def test_retry_backlog(spark):
    log = [("album", "a", 1, 520), ("album", "b", 2, 520), ("album", "c", 1, 520), ("album", "c", 1, 520), ("listing", "d", 3, 500), ("listing", "e", 4, 500), ("discography", "f", 1, None), ("discography", "f", 2, 404), ("other", "g", 1, None)]
    triage = crawl.response_triage(spark.createDataFrame(log, "kind string, url string, attempt int, status int"))
    assert {tuple(r) for r in crawl.crawl_retry_backlog(triage).collect()} == {("album", 15, 2), ("listing", 0, 1)}
    assert jobs.crawl_retry_backlog(spark, data_dir("sf0.001")).count() > 0
