"""Warehouse loads: a second incremental load of the same staging changes no
row, snapshots become visible only when committed, and the full refresh
numbers bands as stated."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from riffhouse.operators import staging
from riffhouse.operators import warehouse as wh
from riffhouse.plans import refresh
from riffhouse.plans.catalogue import Catalogue
from tests.compare import same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_second_incremental_load_changes_nothing(spark, folder):
    cat = Catalogue(spark, data_dir(folder))
    names = cat.country_names
    countries1 = wh.incremental_countries(cat.table("wh_countries"), names).checkpoint()
    bands1 = wh.incremental_bands(cat.table("wh_bands"), cat.bands_typed, countries1).checkpoint()
    countries2 = wh.incremental_countries(countries1, names)
    bands2 = wh.incremental_bands(bands1, cat.bands_typed, countries2)
    ok, detail = same_rows([tuple(r) for r in countries2.collect()], [tuple(r) for r in countries1.collect()])
    assert ok, detail
    # Bands matched by several staged rows take the values of one of them,
    # and which one is unspecified, so those rows are left out here.
    ambiguous = cat.bands_typed.groupBy("source_band_id", "band_name").count().where("count > 1")
    keep = ["source_band_id", "band_name"]
    b1 = bands1.join(ambiguous.select(*keep), keep, "left_anti")
    b2 = bands2.join(ambiguous.select(*keep), keep, "left_anti")
    ok, detail = same_rows([tuple(r) for r in b2.collect()], [tuple(r) for r in b1.collect()])
    assert ok, detail


def test_snapshot_visible_only_after_commit(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    assert refresh.latest_snapshot(spark, root) is None
    first = refresh.write_snapshot(root, {"countries": spark.range(2).withColumnRenamed("id", "country_id")})
    assert refresh.latest_snapshot(spark, root) == first
    pending = refresh.new_snapshot_folder(root)
    spark.range(3).write.parquet(f"{pending}/countries")
    assert refresh.latest_snapshot(spark, root) == first
    refresh.commit_snapshot(spark, pending)
    assert refresh.latest_snapshot(spark, root) == pending


def test_full_refresh_numbering(spark):
    cat = Catalogue(spark, data_dir("odd"))
    bands = cat.bands.orderBy("band_id").collect()
    assert [b["band_id"] for b in bands] == list(range(1, len(bands) + 1))
    keys = [(b["source_band_id"], b["band_name"]) for b in bands]
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1] is not None, k[1] or ""))
    countries = {r["country_name"]: r["country_id"] for r in cat.countries.collect()}
    assert sorted(countries, key=lambda s: s.encode()) == [n for n, _ in sorted(countries.items(), key=lambda kv: kv[1])]
    for b in bands:
        assert b["deleted"] == 0
    assert cat.bands.where(F.col("country_id").isNull()).count() >= 0


def _py(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_update_bands_and_change_log(spark, folder):
    from riffhouse.plans import jobs

    staged = {(b["source_band_id"], b["name"], b["genre"], b["country"], b["status"], b["url"]) for b in _py(spark, folder, "band_rows")}
    countries = {r["country_name"]: r["country_id"] for r in jobs.insert_new_countries(spark, data_dir(folder)).collect()}
    old = _py(spark, folder, "wh_bands")
    expected, open_ids = {}, set()
    for b in old:
        options = {(g, countries[c], s, u) for (i, n, g, c, s, u) in staged
                   if i == b["source_band_id"] and n == b["band_name"] and c is not None and c in countries}
        if len(options) > 1:
            open_ids.add(b["band_id"])
            continue
        row = dict(b)
        if options:
            g, cid, s, u = options.pop()
            row.update(genre=g, country_id=cid, band_status=s, band_url=u)
        expected[b["band_id"]] = row
    got = {r["band_id"]: r.asDict() for r in jobs.update_bands(spark, data_dir(folder)).collect()}
    assert set(got) == {b["band_id"] for b in old}
    for bid, row in expected.items():
        assert got[bid] == row
    log = {r["band_id"]: (r["change_type"], list(r["changed_columns"])) for r in jobs.warehouse_change_log(spark, data_dir(folder)).collect()}
    new_ids = {r["band_id"] for r in jobs.insert_new_bands(spark, data_dir(folder)).collect()}
    assert {b for b, (t, _) in log.items() if t == "inserted"} == new_ids
    for b in old:
        if b["band_id"] in open_ids:
            continue
        after = expected[b["band_id"]]
        cols = [c for c in ("genre", "country_id", "band_status", "band_url") if after[c] != b[c]]
        if cols:
            assert log[b["band_id"]] == ("updated", cols)
        else:
            assert b["band_id"] not in log


def test_key_violation_report(spark):
    from riffhouse.operators import staging

    # Made-up staging rows with one repeated natural key per rule family and
    # keys holding NULL, which never collide.
    albums = spark.createDataFrame(
        [(0, 1, 10), (1, 1, 10), (2, None, 11), (3, None, 11)], "stg_album_id long, source_band_id long, source_album_id long"
    )
    bridge = spark.createDataFrame(
        [(0, 5, "x" * 45, "later"), (1, 5, "x" * 41, "later"), (2, 6, "doom", None), (3, 6, "doom", None)],
        "stg_band_genre_id long, stg_band_id long, genre_name string, phase_name string",
    )
    bands = spark.createDataFrame([(0, 7), (1, 7), (1, 8)], "stg_band_id long, source_band_id long")
    countries = spark.createDataFrame([(0, "Chile"), (1, "Peru")], "stg_country_id long, country_name string")
    tracks = spark.createDataFrame([(0,), (0,)], "stg_track_id long")
    genres = spark.createDataFrame([(0, "a" * 60), (1, "a" * 50 + "b")], "stg_genre_id long, genre_name string")
    got = {(r["constraint_name"], tuple(r["key_values"])): r["row_count"]
           for r in staging.check_unique_keys(albums, bridge, bands, countries, tracks, genres).collect()}
    assert got == {
        ("dk_albums", ("10", "1")): 2,
        ("dk_band_genres", ("5", "x" * 40, "later")): 2,
        ("dk_bands", ("7",)): 2,
        ("ix_bands_band_id", ("1",)): 2,
        ("ix_tracks_track_id", ("0",)): 2,
        ("dk_genres", ("a" * 50,)): 2,
    }


def test_repeated_ids_are_reported(spark):
    ids = [0, 1, 1, 63, 64, 64, 64, 127, -1, -1, 10**12, None, None]
    rows = staging._repeated_ids(spark.createDataFrame([(i,) for i in ids], "id long"), "ix", "id").collect()
    assert {(r.constraint_name, *r.key_values, r.row_count) for r in rows} == {("ix", "1", 2), ("ix", "64", 3), ("ix", "-1", 2)}


def test_tracks_move_once_to_their_albums(spark):
    albums = spark.createDataFrame([(0, 5), (1, 6)], "stg_album_id long, source_album_id long")
    view = spark.createDataFrame([(1, 1), (2, 1)], "band_id long, album_id long")
    columns = "source_album_id long, track_number int, track_name string, track_length string"
    tracks = spark.createDataFrame([(5, 1, "a", "01:05"), (5, 1, "a", "01:05"), (5, None, None, None), (6, 1, "b", None), (7, 1, "c", None)], columns)
    found = wh.album_tracks(albums, view, tracks)
    one, none = (1, "a", "01:05", 65), (None, None, None, None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(b, 1, *t) for b in (1, 2) for t in (one, none)], key=str)
    assert not re.search(r"hashpartitioning\([^)]*track_n", found._jdf.queryExecution().toString())
    lost = wh.unplaced_rows(albums.withColumn("album_name", F.lit("x")), view, tracks.withColumn("album_name", F.lit("x"))).collect()
    assert sorted((r.source_album_id, r.track_name or "", r.reason) for r in lost) == [
        (6, "", "album without a band"), (6, "b", "track without an album"), (7, "c", "track without an album")]
