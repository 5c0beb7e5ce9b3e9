"""Dense row ids: 0..n-1 in the stated order (NULLs first, strings by code
point), the same on every run, whatever the input partitioning."""

from __future__ import annotations

from riffhouse.functions.ids import assign_row_ids
from riffhouse.plans import jobs
from tests.conftest import data_dir


def test_order_nulls_first_and_code_points(spark):
    # Made-up keys: NULL, upper case before lower case, accents after ASCII,
    # and a repeated row.
    rows = [("é",), ("a",), (None,), ("Z",), ("a",), ("ß",), ("",)]
    df = spark.createDataFrame(rows, "name string").repartition(3)
    got = [(r["rid"], r["name"]) for r in assign_row_ids(df, ["name"], "rid", start=5).orderBy("rid").collect()]
    assert [g[0] for g in got] == list(range(5, 5 + len(rows)))
    assert [g[1] for g in got] == [None, "", "Z", "a", "a", "ß", "é"]


def test_staging_ids_repeat_across_runs(spark):
    folder = data_dir("odd")
    first = sorted(tuple(r) for r in jobs.stage_tracks(spark, folder).collect())
    second = sorted(tuple(r) for r in jobs.stage_tracks(spark, folder).collect())
    assert first == second
    bands_a = sorted(tuple(r) for r in jobs.band_genre_bridge(spark, folder).collect())
    bands_b = sorted(tuple(r) for r in jobs.band_genre_bridge(spark, folder).collect())
    assert bands_a == bands_b


def test_results_do_not_depend_on_input_partitioning(spark):
    from riffhouse.operators import analytics
    from riffhouse.plans.catalogue import Catalogue

    folder = data_dir("odd")
    names = ("band_rows", "album_rows", "track_rows")
    plain = Catalogue(spark, folder)
    shuffled = Catalogue(
        spark, folder, **{n: spark.read.parquet(f"{folder}/{n}.parquet").repartition(7) for n in names}
    )

    def same(a, b):
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

    same(plain.stg_bands, shuffled.stg_bands)
    same(plain.stg_tracks, shuffled.stg_tracks)
    same(plain.stg_genre_combos, shuffled.stg_genre_combos)
    same(plain.bands, shuffled.bands)
    same(analytics.genre_cooccurrence_weights(plain.genre_facts), analytics.genre_cooccurrence_weights(shuffled.genre_facts))
    same(analytics.album_genres(plain.albums_typed, plain.genre_facts),
         analytics.album_genres(shuffled.albums_typed, shuffled.genre_facts))


def test_numbered_tables_are_read_by_columns(spark, capsys):
    df = spark.createDataFrame([("b",), ("a",)], "name string")
    assign_row_ids(df, ["name"], "rid").select("rid").explain()
    assert "ReadSchema: struct<_rid_part:int,_rid_mono:bigint>" in capsys.readouterr().out
