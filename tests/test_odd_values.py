"""Single odd values must not stop a job or change its result. All rows are
made up for the tests."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from riffhouse.functions.text import duration_seconds
from riffhouse.operators import analytics, crawl, extract, warehouse
from riffhouse.operators.graphs import connected_components
from riffhouse.plans import refresh

from .conftest import data_dir


def test_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    found = connected_components(spark.range(301), links)
    assert {(r.component, r.n) for r in found.groupBy("component").agg(F.count("id").alias("n")).collect()} == {(0, 300), (300, 1)}


def test_only_whole_json_objects_are_listings(spark):
    good = json.dumps({"iTotalRecords": 1, "aaData": [["a", "b", "c", "d"]]})
    bodies = [good, good.replace('"', "'"), f"{good} and more", f"{good},{good}", f"{good}{good}", "", "[]", "null", None, f" {good}\n"]
    rows = [("listing", f"u{i}", 1, 200, b) for i, b in enumerate(bodies)]
    parsed = extract.parse_listing_records(spark.createDataFrame(rows, "kind string, url string, attempt int, status int, body string"))
    assert sorted(r.url for r in parsed.where("valid").collect()) == ["u0", "u9"]
    assert {r.total for r in parsed.where("valid").collect()} == {1}


def test_words_are_split_before_lower_case(spark):
    columns = "source_band_id long, band_name string, source_album_id long, album_name string, album_url string, track_name string, track_number string, track_length string"
    tracks = spark.createDataFrame([(1, "b", 1, "a", "u", "İstanbul NIGHTS", "1", "3:00")], columns)
    assert {r.word for r in analytics.track_title_word_counts(tracks).collect()} == {"İstanbul".lower(), "nights"}


def test_endless_lengths_are_null(spark):
    lengths = spark.createDataFrame([("3:05",), ("1:00:01",), ("999999999999999999:00",), ("9" * 30 + ":00",)], "l string")
    assert [r.s for r in lengths.select(duration_seconds(F.col("l")).alias("s")).collect()] == [185, 3601, None, None]


def test_huge_totals_and_distant_years(spark):
    totals = spark.createDataFrame([("A", 150_000 * 500), ("B", 501)], "letter string, total long")
    plan = crawl.listing_page_plan(spark, totals, "http://host").groupBy("letter").agg(F.count("url").alias("n"), F.max("offset").alias("last"))
    pages = {r.letter: (r.n, r.last) for r in plan.collect()}
    assert pages["A"] == (150_000, 149_999 * 500) and pages["B"] == (2, 500) and pages["C"] == (1, 0)
    trend = spark.createDataFrame([("doom", 1, 5), ("doom", 250_000, 10)], "genre_name string, year int, albums long")
    assert analytics.genre_trend_moving_average(trend).count() == 250_000


def test_second_update_changes_nothing(spark):
    bands = spark.createDataFrame(
        [(1, 10, "X", "old", 2, "Active", "u", 0)],
        "band_id long, source_band_id long, band_name string, genre string, country_id long, band_status string, band_url string, deleted int",
    )
    countries = spark.createDataFrame([(1, "Norway", 0), (2, "Peru", 0)], "country_id long, country_name string, deleted int")
    staged = spark.createDataFrame(
        [(10, "X", "b", "Norway", "Active", "u"), (10, "X", "old", "Peru", "Active", "u"), (10, "X", "a", "Atlantis", "Active", "u")],
        "source_band_id long, band_name string, genre string, country string, band_status string, band_url string",
    )
    once = warehouse.update_bands(bands, staged, countries)
    assert once.collect() == bands.collect()
    changed = warehouse.update_bands(bands.withColumn("genre", F.lit("new")), staged, countries)
    assert [r.genre for r in changed.collect()] == ["b"]
    assert warehouse.update_bands(changed, staged, countries).collect() == changed.collect()


def test_second_load_starts_from_the_first(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    first = refresh.incremental_load(spark, data_dir("odd"), root)
    second = refresh.incremental_load(spark, data_dir("odd"), root)
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    assert first.inputFiles() != second.inputFiles()
