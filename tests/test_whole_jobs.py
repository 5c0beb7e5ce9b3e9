"""Jobs that write tables, run as a whole: every file they promise is there,
and a second run on a job's own output adds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riffhouse.operators import extract
from riffhouse.plans import jobs, refresh
from riffhouse.sources.csv import csv_sink
from riffhouse.sources.tables import SCHEMAS, read_table

from .conftest import data_dir


def same(one, other) -> bool:
    return one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_staging_writes_every_table(spark, tmp_path):
    counts = {r.table_name: r.row_count for r in refresh.build_staging(spark, data_dir("odd"), str(tmp_path)).collect()}
    assert set(counts) == set(refresh.STAGING_TABLES) and min(counts.values()) > 0
    assert counts["stg_tracks"] == read_table(spark, data_dir("odd"), "track_rows").count()
    assert spark.read.parquet(str(tmp_path / "key_violations")).columns
    assert spark.read.parquet(str(tmp_path / "staging_rejects")).columns


def test_full_refresh_is_a_committed_snapshot(spark, tmp_path):
    root = str(tmp_path)
    bands = refresh.full_refresh(spark, data_dir("odd"), root)
    tables = refresh.read_snapshot(spark, refresh.latest_snapshot(spark, root))
    assert same(bands, tables["bands"])
    ids = bands.agg(F.count("band_id"), F.count_distinct("band_id"), F.min("band_id"), F.max("band_id")).first()
    assert ids[0] == ids[1] == ids[3] - ids[2] + 1
    orphans = tables["band_genres"].join(bands, "band_id", "left_anti")
    assert orphans.count() == 0


def test_resumed_extraction_is_complete(spark, tmp_path):
    first = refresh.resume_track_extraction(spark, data_dir("sf0.001"), str(tmp_path / "first"))
    saved = read_table(spark, data_dir("sf0.001"), "track_rows")
    assert saved.exceptAll(first).count() == 0 and first.count() > saved.count()
    again = refresh.resume_track_extraction(
        spark, data_dir("sf0.001"), str(tmp_path / "again"),
        saved_tracks_path=str(tmp_path / "first" / "track_rows"), failures_path=str(tmp_path / "first" / "failed_album_rows"),
    )
    assert same(first, again)
    for name in ("failed_album_rows", "progress"):
        assert spark.read.parquet(str(tmp_path / "again" / name)).count() > 0
    failures = [spark.read.parquet(str(tmp_path / run / "failed_album_rows")) for run in ("first", "again")]
    assert same(*failures)


def test_whole_refresh_writes_every_file(spark, tmp_path):
    counts = refresh.refresh_catalogue(spark, data_dir("sf0.001"), str(tmp_path))
    assert counts.count() > 0
    for name in ("bands_raw", "bands", "band_rejects", "albums", "album_rejects", "tracks/track_rows", "tracks/failed_album_rows"):
        assert spark.read.parquet(str(tmp_path / "files" / name)).columns
    for name in refresh.STAGING_TABLES:
        assert spark.read.parquet(str(tmp_path / "staging" / name)).count() > 0
    assert refresh.latest_snapshot(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_csv_files_give_the_same_result(spark, tmp_path, folder):
    for file, table in refresh.CSV_FILES.items():
        csv_sink(read_table(spark, data_dir(folder), table), str(tmp_path / "csv" / f"{file}.csv"))
    imported = refresh.import_csv_files(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    counts = {r.file: r["count"] for r in imported.groupBy("file").count().collect()}
    assert spark.read.parquet(str(tmp_path / "tables" / "csv_rejects")).count() == 0
    for file, table in refresh.CSV_FILES.items():
        original = read_table(spark, data_dir(folder), table)
        assert counts[file] == original.count()
        assert same(read_table(spark, str(tmp_path / "tables"), table), original)
    for job in (jobs.pending_albums, jobs.crawl_progress):
        assert same(job(spark, str(tmp_path / "tables")), job(spark, data_dir(folder)))


def test_malformed_csv_records_are_set_aside(spark, tmp_path):
    # Made-up records: a band id that is no number, and a line that is too short.
    for file, table in refresh.CSV_FILES.items():
        (tmp_path / f"{file}.csv").write_text(",".join(SCHEMAS[table].names) + "\n")
    with (tmp_path / "bands.csv").open("a") as bands:
        bands.write('1," A ","Doom\n""x"", y",N/A,Active,u1\nx2,B,,Peru,Active,u2\n3,C\n')
    imported = refresh.import_csv_files(spark, str(tmp_path), str(tmp_path / "tables"))
    rejects = spark.read.parquet(str(tmp_path / "tables" / "csv_rejects")).collect()
    assert {(r.file, r.reason) for r in rejects} == {("bands", "source_band_id is no bigint"), ("bands", "wrong number of fields")}
    assert {r.record for r in rejects} == {"x2,B,,Peru,Active,u2", "3,C"}
    assert [(r.file, r.source_band_id, r.band_name, r.genre, r.country) for r in imported.collect()] == [("bands", 1, " A ", 'Doom\n"x", y', "N/A")]


def test_next_crawl_keeps_every_band(spark, tmp_path):
    root = str(tmp_path)
    after = refresh.load_next_crawl(spark, data_dir("sf0.001"), root)
    first = spark.read.parquet(f"{sorted(p.path for p in os.scandir(root))[0]}/bands")
    fixed = ["band_id", "source_band_id", "band_name", "deleted"]
    assert first.select(fixed).exceptAll(after.select(fixed)).count() == 0
    listed = jobs.crawl_band_listing(spark, data_dir("sf0.001")).select("source_band_id", F.col("name").alias("band_name"))
    assert listed.join(after, ["source_band_id", "band_name"], "left_anti").count() == 0
    assert after.count() == after.select("band_id").distinct().count()


def test_album_file_update_is_repeatable(spark, tmp_path):
    folder = data_dir("sf0.001")
    updated = refresh.update_album_file(spark, folder, str(tmp_path))
    old = read_table(spark, folder, "album_rows")
    pair = ["source_band_id", "source_album_id"]
    assert old.join(updated, pair, "left_anti").count() == 0
    crawled = jobs.extract_discographies(spark, folder)
    assert same(extract.update_album_file(updated, crawled), updated)
    assert crawled.where("band_name IS NOT NULL").withColumn("year", F.col("year").cast("string")).select(*old.columns).exceptAll(updated).count() == 0
