"""Streaming jobs: after all landed files are consumed, across a stop and a
restart from the checkpoint, each state table equals the batch job over the
whole responses table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riffhouse.plans import jobs
from riffhouse.plans.reference_sql import reference_sql
from riffhouse.streaming import landing
from tests.compare import duckdb_rows, same_rows, spark_rows
from tests.conftest import data_dir


def land_in_parts(folder: str, target: str, parts: int, reverse: bool) -> list[str]:
    """Split the responses table into numbered files in arrival order.

    With ``reverse`` the rows land last-first, so higher attempts of a URL
    arrive before lower ones and every late row lands after later fetches.
    """
    table = pq.read_table(os.path.join(folder, "responses.parquet"))
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(target, f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def run_in_two_phases(spark, job, folder, scratch, reverse):
    landing_dir = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    os.makedirs(landing_dir)
    os.makedirs(staged)
    parts = land_in_parts(folder, staged, 4, reverse)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, (path, chunk) in enumerate(parts):
        pq.write_table(chunk, os.path.join(landing_dir, os.path.basename(path)))
        if i == 1:  # stop after the first half, then restart from the checkpoint
            job(spark, landing_dir, out_dir=out, checkpoint=ckpt, file_glob="part-*.parquet")
    return job(spark, landing_dir, out_dir=out, checkpoint=ckpt, file_glob="part-*.parquet", max_files=1)


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "stream_name,batch_name",
    [("stream_response_triage", "response_triage"), ("stream_band_listing", "crawl_band_listing")],
)
def test_stream_equals_batch(spark, tmp_path, stream_name, batch_name, folder, reverse):
    got = run_in_two_phases(spark, getattr(landing, stream_name), data_dir(folder), str(tmp_path), reverse)
    expected = getattr(jobs, batch_name)(spark, data_dir(folder))
    ok, detail = same_rows(spark_rows(got)[1], spark_rows(expected)[1])
    assert ok, detail


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fetch_rate_equals_sql(spark, tmp_path, folder):
    # The odd tables land rows weeks out of order.
    got = run_in_two_phases(
        spark, landing.stream_fetch_rate, data_dir(folder), str(tmp_path), reverse=False
    )
    _, expected = duckdb_rows(data_dir(folder), reference_sql()["stream_fetch_rate"])
    ok, detail = same_rows(spark_rows(got)[1], expected)
    assert ok, detail


@pytest.mark.parametrize("reverse", [False, True])
def test_ingest_equals_batch_extraction(spark, tmp_path, reverse):
    folder = data_dir("sf0.001")
    albums = spark.read.parquet(f"{folder}/album_rows.parquet")

    def job(spark, landing_dir, **kw):
        return landing.stream_response_ingest(spark, landing_dir, album_rows=albums, **kw)

    got = run_in_two_phases(spark, job, folder, str(tmp_path), reverse)
    expected = jobs.extract_tracks(spark, folder)
    ok, detail = same_rows(spark_rows(got)[1], spark_rows(expected)[1])
    assert ok, detail


def test_stored_triage_has_one_row_per_url(spark, tmp_path):
    run_in_two_phases(spark, landing.stream_response_triage, data_dir("odd"), str(tmp_path), reverse=False)
    for version in ("even", "odd"):
        stored = spark.read.parquet(str(tmp_path / "out" / version))
        assert stored.count() == stored.select("kind", "url").distinct().count() > 0


def test_fetches_count_however_late(spark, tmp_path):
    # Made-up fetches; the second file lands one that is a year old.
    landing_dir = str(tmp_path / "landing")
    columns = "kind string, url string, attempt int, status int, body string, fetched_at timestamp"

    def land(*rows):
        typed = spark.createDataFrame(rows, columns.replace("timestamp", "string"))
        typed.withColumn("fetched_at", F.to_timestamp("fetched_at")).coalesce(1).write.mode("append").parquet(landing_dir)
        return landing.stream_fetch_rate(
            spark, landing_dir, out_dir=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), file_glob="*.parquet"
        )

    land(("album", "u1", 1, 200, None, "2024-05-01 10:00:00"))
    rate = land(("album", "u2", 1, 520, None, "2023-05-01 10:59:59"), ("album", "u1", 1, 200, None, "2024-05-01 10:00:00"))
    assert sorted((r.window_start.year, r.fetches, r.errors) for r in rate.collect()) == [(2023, 1, 1), (2024, 1, 0)]


def test_every_failed_album_page_is_kept(spark, tmp_path):
    folder = data_dir("odd")
    albums = spark.read.parquet(f"{folder}/album_rows.parquet")
    landing.stream_response_ingest(spark, folder, out_dir=str(tmp_path), album_rows=albums)
    failures = spark.read.parquet(str(tmp_path / "failed_pages"))
    pages = spark.read.parquet(f"{folder}/responses.parquet").where("kind = 'album'")
    broken = pages.where("status IS NULL OR status = 520")
    assert broken.count() > 0
    assert failures.where("error = 'fetch failed'").count() >= broken.count()
    assert failures.where("error = 'no track table'").count() > 0


def test_readers_see_only_finished_versions(spark, tmp_path):
    out = str(tmp_path)
    write = landing._version_writer(out)
    write(spark.range(3), 0)
    spark.range(1).write.parquet(f"{out}/odd")  # the next batch, broken off
    assert landing._current_version(spark, out).count() == 3
    write(spark.range(5), 1)
    assert landing._current_version(spark, out).count() == 5
    write(spark.range(7), 1)  # a replay leaves alone what is being read
    assert landing._current_version(spark, out).count() == 5
