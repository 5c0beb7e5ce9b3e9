"""Tables that follow a running crawl: the same result after a stop and a
restart and in any order of arrival, from single files and from folders."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riffhouse.operators import reports, staging
from riffhouse.plans import jobs
from riffhouse.plans.reference_sql import reference_sql
from riffhouse.streaming import landing, live
from tests.compare import duckdb_rows, same_rows, spark_rows
from tests.conftest import data_dir


def land_and_follow(spark, job, table, folder, scratch, reverse, **options):
    """Land the table in four files; run after the second and after the last."""
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    if reverse:  # higher attempts come before lower ones
        rows = rows.take(list(range(rows.num_rows - 1, -1, -1)))
    landing_dir, step = os.path.join(scratch, "landing"), -(-rows.num_rows // 4)
    os.makedirs(landing_dir)
    options |= {"out_dir": f"{scratch}/out", "checkpoint": f"{scratch}/checkpoint", "max_files": 1}
    for i in range(4):
        pq.write_table(rows.slice(i * step, step), f"{landing_dir}/{table}-{i}.parquet")
        if i % 2:
            result = job(spark, landing_dir, **options)
            if i == 1:
                result.count()  # can be read between batches
    return result


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(("name", "table"), [("overdue_retries", "fetch_log"), ("crawl_sessions", "responses")])
def test_equals_sql_in_any_order(spark, tmp_path, name, table, folder, reverse):
    got = land_and_follow(spark, getattr(live, name), table, data_dir(folder), str(tmp_path), reverse)
    ok, detail = same_rows(spark_rows(got)[1], duckdb_rows(data_dir(folder), reference_sql()[name])[1])
    assert ok, detail


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_live_counts_equal_a_rebuild(spark, tmp_path, folder, reverse):
    folder = data_dir(folder)
    bands = spark.read.parquet(f"{folder}/band_rows.parquet")
    listed = jobs.crawl_band_listing(spark, folder)
    rows = listed.unionByName(bands.join(listed.select("source_band_id"), "source_band_id", "left_anti"))
    got = land_and_follow(spark, live.live_country_genre_counts, "responses", folder, str(tmp_path), reverse, band_rows=bands)
    expected = spark_rows(reports.band_file_genre_counts(staging.typed_bands(rows)))
    assert got.columns == expected[0] and len(expected[1]) > 0
    ok, detail = same_rows(spark_rows(got)[1], expected[1])
    assert ok, detail


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_band_file_counts_equal_the_warehouse_report(spark, folder):
    bands = staging.typed_bands(spark.read.parquet(f"{data_dir(folder)}/band_rows.parquet"))
    ok, detail = same_rows(spark_rows(reports.band_file_genre_counts(bands))[1], spark_rows(jobs.country_genre_counts(spark, data_dir(folder)))[1])
    assert ok, detail


def test_sessions_join_when_a_gap_is_filled(spark, tmp_path):
    # Made-up fetches, half an hour apart or a little more.
    def land(*times):
        rows = spark.createDataFrame([("album", t, 1, 200, None, t) for t in times], "kind string, url string, attempt int, status int, body string, t string")
        rows.select("kind", "url", "attempt", "status", "body", F.to_timestamp("t").alias("fetched_at")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing/responses.parquet")
        found = live.crawl_sessions(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return sorted((r["session_start"].minute, r["session_end"].minute, r["fetches"]) for r in found.collect())

    assert land("2024-05-01 10:00:00", "2024-05-01 10:30:00", "2024-05-01 11:01:00") == [(0, 30, 2), (1, 1, 1)]
    assert land("2024-05-01 10:45:00") == [(0, 1, 4)]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    folder = data_dir("odd")
    for table in ("responses", "fetch_log", "album_rows", "band_rows"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    streams = [landing.stream_response_triage, landing.stream_fetch_rate, landing.stream_band_listing, landing.stream_response_ingest,
               live.overdue_retries, live.crawl_sessions]
    for stream in streams:
        ok, detail = same_rows(*(spark_rows(stream(spark, f))[1] for f in (str(tmp_path), folder)))
        assert ok, (stream.__name__, detail)
