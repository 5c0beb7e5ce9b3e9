"""CSV and Parquet sources and sinks round-trip rows exactly."""

from __future__ import annotations

from riffhouse.sources import csv
from riffhouse.sources.csv import csv_scan, csv_sink
from riffhouse.sources.tables import BAND_ROWS, read_optional, table_scan, table_sink
from tests.compare import same_rows

# Made-up band rows with the characters that break naive CSV handling:
# doubled quotes, commas, embedded newlines, markers that must stay text,
# surrounding spaces, accents and NULLs.
ROWS = [
    (1, 'The "Quoted" Band', "Doom Metal (early, mid); Hard Rock (later)", "Chile", "Active", "https://x.example/bands/1"),
    (2, "Comma, Band", None, "N/A", "Split-up", "https://x.example/bands/2"),
    (3, "Line\nBreak", "NULL", None, "On hold", "https://x.example/bands/3"),
    (4, "  Spaced  ", "Black Metal​", "Česko", "Active", "https://x.example/bands/4"),
]


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, BAND_ROWS)
    path = f"{scratch_dir}/bands_csv"
    csv_sink(df, path)
    back = csv_scan(spark, path, BAND_ROWS)
    ok, detail = same_rows([tuple(r) for r in back.collect()], ROWS)
    assert ok, detail
    csv_sink(df.limit(1), path)  # overwrite replaces the earlier file
    assert csv_scan(spark, path, BAND_ROWS).count() == 1


def test_parquet_round_trip_and_append(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, BAND_ROWS)
    path = f"{scratch_dir}/bands_parquet"
    table_sink(df, path)
    table_sink(df, path, mode="append")
    back = table_scan(spark, path, BAND_ROWS)
    ok, detail = same_rows([tuple(r) for r in back.collect()], ROWS + ROWS)
    assert ok, detail


def test_missing_table_reads_as_empty(spark, scratch_dir):
    assert read_optional(spark, f"{scratch_dir}/no_such_table", BAND_ROWS).count() == 0


def test_large_csv_output_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, csv.RECORDS_PER_FILE + 1, 1, 1)
    csv.csv_sink(rows, f"{tmp_path}/x.csv")
    assert len(list(tmp_path.glob("x.csv/*.csv"))) == 2
    assert csv.csv_scan(spark, f"{tmp_path}/x.csv", rows.schema).distinct().count() == csv.RECORDS_PER_FILE + 1
