"""Declared schemas of the crawl tables and readers/writers for them.

Every table is read with an explicit schema, never with schema inference, so
a file with an unexpected type fails loudly instead of silently changing the
meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BAND_ROWS = T.StructType(
    [
        T.StructField("source_band_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

RAW_BAND_ROWS = T.StructType(
    [
        T.StructField("band", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

ALBUM_ROWS = T.StructType(
    [
        T.StructField("source_band_id", T.LongType()),
        T.StructField("band_name", T.StringType()),
        T.StructField("source_album_id", T.LongType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_type", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("album_url", T.StringType()),
    ]
)

TRACK_ROWS = T.StructType(
    [
        T.StructField("source_band_id", T.LongType()),
        T.StructField("band_name", T.StringType()),
        T.StructField("source_album_id", T.LongType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_url", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_number", T.StringType()),
        T.StructField("track_length", T.StringType()),
    ]
)

FAILED_ALBUM_ROWS = T.StructType(
    [
        T.StructField("source_band_id", T.LongType()),
        T.StructField("band_name", T.StringType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_url", T.StringType()),
    ]
)

WH_COUNTRIES = T.StructType(
    [
        T.StructField("country_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("deleted", T.IntegerType()),
    ]
)

WH_BANDS = T.StructType(
    [
        T.StructField("band_id", T.LongType()),
        T.StructField("source_band_id", T.LongType()),
        T.StructField("band_name", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("band_status", T.StringType()),
        T.StructField("band_url", T.StringType()),
        T.StructField("deleted", T.IntegerType()),
    ]
)

FETCH_LOG = T.StructType([f for f in RESPONSES.fields if f.name != "body"])

SCHEMAS = {
    "responses": RESPONSES,
    "band_rows": BAND_ROWS,
    "album_rows": ALBUM_ROWS,
    "track_rows": TRACK_ROWS,
    "failed_album_rows": FAILED_ALBUM_ROWS,
    "wh_countries": WH_COUNTRIES,
    "wh_bands": WH_BANDS,
    "fetch_log": FETCH_LOG,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one crawl table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_optional(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty one with ``schema`` when it is missing.

    A crawl that has not saved a checkpoint yet has no file; that counts as an
    empty table rather than an error.
    """
    if path:
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as err:  # a missing path is reported as an analysis error
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    return spark.createDataFrame([], schema)


def table_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (``overwrite``) or extend (``append``) a stored Parquet table."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    df.write.mode(mode).parquet(path)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, split into parallel range reads when a numeric
    partition column and its bounds are given."""
    options = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=options,
        )
    return spark.read.jdbc(url, table, properties=options)


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "overwrite",
              properties: dict[str, str] | None = None) -> None:
    """Replace or append to a database table."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
