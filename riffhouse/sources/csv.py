"""Headed CSV files: how crawl files are exchanged outside Spark.

The crawl files are exchanged as CSV with a header line. Columns are named by
position from a declared schema, quotes are escaped by doubling, fields may
hold newlines, and only an empty field is NULL: text such as ``N/A`` or
``NULL`` stays text. Multi-line CSV cannot be split, so a job converts it to
Parquet once and works on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Written files hold at most this many records.
RECORDS_PER_FILE = 250_000

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An empty string is written as a quoted "" so that it reads back as
    # text, while NULL stays an empty field.
    "emptyValue": '""',
    # A file whose fields hold line ends is read by one task.
    "maxRecordsPerFile": str(RECORDS_PER_FILE),
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file, naming and typing columns by position."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def csv_scan_checked(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of a headed CSV file that fit ``schema``, and (reason, record)
    of those that do not: a field that does not fit its type, or too few or too
    many fields."""
    whole = "_whole_record"
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*schema.names, whole]])
    raw = spark.read.schema(texts).options(**_READ_OPTIONS, columnNameOfCorruptRecord=whole).csv(path)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    unfit = [
        F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
        for f in schema.fields if f.dataType != T.StringType()
    ]
    reason = F.coalesce(F.when(F.col(whole).isNotNull(), F.lit("wrong number of fields")), *unfit)
    judged = raw.withColumn("_reason", reason)
    rejects = judged.where(F.col("_reason").isNotNull()).select(
        F.col("_reason").alias("reason"), F.coalesce(whole, F.to_csv(F.struct(*schema.names), {"escape": '"'})).alias("record")
    )
    return judged.where(F.col("_reason").isNull()).select(*(value.alias(name) for name, value in typed.items())), rejects


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV file (a folder of part files) with ``df``."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
