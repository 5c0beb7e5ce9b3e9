"""Entry points: each reads a folder of tables and returns its result.

``spark`` is the session and ``base_dir`` the folder with ``documents.parquet``,
``benchmark.parquet``, ``pages.parquet`` or ``conversations.parquet``. Jobs that
need a tokenizer take its folder, by default the one that ``TOKENIZER_DIR``
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffhouse.llm import decontaminate, html_text, licenses, minhash, packing, quality, search, secret_scan, simhash, substring_dedup, tokens


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(folder: str | None, file: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, what remains without passages seen earlier."""
    found = substring_dedup.remove_repeats(_table(spark, base_dir, "documents"), lambda kept: F.sha2(kept, 256))
    return found.withColumnRenamed("kept", "kept_sha256")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality.score(_table(spark, base_dir, "documents"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much of it lies inside benchmark windows."""
    scanned = decontaminate.scan(_table(spark, base_dir, "documents").select("doc_id", "text"), _table(spark, base_dir, "benchmark"))
    return decontaminate.judge(scanned).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.groups(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they are."""
    found = secret_scan.scan(_table(spark, base_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    shapes = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.written(shapes), 256).alias("base_sha256"), secret_scan.written(F.col("found")).alias("spans"), count("novel"),
    )


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in the packed training sequences."""
    packed = packing.pack(_table(spark, base_dir, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, base_dir, "pages").select("page_id", "url", "html"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.scan(_table(spark, base_dir, "documents"))


def token_report(spark: SparkSession, base_dir: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = tokens.count_tokens(_table(spark, base_dir, "documents").select("doc_id", "text"), _tokenizer(tokenizers, "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def best_documents(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-matching documents for every benchmark item."""
    return search.rank(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k)


def similar_text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document by common word shingles, and which one to keep."""
    found = minhash.groups(_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
