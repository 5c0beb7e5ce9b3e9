"""Corpus preparation: from raw documents to packed training sequences.

The stages run in order. Each reads what the one before it has written, so a
stage can be looked at, or started again, on its own. All but the last return
the columns of ``documents``.

Defined results: NULL and empty texts don't pass the quality rules, equal texts
are one group of near-duplicates, of which one stays, and without documents
there are no sequences. Extra columns are kept until packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riffhouse.llm import decontaminate, packing, quality, secret_scan, simhash
from riffhouse.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return quality.apply_rules(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages: contaminated ones go, and single passages are cut out of others."""
    return decontaminate.remove(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secret_scan.redact(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each written to the shared folder
    and read again, and return the packed sequences, which lie there by length."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning, (last, pack) = STAGES
    for name, stage in cleaning:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    sequences = pack(spark, docs, sf_dir)
    packing.write_buckets(sequences, f"{folder}/{last}")
    # Without sequences there is no file to take the columns from.
    return spark.read.schema(sequences.schema).parquet(f"{folder}/{last}").drop("bucket")
