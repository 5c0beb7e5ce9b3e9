"""Packing of documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest sequence length as fit, then the binary digits of the
rest. Every piece is a sequence of its own, so no sequence crosses documents,
and a batch takes sequences of one length, so nothing is padded.

Defined results: NULL texts are empty (one end token), repeated rows are
packed once each, an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffhouse.llm.batches import map_texts
from riffhouse.llm.tokens import word_ids

LONGEST = 4096
PIECES = "array<struct<start:long,length:long,ids:binary>>"


def lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = LONGEST) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id and text. ``ids`` holds little-endian unsigned 32-bit
    token ids, ``start`` the document's tokens before them, ``doc_tokens`` all
    its tokens with the end token. ``longest`` is a power of two. ``offset`` is
    the place in the sequence, always 0 here. Sequences of equal ``length``
    batch together without padding; ``write_buckets`` lays them out that way.
    """
    end = end_id.to_bytes(4, "little")

    def run(texts: list[str]) -> list[tuple]:
        out = []
        for encoded in word_ids(tokenizer).encode(texts):
            ids = encoded.tobytes() + end
            sizes = lengths(len(ids) // 4, longest)
            starts = (np.cumsum(sizes) - sizes).tolist()
            out.append(([{"start": a, "length": n, "ids": ids[4 * a : 4 * (a + n)]} for a, n in zip(starts, sizes, strict=True)], len(ids) // 4))
        return out

    cut = map_texts(docs.select("doc_id", "text"), "text", f"pieces {PIECES}, doc_tokens long", run)
    pieces = cut.select("doc_id", "doc_tokens", F.explode("pieces").alias("piece"))
    return pieces.select(
        "doc_id", "piece.*", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new folder, one subfolder for each length."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
