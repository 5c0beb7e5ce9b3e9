"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When one band lists a
third of all albums, that task does a third of the work. ``skewed_join`` finds
the heavy keys with one partially aggregated count (a bounded list: at most
``rows / min_rows`` keys can reach ``min_rows``), spreads the heavy keys' rows
of the large side over ``salt_buckets`` sub-keys and copies the matching rows
of the other side once per sub-key. Light keys join as usual.

AQE's skew-join split does the same at run time when it is enabled; this
helper makes the plan independent of that setting and also covers join types
and shapes where AQE does not split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def heavy_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Every key holding at least ``min_rows`` rows."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= min_rows)
    return counts.select(*keys)


def skewed_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    min_rows: int = 100_000,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """``large.join(small, keys, how)`` with heavy keys of ``large`` salted.

    A key is heavy when it holds at least ``min_rows`` rows of ``large``. The
    heavy-key list is part of the plan (no separate action) and broadcast, so
    that finding the heavy rows moves none. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti`` (every join that
    keeps each row of ``large`` at most once per matching row of ``small``
    and needs no unmatched rows of ``small``). The result has the columns of
    a plain join on ``keys``. ``hot_keys`` may pass a heavy-key list
    computed earlier (for example once for a join repeated in a loop).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    heavy = hot_keys if hot_keys is not None else F.broadcast(heavy_keys(large, keys, min_rows))
    hot = heavy.select(*keys).withColumn("_hot", F.lit(True))
    salted_large = large.join(hot, list(keys), "left").select(
        *large.columns,
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*large.columns), F.lit(salt_buckets))).otherwise(F.lit(0)).alias("_salt"),
    )
    small_hot = small.join(hot, list(keys), "left")
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small_hot.select(*small.columns, F.explode(salts).alias("_salt"))
    joined = salted_large.join(salted_small, [*keys, "_salt"], how)
    return joined.drop("_salt")
