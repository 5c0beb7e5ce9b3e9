"""Number series as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 100_000


def explode_series(df: DataFrame, name: str, first: Column, last: Column, step: int = 1) -> DataFrame:
    """``df`` with one row per value of ``first``, ``first + step``, ... up to ``last``.

    A single array of all values would fail for a very long series, so the
    series is built in blocks.
    """
    span = step * BLOCK
    last = last.cast("long")
    blocks = df.withColumn(f"_{name}_from", F.explode(F.sequence(first.cast("long"), last, F.lit(span).cast("long"))))
    start = F.col(f"_{name}_from")
    values = F.sequence(start, F.least(last, start + (span - step)), F.lit(step).cast("long"))
    return blocks.withColumn(name, F.explode(values)).drop(f"_{name}_from")
