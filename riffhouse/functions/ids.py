"""Dense, repeatable row ids in a total order, without a single-partition window.

A global ``row_number()`` window moves every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on the
partitioning. Instead the rows are range-partitioned (into the configured
number of shuffle partitions), sorted by the order columns and written once to
the shared folder with their partition and position, in columns, so that a job
reads only those it needs. The rows
of each partition are counted, the counts are turned into cumulative offsets
(one row per partition, a bounded table), and every row gets
``start + offset(partition) + position within the partition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffhouse.session import stored

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _order_column(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def assign_row_ids(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    id_col: str,
    start: int | Column = 0,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` ascending by ``order_cols``.

    NULLs sort first and strings sort by code point. Rows equal in every order
    column take consecutive ids in an unspecified order, so callers list every
    column that distinguishes rows. ``start`` may be a literal or a
    single-value column expression evaluated on each row (such as a scalar
    subquery result joined in beforehand). The id column comes first.
    """
    order = [_order_column(c) for c in order_cols]
    # An explicit range partitioning keeps the configured number of
    # partitions (AQE would merge a small sort into one task and one file).
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    positioned = ordered.select(
        F.spark_partition_id().alias("_rid_part"),
        F.monotonically_increasing_id().alias("_rid_mono"),
        *[F.col(c) for c in df.columns],
    )
    positioned = stored(positioned, id_col)
    counts = positioned.groupBy("_rid_part").agg(F.count(F.lit(1)).alias("_rid_n"))
    before = Window.orderBy("_rid_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rid_part", F.coalesce(F.sum("_rid_n").over(before), F.lit(0)).alias("_rid_off")
    )
    position = F.col("_rid_mono") - F.shiftleft(F.col("_rid_part").cast("long"), _POSITION_BITS)
    base = start if isinstance(start, Column) else F.lit(int(start))
    # One offsets row per partition of the written data: a bounded table.
    numbered = positioned.join(F.broadcast(offsets), "_rid_part")
    return numbered.select(
        (base.cast("long") + F.col("_rid_off") + position).alias(id_col),
        *[F.col(c) for c in df.columns],
    )
