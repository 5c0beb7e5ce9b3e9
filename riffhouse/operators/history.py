"""The history of warehouse bands over successive loads.

One row holds a band's values for a run of loads in which nothing about it
changed: ``first_load`` to ``last_load``, the latter NULL while the run goes on.
A load ends the runs of changed and vanished bands and begins new ones, so it
reads the history and the new snapshot once and never an older snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffhouse.operators.warehouse import BAND_COLUMNS

HISTORY_COLUMNS = ["band_id", "first_load", "last_load", *BAND_COLUMNS[1:]]


def first_history(bands: DataFrame, load: int = 0) -> DataFrame:
    """The history after the first snapshot."""
    return bands.withColumn("first_load", F.lit(load)).withColumn("last_load", F.lit(None).cast("int")).select(*HISTORY_COLUMNS)


def extend_history(history: DataFrame, bands: DataFrame, load: int) -> DataFrame:
    """``history`` with the snapshot ``bands`` of load number ``load``, the one after its last."""
    values = F.struct(*BAND_COLUMNS[1:])
    going = history.where("last_load IS NULL").select("band_id", "first_load", values.alias("old"))
    both = going.join(bands.select("band_id", values.alias("new")), "band_id", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    ended = F.when(F.col("old").isNotNull(), F.struct("first_load", F.when(~same, F.lit(load - 1)).alias("last_load"), F.col("old").alias("band")))
    begun = F.when(F.col("new").isNotNull() & ~same, F.struct(F.lit(load).alias("first_load"), F.lit(None).cast("int").alias("last_load"), F.col("new").alias("band")))
    runs = both.select("band_id", F.explode(F.filter(F.array(ended, begun), lambda run: run.isNotNull())).alias("run"))
    return history.where("last_load IS NOT NULL").unionByName(runs.select("band_id", "run.first_load", "run.last_load", "run.band.*"))


def bands_at(history: DataFrame, load: int) -> DataFrame:
    """The snapshot of bands that load number ``load`` left."""
    covers = (F.col("first_load") <= load) & (F.col("last_load").isNull() | (F.col("last_load") >= load))
    return history.where(covers).select(*BAND_COLUMNS)


def values_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (band_id, load and more) with the band's values at that load;
    moments at which the band didn't exist are left out."""
    covers = (F.col("load") >= F.col("first_load")) & (F.col("load") <= F.coalesce("last_load", F.col("load")))
    return moments.join(history, "band_id").where(covers).drop("first_load", "last_load")
