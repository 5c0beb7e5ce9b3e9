"""The catalogue's standing reports over the warehouse.

These are the six questions the warehouse was built to answer: bands per raw
genre, the first albums, band-genre rows per country, which bands changed
genre, one band's phase timeline and a single-band lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffhouse.operators.staging import genre_facts
from riffhouse.operators.warehouse import BAND_COLUMNS


def bands_per_genre(bands: DataFrame) -> DataFrame:
    """Band rows per raw genre text (NULL is one group), largest first."""
    return bands.groupBy("genre").agg(F.count(F.lit(1)).alias("band_count")).orderBy(F.desc("band_count"))


def first_albums(albums: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows of the albums view by (band_id, album_id)."""
    return albums.orderBy("band_id", "album_id").limit(n)


def country_genre_counts(countries: DataFrame, band_countries: DataFrame, band_genres: DataFrame) -> DataFrame:
    """Band-genre rows per country name and genre (a genre held in two
    phases counts twice)."""
    rows = band_genres.join(band_countries, "band_id").join(countries.select("country_id", "country_name"), "country_id")
    return rows.groupBy("country_name", "genre_name").agg(F.count(F.lit(1)).alias("band_count"))


def band_file_genre_counts(bands: DataFrame) -> DataFrame:
    """``country_genre_counts`` of a warehouse built from these staged bands.

    Every band counts on its own, whatever other bands there are, so the counts
    of some bands can be taken from the total and added again.
    """
    placed = bands.where(F.col("country").isNotNull()).select("source_band_id", "band_name", F.col("country").alias("country_name"))
    genres = genre_facts(bands).select("source_band_id", "band_name", "genre_name")
    return placed.join(genres, ["source_band_id", "band_name"]).groupBy("country_name", "genre_name").agg(F.count(F.lit(1)).alias("band_count"))


def changed_genre_flag(bands: DataFrame, band_genres: DataFrame, n: int = 100) -> DataFrame:
    """For the ``n`` smallest band ids with genres: 1 when any genre is tied
    to a career phase, else 0."""
    flags = band_genres.groupBy("band_id").agg(
        F.max(F.when(F.col("phase_name").isNotNull(), 1).otherwise(0)).cast("int").alias("changed_genre")
    )
    return bands.join(flags, "band_id").select(*BAND_COLUMNS, "changed_genre").orderBy("band_id").limit(n)


def genre_phase_timeline(band_genres: DataFrame, band_id: int = 112919) -> DataFrame:
    """One band's phased genres laid out in early/mid/later columns, once per
    core genre (or once with a NULL core genre when it has none)."""
    mine = band_genres.where(F.col("band_id") == F.lit(band_id))
    phased = mine.where(F.col("phase_name").isNotNull()).select(
        "band_id",
        F.when(F.col("phase_name") == "early", F.col("genre_name")).alias("early"),
        F.when(F.col("phase_name") == "mid", F.col("genre_name")).alias("mid"),
        F.when(F.col("phase_name") == "later", F.col("genre_name")).alias("later"),
    )
    core = mine.where(F.col("phase_name").isNull()).select("band_id", F.col("genre_name").alias("core_genre"))
    return phased.join(core, "band_id", "left").select("band_id", "core_genre", "early", "mid", "later")


def band_lookup(bands: DataFrame, band_id: int = 28570) -> DataFrame:
    """The warehouse band with the given id, if any."""
    return bands.where(F.col("band_id") == F.lit(band_id)).select(*BAND_COLUMNS)
