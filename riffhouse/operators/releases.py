"""What bands release: nested album documents, songs on several albums, and
genres that bands hold together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffhouse.functions.genres import strip_ws
from riffhouse.operators.skew import skewed_join

ALBUM_COLUMNS = ["source_album_id", "album_name", "album_type", "year", "album_url"]


def album_documents(albums: DataFrame, tracks: DataFrame, facts: DataFrame) -> DataFrame:
    """One nested row per album, with its bands, their genres and its tracks.

    ``albums`` and ``tracks`` are typed staging rows, ``facts`` the genre
    facts. Lists are distinct and sorted, NULLs first, and empty where there is
    nothing to list. A split album is one document.
    """
    band_genres = facts.groupBy("source_band_id").agg(F.collect_set("genre_name").alias("genres"))
    # One band may be on a large share of the albums.
    listed = skewed_join(albums.select(*ALBUM_COLUMNS, "source_band_id", "band_name").distinct(), band_genres, ["source_band_id"], "left")
    documents = listed.groupBy(*ALBUM_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("source_band_id", "band_name"))).alias("bands"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("genres")))).alias("genres"),
    )
    track = F.struct("track_number", "track_name", "track_length")
    track_lists = tracks.groupBy("source_album_id").agg(F.sort_array(F.collect_set(track)).alias("tracks"))
    return documents.join(track_lists, "source_album_id", "left").select(
        *ALBUM_COLUMNS, "bands", "genres", F.coalesce("tracks", F.array()).alias("tracks")
    )


def rereleased_songs(track_rows: DataFrame, albums: DataFrame) -> DataFrame:
    """Songs that a band has on two or more albums, with the first and last year.

    Titles are compared in lower case without surrounding white space.
    """
    song = F.lower(strip_ws(F.col("track_name")))
    songs = track_rows.select("source_band_id", "source_album_id", song.alias("song")).where(
        (F.col("song") != "") & F.col("source_album_id").isNotNull()
    ).distinct()
    years = albums.groupBy("source_album_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    return songs.join(years, "source_album_id", "left").groupBy("source_band_id", "song").agg(
        F.count(F.lit(1)).alias("albums"), F.min("first").alias("first_year"), F.max("last").alias("last_year")
    ).where(F.col("albums") >= 2)


def genre_association_rules(facts: DataFrame, min_pct: float = 2) -> DataFrame:
    """Which genre bands tend to hold beside a set of others.

    One row per set and further genre that at least ``min_pct`` percent of the
    tagged bands hold together, found with parallel FP-growth. ``facts`` should
    be cheap to read: the search goes over it several times.
    """
    held = facts.groupBy("band").agg(F.collect_set("genre_name").alias("items"))
    # A little below the limit, so that rounding loses no set; the exact limit follows.
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, min_pct / 100 - 1e-9), minConfidence=0.0).fit(held)
    total = held.agg(F.count(F.lit(1))).scalar()
    rules = found.associationRules.withColumn("total", total).withColumn("bands", F.round(F.col("support") * F.col("total")).cast("long"))
    return rules.where(100 * F.col("bands") >= F.lit(min_pct) * F.col("total")).select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), "bands", "confidence", "lift"
    )
