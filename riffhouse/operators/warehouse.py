"""Warehouse load: countries, bands and band genres as immutable snapshots.

Every operator is a pure function from the previous snapshot and staging to
new rows; nothing is updated in place. Country tables stay small (the country
list is fixed), so their joins become broadcast joins by the optimizer's
size checks at run time; the band tables are joined by shuffle on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffhouse.functions.ids import assign_row_ids
from riffhouse.functions.text import duration_seconds
from riffhouse.operators.skew import skewed_join
from riffhouse.session import stored
from riffhouse.sources.tables import WH_BANDS, WH_COUNTRIES

BAND_COLUMNS = [f.name for f in WH_BANDS.fields]
COUNTRY_COLUMNS = [f.name for f in WH_COUNTRIES.fields]
_NEW_BAND_ORDER = ["source_band_id", "band_name", "genre", "country", "band_status", "band_url"]


def empty_countries(spark) -> DataFrame:
    return spark.createDataFrame([], WH_COUNTRIES)


def empty_bands(spark) -> DataFrame:
    return spark.createDataFrame([], WH_BANDS)


def _max_id_plus_one(df: DataFrame, id_col: str) -> int:
    """First free id after the current maximum (1 for an empty table)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"] or 0) + 1


def insert_new_countries(countries: DataFrame, stg_countries: DataFrame) -> DataFrame:
    """Old countries unchanged plus staged names not present yet, numbered
    after the current maximum in code-point order of the name."""
    new_names = stg_countries.select("country_name").join(
        countries.select("country_name"), "country_name", "left_anti"
    )
    start = _max_id_plus_one(countries, "country_id")
    added = assign_row_ids(new_names, ["country_name"], "country_id", start=start).select(
        "country_id", "country_name", F.lit(0).alias("deleted")
    )
    return countries.select(*COUNTRY_COLUMNS).unionByName(added)


def soft_delete_countries(countries: DataFrame, stg_countries: DataFrame) -> DataFrame:
    """Flag countries whose name is no longer staged; a set flag stays set."""
    staged = stg_countries.select("country_name").distinct().withColumn("_staged", F.lit(True))
    joined = countries.join(staged, "country_name", "left")
    return joined.select(
        "country_id",
        "country_name",
        F.when(F.col("_staged").isNull(), F.lit(1)).otherwise(F.col("deleted")).cast("int").alias("deleted"),
    )


def _with_country_id(stg_bands: DataFrame, countries: DataFrame) -> DataFrame:
    ids = countries.select(F.col("country_name").alias("country"), "country_id")
    return stg_bands.join(ids, "country", "left")


def insert_new_bands(bands: DataFrame, stg_bands: DataFrame, countries: DataFrame) -> DataFrame:
    """Staged bands whose (source id, name) pair is new, numbered after the
    current maximum; an unknown country gives a NULL country id."""
    new_rows = stg_bands.join(
        bands.select("source_band_id", "band_name"), ["source_band_id", "band_name"], "left_anti"
    ).select(*_NEW_BAND_ORDER)
    start = _max_id_plus_one(bands, "band_id")
    numbered = assign_row_ids(new_rows, _NEW_BAND_ORDER, "band_id", start=start)
    return _with_country_id(numbered, countries).select(
        "band_id", "source_band_id", "band_name", "genre", "country_id", "band_status", "band_url",
        F.lit(0).alias("deleted"),
    )


def update_bands(bands: DataFrame, stg_bands: DataFrame, countries: DataFrame) -> DataFrame:
    """Overwrite genre, country, status and URL of matched bands, but only
    where the staged country resolves to a known country.

    When several staged rows qualify for one band, a band that already has the
    values of one of them keeps those, else the smallest row (by its column
    values) is taken. Loading the same staging again therefore changes nothing.
    """
    values = {"genre": "genre", "country_id": "_new_country_id", "band_status": "band_status", "band_url": "band_url"}
    resolved = stg_bands.join(
        countries.select(F.col("country_name").alias("country"), F.col("country_id").alias("_new_country_id")),
        "country",
    )
    staged = resolved.groupBy("source_band_id", "band_name").agg(
        F.min(F.struct("genre", "_new_country_id", "band_status", "band_url")).alias("_s")
    )
    same = resolved.select(
        F.col("source_band_id").alias("_id"), F.col("band_name").alias("_name"), *(F.col(new).alias(f"_{old}") for old, new in values.items())
    ).distinct().withColumn("_same", F.lit(True))
    unchanged = (F.col("source_band_id") == F.col("_id")) & (F.col("band_name") == F.col("_name"))
    for old in values:
        unchanged &= F.col(old).eqNullSafe(F.col(f"_{old}"))
    joined = bands.join(same, unchanged, "left").select(*bands.columns, "_same").join(staged, ["source_band_id", "band_name"], "left")
    matched = F.col("_s").isNotNull() & F.col("_same").isNull()
    return joined.select(
        "band_id",
        "source_band_id",
        "band_name",
        F.when(matched, F.col("_s.genre")).otherwise(F.col("genre")).alias("genre"),
        F.when(matched, F.col("_s._new_country_id")).otherwise(F.col("country_id")).alias("country_id"),
        F.when(matched, F.col("_s.band_status")).otherwise(F.col("band_status")).alias("band_status"),
        F.when(matched, F.col("_s.band_url")).otherwise(F.col("band_url")).alias("band_url"),
        "deleted",
    )


def load_band_genres(facts: DataFrame, bands: DataFrame) -> DataFrame:
    """Re-key the staged band genres to warehouse band ids (a bag: a staged
    band matching two warehouse rows gives both).

    ``facts`` are the distinct (staged band, genre, phase) rows of
    ``staging.genre_facts``: the bridge rows, keyed by the staged band row.
    """
    keyed = facts.select("source_band_id", "band_name", "genre_name", "phase_name")
    return keyed.join(bands.select("band_id", "source_band_id", "band_name"), ["source_band_id", "band_name"]).select(
        "band_id", "genre_name", "phase_name"
    )


def full_refresh_countries(stg_countries: DataFrame) -> DataFrame:
    """Countries of an empty warehouse: every staged name, numbered from 1."""
    return insert_new_countries(empty_countries(stg_countries.sparkSession), stg_countries)


def full_refresh_bands(stg_bands: DataFrame, countries: DataFrame) -> DataFrame:
    """Bands of an empty warehouse: one row per staged band, numbered from 1."""
    return insert_new_bands(empty_bands(stg_bands.sparkSession), stg_bands, countries)


def incremental_countries(old_countries: DataFrame, stg_countries: DataFrame) -> DataFrame:
    """New countries inserted, then vanished ones soft-deleted."""
    return soft_delete_countries(insert_new_countries(old_countries, stg_countries), stg_countries)


def incremental_bands(old_bands: DataFrame, stg_bands: DataFrame, countries: DataFrame) -> DataFrame:
    """Matched bands updated, new ones appended; vanished bands stay as they are."""
    updated = update_bands(old_bands, stg_bands, countries)
    inserted = insert_new_bands(old_bands, stg_bands, countries)
    return updated.unionByName(inserted)


def warehouse_change_log(old_bands: DataFrame, new_bands: DataFrame) -> DataFrame:
    """Bands inserted or changed by a load, with the changed column names."""
    tracked = ["genre", "country_id", "band_status", "band_url"]
    old = old_bands.select("band_id", *[F.col(c).alias(f"_old_{c}") for c in tracked]).withColumn("_old", F.lit(True))
    joined = new_bands.join(old, "band_id", "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in tracked]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    out = joined.select(
        "band_id",
        "source_band_id",
        F.when(F.col("_old").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change_type"),
        F.when(F.col("_old").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return out.where((F.col("change_type") == "inserted") | (F.size("changed_columns") > 0))


def albums_view(stg_albums: DataFrame, bands: DataFrame) -> DataFrame:
    """Albums joined to warehouse bands on source band id and band name."""
    albums = stg_albums.select(
        (F.col("stg_album_id") + 1).alias("album_id"),
        "source_band_id", "band_name", "album_name", "album_type", "year", "review", "album_url",
    )
    # One band may list a large share of all albums: salt its key.
    keys = bands.select("band_id", "source_band_id", "band_name")
    return skewed_join(albums, keys, ["source_band_id", "band_name"]).select(
        "band_id", "album_id", "album_name", "album_type", "year", "review", "album_url"
    )


def band_countries_view(countries: DataFrame, bands: DataFrame) -> DataFrame:
    """Band-to-country pairs; deleted countries are kept."""
    return bands.where(F.col("country_id").isNotNull()).join(
        countries.select("country_id"), "country_id"
    ).select("country_id", "band_id")


def album_tracks(albums: DataFrame, view: DataFrame, tracks: DataFrame) -> DataFrame:
    """Saved tracks under every warehouse album: band_id, album_id, track_number,
    track_name, track_length, seconds.

    ``view`` is the albums view over the staged ``albums``. A split album has
    its tracks under each of its bands, whichever they were saved under.
    """
    sources = albums.select((F.col("stg_album_id") + 1).alias("album_id"), "source_album_id")
    # Gathered by album, the tracks move once for both the distinct and the join.
    found = F.collect_set(F.struct("track_number", "track_name", "track_length"))
    values = tracks.groupBy("source_album_id").agg(found.alias("_tracks"))
    placed = view.select("band_id", "album_id").join(sources, "album_id").join(values, "source_album_id")
    return placed.select("band_id", "album_id", F.inline("_tracks")).select(
        "band_id", "album_id", "track_number", "track_name", "track_length", duration_seconds(F.col("track_length")).cast("long").alias("seconds")
    )


def unplaced_rows(albums: DataFrame, view: DataFrame, tracks: DataFrame) -> DataFrame:
    """Staged albums without a warehouse band and saved tracks without a
    warehouse album, with the reason.

    Their ids are found first, from narrow rows, and stored: where they are few,
    Spark then picks the whole rows out without moving any others.
    """
    ids = albums.select((F.col("stg_album_id") + 1).alias("album_id"), "stg_album_id", "source_album_id")
    placed = ids.join(view.select("album_id"), "album_id", "left_semi").select("source_album_id")
    lost_ids = stored(ids.join(view.select("album_id"), "album_id", "left_anti").select("stg_album_id"), "unplaced-albums")
    lost_sources = tracks.select("source_album_id").distinct().join(placed, "source_album_id", "left_anti")
    lost_sources = stored(lost_sources.withColumnRenamed("source_album_id", "_lost"), "unplaced-tracks")
    lost_albums = albums.join(lost_ids, "stg_album_id", "left_semi")
    lost_tracks = tracks.join(lost_sources, F.col("source_album_id").eqNullSafe(F.col("_lost")), "left_semi").drop("stg_track_id").distinct()
    return lost_albums.withColumn("reason", F.lit("album without a band")).unionByName(
        lost_tracks.withColumn("reason", F.lit("track without an album")), allowMissingColumns=True
    )
