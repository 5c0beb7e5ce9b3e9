"""The catalogue as a graph of lazily built, memoised DataFrames.

``Catalogue`` reads the crawl tables of one folder and exposes every staging,
warehouse and view table as a property. Each table is built on first use and
reused afterwards, so one job that needs several tables computes the shared
ones (and their id-assignment checkpoints) once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffhouse.operators import staging as stg
from riffhouse.operators import warehouse as wh
from riffhouse.sources.tables import read_table


class Catalogue:
    """Staging and warehouse tables derived from one folder of crawl tables.

    ``band_rows``, ``album_rows`` and ``track_rows`` may be replaced (for
    example by freshly extracted rows) before any derived table is used.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.base_dir = base_dir
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.base_dir is None:
                raise KeyError(f"no table {name!r} and no folder to read it from")
            self._tables[name] = read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    # crawl files
    @property
    def band_rows(self) -> DataFrame:
        return self.table("band_rows")

    @property
    def album_rows(self) -> DataFrame:
        return self.table("album_rows")

    @property
    def track_rows(self) -> DataFrame:
        return self.table("track_rows")

    # typed staging rows without ids, and the genre facts over them
    @cached_property
    def bands_typed(self) -> DataFrame:
        return stg.typed_bands(self.band_rows)

    @cached_property
    def albums_typed(self) -> DataFrame:
        return stg.typed_albums(self.album_rows)

    @cached_property
    def genre_facts(self) -> DataFrame:
        return stg.genre_facts(self.bands_typed)

    # staging
    @cached_property
    def stg_bands(self) -> DataFrame:
        return stg.stage_bands(self.band_rows)

    @cached_property
    def stg_albums(self) -> DataFrame:
        return stg.stage_albums(self.album_rows)

    @cached_property
    def stg_tracks(self) -> DataFrame:
        return stg.stage_tracks(self.track_rows)

    @cached_property
    def stg_countries(self) -> DataFrame:
        return stg.country_dim(self.stg_bands)

    @cached_property
    def stg_band_genres(self) -> DataFrame:
        return stg.band_genre_bridge(self.stg_bands)

    @cached_property
    def stg_genres(self) -> DataFrame:
        return stg.genre_dim(self.stg_band_genres)

    @cached_property
    def band_genres_view(self) -> DataFrame:
        return stg.band_genres_view(self.stg_band_genres, self.stg_genres)

    @cached_property
    def stg_genre_combos(self) -> DataFrame:
        return stg.genre_combinations(self.band_genres_view)

    @cached_property
    def stg_genre_permutations(self) -> DataFrame:
        return stg.genre_permutations(self.band_genres_view)

    @cached_property
    def staging_rejects(self) -> DataFrame:
        return stg.staging_rejects(self.track_rows)

    @cached_property
    def key_violations(self) -> DataFrame:
        return stg.check_unique_keys(
            self.stg_albums, self.stg_band_genres, self.stg_bands,
            self.stg_countries, self.stg_tracks, self.stg_genres,
        )

    @cached_property
    def country_names(self) -> DataFrame:
        """Distinct staged country names (the country dimension without ids)."""
        return self.bands_typed.where(F.col("country").isNotNull()).select(F.col("country").alias("country_name")).distinct()

    # warehouse from an empty start
    @cached_property
    def countries(self) -> DataFrame:
        return wh.full_refresh_countries(self.country_names)

    @cached_property
    def bands(self) -> DataFrame:
        return wh.full_refresh_bands(self.bands_typed, self.countries)

    @cached_property
    def band_genres(self) -> DataFrame:
        return wh.load_band_genres(self.genre_facts, self.bands)

    # incremental load into the previous snapshot
    @cached_property
    def incremental_countries(self) -> DataFrame:
        return wh.incremental_countries(self.table("wh_countries"), self.country_names)

    @cached_property
    def incremental_bands(self) -> DataFrame:
        return wh.incremental_bands(self.table("wh_bands"), self.bands_typed, self.incremental_countries)

    @cached_property
    def incremental_band_genres(self) -> DataFrame:
        return wh.load_band_genres(self.genre_facts, self.incremental_bands)

    # views
    @cached_property
    def albums_view(self) -> DataFrame:
        return wh.albums_view(self.stg_albums, self.bands)

    @cached_property
    def band_countries_view(self) -> DataFrame:
        return wh.band_countries_view(self.countries, self.bands)
