"""Jobs that write tables: staging, warehouse snapshots, the track checkpoint
and the whole catalogue refresh.

Every written table is Parquet. Warehouse loads never change a snapshot in
place: each load writes a new snapshot folder and, last, a commit marker;
readers take the newest committed snapshot, so they switch only after all of
its tables are written. Outputs go to the folder given by the caller, or to a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffhouse.operators import crawl, extract, history, releases, reports, search, staging
from riffhouse.operators import warehouse as wh
from riffhouse.operators.analytics import title_words
from riffhouse.plans.catalogue import Catalogue
from riffhouse.plans.jobs import Crawl
from riffhouse.session import scratch_path, stored
from riffhouse.sources.csv import csv_scan_checked
from riffhouse.sources.tables import (
    BAND_ROWS,
    FAILED_ALBUM_ROWS,
    SCHEMAS,
    TRACK_ROWS,
    WH_BANDS,
    WH_COUNTRIES,
    read_optional,
    read_table,
    table_sink,
)

STAGING_TABLES = [
    "stg_bands", "stg_albums", "stg_tracks", "stg_countries",
    "stg_genres", "stg_band_genres", "stg_genre_permutations", "stg_genre_combos",
]
WAREHOUSE_TABLES = ["countries", "bands", "band_genres"]
_COMMIT_MARKER = "_committed"


def _row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of written tables, read back from storage."""
    counts = [
        spark.read.parquet(f"{folder}/{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# The crawler's CSV files and the tables that jobs read.
CSV_FILES = {"bands": "band_rows", "albums": "album_rows", "tracks": "track_rows", "failed_album_urls": "failed_album_rows"}


def import_csv_files(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Convert the crawler's CSV files (``{csv_dir}/bands.csv`` and so on) to the
    Parquet tables that every job reads from ``out_dir``.

    Malformed records (an id that is no 64-bit integer, a wrong number of
    fields) go to ``{out_dir}/csv_rejects`` instead, with file and reason.
    Returns the imported records of all files, with a column for the file.
    """
    rejects, imported = [], []
    for file, table in CSV_FILES.items():
        rows, unfit = csv_scan_checked(spark, f"{csv_dir.rstrip('/')}/{file}.csv", SCHEMAS[table])
        table_sink(rows, f"{out_dir}/{table}.parquet")
        rejects.append(unfit.select(F.lit(file).alias("file"), "reason", "record"))
        written = read_table(spark, out_dir, table).withColumnsRenamed({"album_id": "source_album_id"})
        if file == "bands":
            written = written.withColumnsRenamed({"name": "band_name", "status": "band_status", "url": "band_url"})
        imported.append(written.withColumn("file", F.lit(file)))
    table_sink(reduce(DataFrame.unionByName, rejects), f"{out_dir}/csv_rejects")
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), imported).select(
        "file", "source_band_id", "band_name", "genre", "country", "band_status", "band_url", "source_album_id",
        "album_name", "album_type", "year", "review", "album_url", "track_name", "track_number", "track_length",
    )


def write_staging(cat: Catalogue, folder: str) -> None:
    """Write the eight staging tables, the key-violation report and the
    rejects, replacing earlier ones."""
    tables = {
        "stg_bands": cat.stg_bands,
        "stg_albums": cat.stg_albums,
        "stg_tracks": cat.stg_tracks,
        "stg_countries": cat.stg_countries,
        "stg_genres": cat.stg_genres,
        "stg_band_genres": cat.stg_band_genres,
        "stg_genre_permutations": cat.stg_genre_permutations,
        "stg_genre_combos": cat.stg_genre_combos,
    }
    for name, df in tables.items():
        table_sink(df, f"{folder}/{name}")
    table_sink(cat.key_violations, f"{folder}/key_violations")
    table_sink(cat.staging_rejects, f"{folder}/staging_rejects")


def build_staging(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write all staging tables from the crawl files; returns the
    row count of each written table."""
    folder = out_dir or scratch_path(spark, "staging")
    write_staging(Catalogue(spark, base_dir), folder)
    return _row_counts(spark, folder, STAGING_TABLES)


def new_snapshot_folder(root: str) -> str:
    """A new, not yet committed snapshot folder under ``root``."""
    # Nanoseconds since the epoch, zero-padded, so that versions sort in
    # creation order even when several snapshots are written in one second.
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/v={version}"


def commit_snapshot(spark: SparkSession, folder: str) -> None:
    """Make a fully written snapshot visible to readers (the marker goes last)."""
    version = folder.rsplit("v=", 1)[-1]
    marker = spark.createDataFrame([(version, folder)], "version string, folder string")
    table_sink(marker, f"{folder}/{_COMMIT_MARKER}")


def write_snapshot(root: str, tables: dict[str, DataFrame]) -> str:
    """Write the warehouse tables, in the given order, into a new snapshot
    folder under ``root`` and commit it; returns the snapshot folder."""
    folder = new_snapshot_folder(root)
    for name, df in tables.items():
        table_sink(df, f"{folder}/{name}")
    commit_snapshot(next(iter(tables.values())).sparkSession, folder)
    return folder


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed snapshot under ``root``, if any."""
    try:
        markers = spark.read.parquet(f"{root.rstrip('/')}/v=*/{_COMMIT_MARKER}")
    except Exception as err:  # no snapshot yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    row = markers.select("version", "folder").orderBy(F.desc("version")).first()
    return row["folder"] if row else None


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{folder}/{n}") for n in WAREHOUSE_TABLES}


def full_refresh(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the warehouse from staging alone, as a new snapshot; returns
    its bands."""
    cat = Catalogue(spark, base_dir)
    root = out_root or scratch_path(spark, "warehouse")
    folder = write_snapshot(
        root, {"countries": cat.countries, "bands": cat.bands, "band_genres": cat.band_genres}
    )
    return read_snapshot(spark, folder)["bands"]


def incremental_load(
    spark: SparkSession, base_dir: str, out_root: str | None = None, band_rows: DataFrame | None = None
) -> DataFrame:
    """Load staging into the previous snapshot as a new snapshot, never in
    place. Returns the new bands.

    The previous snapshot is the newest one under ``out_root``; the first load
    starts from the tables ``wh_countries`` and ``wh_bands``. Countries are
    written first and the bands are computed from the written countries; the
    band genres from the written bands. ``band_rows`` may replace the band file.
    """
    cat = Catalogue(spark, base_dir, **({} if band_rows is None else {"band_rows": band_rows}))
    root = out_root or scratch_path(spark, "warehouse")
    previous = latest_snapshot(spark, root)
    old = read_snapshot(spark, previous) if previous else {n: cat.table(f"wh_{n}") for n in ("countries", "bands")}
    folder = new_snapshot_folder(root)
    table_sink(wh.incremental_countries(old["countries"], cat.country_names), f"{folder}/countries")
    countries = spark.read.schema(WH_COUNTRIES).parquet(f"{folder}/countries")
    table_sink(wh.incremental_bands(old["bands"], cat.bands_typed, countries), f"{folder}/bands")
    bands = spark.read.schema(WH_BANDS).parquet(f"{folder}/bands")
    table_sink(wh.load_band_genres(cat.genre_facts, bands), f"{folder}/band_genres")
    commit_snapshot(spark, folder)
    return bands


def load_next_crawl(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the band file, then the newly crawled band listing on top of the
    snapshot which that load has left. Returns the bands after both."""
    root = out_root or scratch_path(spark, "warehouse")
    incremental_load(spark, base_dir, root)
    return incremental_load(spark, base_dir, root, band_rows=crawl_band_files(spark, base_dir))


def band_history(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the band file and then the newly crawled listing, and keep the
    history of every band beside the snapshots. Returns the history: the values
    of each band for every run of loads in which they stayed the same."""
    root = out_root or scratch_path(spark, "warehouse")
    table_sink(history.first_history(read_table(spark, base_dir, "wh_bands")), f"{root}/history/load=0")
    loads = ((1, lambda: incremental_load(spark, base_dir, root)),
             (2, lambda: incremental_load(spark, base_dir, root, band_rows=crawl_band_files(spark, base_dir))))
    for number, load in loads:
        before = spark.read.parquet(f"{root}/history/load={number - 1}")
        table_sink(history.extend_history(before, load(), number), f"{root}/history/load={number}")
    return spark.read.parquet(f"{root}/history/load={number}")


def load_warehouse_tracks(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write bands, albums and tracks as one new snapshot, and rows that belong
    to no band or album to its rejects. Returns the tracks."""
    cat = Catalogue(spark, base_dir)
    folder = new_snapshot_folder(out_root or scratch_path(spark, "tracks-warehouse"))
    table_sink(cat.bands, f"{folder}/bands")
    table_sink(wh.albums_view(cat.stg_albums, spark.read.schema(WH_BANDS).parquet(f"{folder}/bands")), f"{folder}/albums")
    albums, tracks = spark.read.parquet(f"{folder}/albums"), staging.typed_tracks(cat.track_rows)
    table_sink(wh.album_tracks(cat.stg_albums, albums, tracks), f"{folder}/tracks")
    table_sink(wh.unplaced_rows(cat.stg_albums, albums, tracks), f"{folder}/rejects")
    commit_snapshot(spark, folder)
    return spark.read.parquet(f"{folder}/tracks")


def build_title_index(track_rows: DataFrame, folder: str) -> None:
    """Write the word index of all song titles, in folders by word."""
    songs = stored(search.songs(track_rows), "songs")
    search.postings(songs).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/words")
    table_sink(search.index_size(songs), f"{folder}/size")


def search_titles(spark: SparkSession, folder: str, query: str, k: int = 20) -> DataFrame:
    """The ``k`` songs that match ``query`` best, from a written index."""
    words = spark.range(1).select(title_words(F.lit(query)).alias("words")).first()["words"]
    index = spark.read.schema(search.INDEX).parquet(f"{folder}/words")
    return search.search(index, spark.read.parquet(f"{folder}/size"), words, k)


def track_search(spark: SparkSession, base_dir: str, query: str = "the winter wolf", k: int = 20, out_dir: str | None = None) -> DataFrame:
    """Build the word index of all song titles and answer one search from it."""
    folder = out_dir or scratch_path(spark, "title-index")
    build_title_index(read_table(spark, base_dir, "track_rows"), folder)
    return search_titles(spark, folder, query, k)


def update_album_file(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Bring the album file up to date from newly crawled discographies and
    write it as a new snapshot; albums that they don't mention stay."""
    c = Crawl(spark, base_dir)
    crawled = extract.extract_discographies(c.discography_pages, c.bands)
    updated = extract.update_album_file(read_table(spark, base_dir, "album_rows"), crawled)
    folder = write_snapshot(out_root or scratch_path(spark, "album-file"), {"album_rows": updated})
    return spark.read.schema(SCHEMAS["album_rows"]).parquet(f"{folder}/album_rows")


def album_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as JSON, one album with its bands, genres and tracks
    a line, for a search index or a website. Returns the documents."""
    cat = Catalogue(spark, base_dir)
    documents = releases.album_documents(cat.albums_typed, staging.typed_tracks(cat.track_rows), cat.genre_facts)
    folder = out_dir or scratch_path(spark, "album-documents")
    documents.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)
    return spark.read.schema(documents.schema).json(folder)


def resume_track_extraction(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    saved_tracks_path: str | None = None,
    failures_path: str | None = None,
    album_pages: DataFrame | None = None,
) -> DataFrame:
    """Resume the track crawl: saved tracks plus the tracks parsed for
    pending albums, written as a new checkpoint snapshot with the failed-album
    file and the progress report beside it. Returns the new checkpoint.

    The saved checkpoint and failure file default to the folder's
    ``track_rows`` and ``failed_album_rows``; a missing one counts as empty.
    """
    folder = out_dir or scratch_path(spark, "tracks")
    saved = read_optional(spark, saved_tracks_path or f"{base_dir}/track_rows.parquet", TRACK_ROWS)
    earlier_failures = read_optional(spark, failures_path or f"{base_dir}/failed_album_rows.parquet", FAILED_ALBUM_ROWS)
    album_rows = read_table(spark, base_dir, "album_rows")
    # Parsed once and kept in the shared folder: both the checkpoint and the
    # failure file read the parsed pages.
    pages = album_pages if album_pages is not None else stored(Crawl(spark, base_dir).album_pages, "album_pages")
    saved_urls = stored(saved.select("album_url").distinct(), "saved-albums")
    pending = crawl.pending_albums(album_rows, saved_urls)
    extracted = extract.extract_tracks(pages, pending)
    table_sink(extract.merge_track_checkpoint(saved, extracted), f"{folder}/track_rows")
    tracks = spark.read.schema(TRACK_ROWS).parquet(f"{folder}/track_rows")
    table_sink(extract.failed_albums(earlier_failures, album_rows, saved_urls, pages), f"{folder}/failed_album_rows")
    table_sink(crawl.crawl_progress(album_rows, tracks), f"{folder}/progress")
    return tracks


def refresh_catalogue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole refresh: landed pages and crawl files to band, album, track
    and failure files, staging, a warehouse snapshot and its key report;
    returns band-genre rows per country and genre over the new warehouse."""
    folder = out_dir or scratch_path(spark, "refresh")
    c = Crawl(spark, base_dir)
    c.keep_parsed_pages()
    table_sink(extract.listing_scan(c.listing_pages), f"{folder}/files/bands_raw")
    table_sink(c.bands, f"{folder}/files/bands")
    table_sink(extract.band_listing_rejects(c.listing_pages), f"{folder}/files/band_rejects")
    albums = read_table(spark, base_dir, "album_rows").unionByName(
        extract.extract_discographies(c.discography_pages, spark.read.parquet(f"{folder}/files/bands")).withColumn(
            "year", F.col("year").cast("string")
        )
    )
    table_sink(albums, f"{folder}/files/albums")
    table_sink(extract.discography_rejects(c.discography_pages), f"{folder}/files/album_rejects")
    tracks = resume_track_extraction(spark, base_dir, f"{folder}/files/tracks", album_pages=c.album_pages)
    cat = Catalogue(
        spark,
        base_dir,
        band_rows=spark.read.parquet(f"{folder}/files/bands"),
        album_rows=spark.read.parquet(f"{folder}/files/albums"),
        track_rows=tracks,
    )
    write_staging(cat, f"{folder}/staging")
    snapshot = write_snapshot(
        f"{folder}/warehouse", {"countries": cat.countries, "bands": cat.bands, "band_genres": cat.band_genres}
    )
    wh_tables = read_snapshot(spark, snapshot)
    band_countries = wh.band_countries_view(wh_tables["countries"], wh_tables["bands"])
    return reports.country_genre_counts(wh_tables["countries"], band_countries, wh_tables["band_genres"])


def crawl_band_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed listing pages to band files: the raw four-column rows, the
    cleaned band file (overwriting) and the rejected items with URL and
    reason. Returns the cleaned band file."""
    folder = out_dir or scratch_path(spark, "band-files")
    c = Crawl(spark, base_dir)
    pages = c.listing_pages.checkpoint()
    table_sink(extract.listing_scan(pages), f"{folder}/bands_raw")
    table_sink(extract.crawl_band_listing(pages), f"{folder}/bands")
    table_sink(extract.band_listing_rejects(pages), f"{folder}/band_rejects")
    return spark.read.schema(BAND_ROWS).parquet(f"{folder}/bands")


def crawl_album_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed discography pages to the album file: the discography URLs
    planned from the band list, the albums of every ok page (band names from
    the crawled band listing) and the rejected pages with URL and reason.
    Returns the album file."""
    folder = out_dir or scratch_path(spark, "album-files")
    c = Crawl(spark, base_dir)
    band_rows = read_table(spark, base_dir, "band_rows")
    base = crawl.derive_base_url(band_rows, "url") or c.listing_base_url
    table_sink(crawl.discography_url_plan(band_rows, base), f"{folder}/discography_plan")
    pages = c.discography_pages.checkpoint()
    table_sink(extract.extract_discographies(pages, c.bands), f"{folder}/albums")
    table_sink(extract.discography_rejects(pages), f"{folder}/album_rejects")
    return spark.read.parquet(f"{folder}/albums")
