"""Extraction from landed pages: band listings, discographies and album pages.

Listing bodies are JSON and are parsed natively with ``from_json``. Discography
and album pages are HTML, which Spark cannot parse, so each page is parsed in a
``mapInArrow`` task (``riffhouse.functions.pages``) right after the scan.

Plan shape, the same for all three kinds: the page is parsed in the task that
read it, into a small struct; then one ``groupBy(kind, url)`` keeps the latest
attempt's status and parsed struct (``max_by`` on the attempt number). Page
bodies therefore do not cross a shuffle, copies landed twice collapse in the
same aggregation, and triage and extraction share one exchange. The one
exception is a small landing in very few files (``spread_for_parsing``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffhouse.functions import pages
from riffhouse.session import ship_by_value
from riffhouse.functions.text import parse_int32_col, parse_int64
from riffhouse.operators import crawl
from riffhouse.operators.crawl import ALBUM_KEY_COLUMNS, pending_albums, with_outcome

# Declared shape of a listing body. The total is read as text because the
# site sends it either as a number or as a quoted number.
LISTING_BODY = T.StructType(
    [
        T.StructField("iTotalRecords", T.StringType()),
        T.StructField("aaData", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# A band link and a status span in a listing row. Java's UNIX_LINES flag makes
# '.' and '$' treat only '\n' as a line end.
_LINK = r"(?d)^<a href='(.+)'>(.+)</a>$"
_STATUS = r"(?d)^<span class=\".+\">(.+)</span>$"

BANDS_RAW = ["band", "country", "genre", "status"]
TRACK_COLUMNS = [
    "source_band_id", "band_name", "source_album_id", "album_name",
    "album_url", "track_name", "track_number", "track_length",
]

def _none_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Spread records that arrive in very few partitions before per-record
    Python parsing.

    Landed data normally arrives in many files, which already gives enough
    tasks, and then nothing is moved: sending page bodies over the network
    costs more than some idle cores. Only where most of the cluster would be
    idle (a small landing, or one large unsplittable row group, read by fewer
    than a quarter of the cores) are records redistributed.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if 4 * records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores)


def latest_pages(parsed: DataFrame, payload: list[str]) -> DataFrame:
    """Latest attempt per (kind, url) with its status and payload, triaged."""
    latest = parsed.groupBy("kind", "url").agg(
        F.max("attempt").alias("attempts"),
        F.max_by(F.struct("status", *payload), F.col("attempt")).alias("_l"),
    )
    flat = latest.select("kind", "url", "attempts", "_l.*")
    return with_outcome(flat)


# ---------------------------------------------------------------- listings


def parse_listing_records(listing: DataFrame) -> DataFrame:
    """One parsed row per listing record: kind, url, attempt, status and,
    for status 200, whether the body is JSON, its total and its items."""
    # Read alone, a body may have other text behind its first object. As the only
    # element of an array it has to be one whole JSON value.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(LISTING_BODY), {"allowSingleQuotes": "false"})
    one = F.when(F.size("_a") == 1, F.get(F.col("_a"), F.lit(0)))
    read = listing.select("kind", "url", "attempt", "status", F.when(F.col("status") == 200, bodies).alias("_a"))
    return read.select("kind", "url", "attempt", "status", one.alias("_j")).select(
        "kind",
        "url",
        "attempt",
        "status",
        F.col("_j").isNotNull().alias("valid"),
        parse_int64(F.trim(F.col("_j.iTotalRecords"))).alias("total"),
        F.col("_j.aaData").alias("items"),
    )


def latest_listing_pages(responses: DataFrame) -> DataFrame:
    """Triaged listing URLs with their parsed body (parsed only for status 200).

    Columns: kind, url, attempts, status, outcome, wait_s, valid, total, items.
    """
    parsed = parse_listing_records(responses.where(F.col("kind") == "listing"))
    return latest_pages(parsed, ["valid", "total", "items"])


def ok_listing_pages(latest_pages: DataFrame) -> DataFrame:
    """Listing pages whose latest attempt is ok with status 200."""
    return latest_pages.where((F.col("outcome") == "ok") & (F.col("status") == 200))


def listing_items(latest_pages: DataFrame) -> DataFrame:
    """One row per aaData item of every valid ok listing page (url, item, cells)."""
    ok = ok_listing_pages(latest_pages).where(F.col("valid"))
    return ok.select("url", F.posexplode("items").alias("item", "cells"))


def listing_scan(latest_pages: DataFrame) -> DataFrame:
    """Raw four-column band rows, one per listing item, cells unchanged."""
    items = listing_items(latest_pages)
    return items.select(*[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(BANDS_RAW)])


def listing_page_rows(latest_pages: DataFrame) -> DataFrame:
    """(url, rows): the number of items of every ok listing page."""
    ok = ok_listing_pages(latest_pages)
    return ok.select("url", F.coalesce(F.size(F.when(F.col("valid"), F.col("items"))), F.lit(0)).alias("rows")).select(
        "url", F.greatest(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def listing_totals_pages(latest_pages: DataFrame) -> DataFrame:
    """(url, total) of every ok listing page, for the bucket totals."""
    return ok_listing_pages(latest_pages).where(F.col("valid")).select("url", "total")


def _clean_band_items(items: DataFrame) -> DataFrame:
    link = F.get(F.col("cells"), 0)
    status = F.get(F.col("cells"), 3)
    url = F.regexp_extract(link, _LINK, 1)
    band_id = parse_int64(F.substring_index(url, "/", -1))
    reason = (
        F.when(~F.coalesce(link.rlike(_LINK), F.lit(False)), F.lit("link does not match"))
        .when(~F.coalesce(status.rlike(_STATUS), F.lit(False)), F.lit("status does not match"))
        .when(band_id.isNull(), F.lit("band id is not an integer"))
    )
    return items.select(
        "url",
        "item",
        reason.alias("reason"),
        band_id.alias("source_band_id"),
        F.regexp_extract(link, _LINK, 2).alias("name"),
        _none_if_empty(F.get(F.col("cells"), 2)).alias("genre"),
        _none_if_empty(F.get(F.col("cells"), 1)).alias("country"),
        F.regexp_extract(status, _STATUS, 1).alias("status"),
        url.alias("band_url"),
    )


def crawl_band_listing(latest_pages: DataFrame) -> DataFrame:
    """Cleaned band rows from listing items whose link and status parse."""
    cleaned = _clean_band_items(listing_items(latest_pages))
    return cleaned.where(F.col("reason").isNull()).select(
        "source_band_id", "name", "genre", "country", "status", F.col("band_url").alias("url")
    )


def band_listing_rejects(latest_pages: DataFrame) -> DataFrame:
    """Listing items that do not parse, and whole pages that are not JSON."""
    cleaned = _clean_band_items(listing_items(latest_pages))
    bad_items = cleaned.where(F.col("reason").isNotNull()).select(
        F.lit("listing").alias("kind"), "url", F.col("item").cast("int").alias("item"), "reason"
    )
    bad_pages = ok_listing_pages(latest_pages).where(~F.col("valid")).select(
        F.lit("listing").alias("kind"), "url", F.lit(None).cast("int").alias("item"), F.lit("body is not JSON").alias("reason")
    )
    return bad_items.unionByName(bad_pages)


# ---------------------------------------------------------------- HTML pages

_DISCOGRAPHY_ALBUM = T.StructType(
    [
        T.StructField("album_url", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_type", T.StringType()),
        T.StructField("year_text", T.StringType()),
        T.StructField("review", T.StringType()),
    ]
)
_ALBUM_TRACK = T.StructType(
    [
        T.StructField("track_number", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_length", T.StringType()),
    ]
)
_PARSED_HEAD = [
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
]
DISCOGRAPHY_PARSED = T.StructType(
    _PARSED_HEAD
    + [
        T.StructField("albums", T.ArrayType(_DISCOGRAPHY_ALBUM)),
        T.StructField("error", T.StringType()),
    ]
)
ALBUM_PARSED = T.StructType(
    _PARSED_HEAD
    + [
        T.StructField("found", T.BooleanType()),
        T.StructField("tracks", T.ArrayType(_ALBUM_TRACK)),
        T.StructField("error", T.StringType()),
    ]
)

def latest_discography_pages(responses: DataFrame) -> DataFrame:
    """Triaged discography URLs with the parsed albums of the latest attempt."""
    disco = spread_for_parsing(
        responses.where(F.col("kind") == "discography").select("kind", "url", "attempt", "status", "body")
    )
    ship_by_value(pages)
    parsed = disco.mapInArrow(pages.parse_discography_batches, DISCOGRAPHY_PARSED)
    return latest_pages(parsed, ["albums", "error"])


def parse_album_records(album: DataFrame) -> DataFrame:
    """One parsed row per album-page record: kind, url, attempt, status,
    whether the track table was found, its tracks and an error.

    Bodies are parsed only where the status could be ok (present and not the
    retry status), which skips error pages.
    """
    ship_by_value(pages)
    parse_me = F.col("status").isNotNull() & (F.col("status") != crawl.ALBUM_RETRY_STATUS)
    records = spread_for_parsing(
        album.select("kind", "url", "attempt", "status", F.when(parse_me, F.col("body")).alias("body"))
    )
    return records.mapInArrow(pages.parse_album_batches, ALBUM_PARSED)


def latest_album_pages(responses: DataFrame) -> DataFrame:
    """Triaged album URLs with the parsed track table of the latest attempt."""
    parsed = parse_album_records(responses.where(F.col("kind") == "album"))
    return latest_pages(parsed, ["found", "tracks", "error"])


def extract_discographies(latest_pages: DataFrame, listed_bands: DataFrame) -> DataFrame:
    """Album rows of every ok discography page that parsed.

    ``listed_bands`` gives the band names (source_band_id, name); a band id
    with several names gives one row per name, an unknown id a NULL name.
    """
    ok = latest_pages.where((F.col("outcome") == "ok") & F.col("error").isNull() & F.col("albums").isNotNull())
    band_id = parse_int64(F.regexp_extract(F.col("url"), r"/id/(.*?)/tab/", 1))
    albums = ok.select(band_id.alias("source_band_id"), F.explode("albums").alias("a")).select(
        "source_band_id",
        parse_int64(F.substring_index(F.col("a.album_url"), "/", -1)).alias("source_album_id"),
        "a.album_name",
        "a.album_type",
        F.col("a.year_text").alias("year_text"),
        "a.review",
        "a.album_url",
    )
    names = listed_bands.select("source_band_id", F.col("name").alias("band_name")).distinct()
    return albums.join(names, "source_band_id", "left").select(
        "source_band_id", "band_name", "source_album_id", "album_name", "album_type",
        parse_int32_col("year_text").alias("year"), "review", "album_url",
    )


def update_album_file(album_rows: DataFrame, crawled: DataFrame) -> DataFrame:
    """The album file with every (band, album) entry that was crawled again
    replaced by its crawled rows; other entries stay as they are.

    ``crawled`` holds albums from discography pages; those of unlisted bands
    (no band name) are left out.
    """
    new = crawled.where(F.col("band_name").isNotNull()).withColumn("year", F.col("year").cast("string"))
    pairs = new.select(F.col("source_band_id").alias("_band"), F.col("source_album_id").alias("_album")).distinct()
    same = F.col("source_band_id").eqNullSafe(F.col("_band")) & F.col("source_album_id").eqNullSafe(F.col("_album"))
    return album_rows.join(pairs, same, "left_anti").unionByName(new.select(*album_rows.columns))


def discography_rejects(latest_pages: DataFrame) -> DataFrame:
    """Ok discography pages rejected whole, with the reason."""
    bad = latest_pages.where((F.col("outcome") == "ok") & F.col("error").isNotNull())
    return bad.select(F.lit("discography").alias("kind"), "url", F.lit(None).cast("int").alias("item"), F.col("error").alias("reason"))


def album_page_tracks(latest_pages: DataFrame) -> DataFrame:
    """(album_url, track, ...) for every ok album page with a track table."""
    ok = latest_pages.where((F.col("outcome") == "ok") & F.col("found"))
    return ok.select(F.col("url").alias("album_url"), F.posexplode("tracks").alias("track_pos", "t")).select(
        "album_url", "track_pos", "t.track_name", "t.track_number", "t.track_length"
    )


def extract_tracks(latest_pages: DataFrame, album_rows: DataFrame) -> DataFrame:
    """Track rows of the ok album pages, once per distinct album row listing
    the album URL (a split album's tracks appear under each band)."""
    albums = album_rows.select(*ALBUM_KEY_COLUMNS).distinct()
    return album_page_tracks(latest_pages).join(albums, "album_url").select(*TRACK_COLUMNS)


def failed_albums(
    failed_album_rows: DataFrame,
    album_rows: DataFrame,
    track_rows: DataFrame,
    latest_pages: DataFrame,
) -> DataFrame:
    """Dead-letter list: earlier failures plus pending albums whose latest page
    failed or has no track table, minus albums that now have tracks or a found
    table."""
    pages_state = latest_pages.select(F.col("url").alias("album_url"), "outcome", "found")
    bad = pages_state.where((F.col("outcome") == "failed") | ((F.col("outcome") == "ok") & ~F.coalesce(F.col("found"), F.lit(False))))
    # Few pages are bad, so their albums are picked out before anything else.
    pending = pending_albums(album_rows.join(bad, "album_url", "left_semi"), track_rows)
    new_failures = pending.select(
        "source_band_id", "band_name", F.col("source_album_id").alias("album_id"), "album_name", "album_url"
    )
    earlier = failed_album_rows.select("source_band_id", "band_name", "album_id", "album_name", "album_url")
    saved = track_rows.select("album_url")
    parsed = pages_state.where((F.col("outcome") == "ok") & F.col("found")).select("album_url")
    successes = saved.unionByName(parsed).distinct()
    return earlier.unionByName(new_failures).join(successes, "album_url", "left_anti").select(
        "source_band_id", "band_name", "album_id", "album_name", "album_url"
    ).distinct()


def merge_track_checkpoint(saved_tracks: DataFrame, extracted: DataFrame) -> DataFrame:
    """Saved tracks as they are plus extracted tracks of albums not saved yet.

    Rerunning with the result as the saved checkpoint adds nothing.
    """
    saved_urls = saved_tracks.select("album_url").distinct()
    new = extracted.join(saved_urls, "album_url", "left_anti").select(*TRACK_COLUMNS)
    return saved_tracks.select(*TRACK_COLUMNS).unionByName(new)


def listing_changes(old_bands: DataFrame, new_bands: DataFrame) -> DataFrame:
    """Bands new, gone or changed between two band files, with the fields
    whose distinct values differ (NULL-safe, exact text)."""
    fields = ["name", "genre", "country", "status"]

    def summary(df: DataFrame, side: str) -> DataFrame:
        aggs = [F.array_sort(F.collect_set(F.struct(*fields))).alias(f"{side}_tuples")]
        aggs += [F.array_sort(F.collect_set(F.struct(f))).alias(f"{side}_{f}") for f in fields]
        return df.groupBy("source_band_id").agg(*aggs).withColumn(f"{side}_present", F.lit(True))

    joined = summary(old_bands, "old").join(summary(new_bands, "new"), "source_band_id", "full")
    only_new = F.col("old_present").isNull()
    only_old = F.col("new_present").isNull()
    diffs = [F.when(F.col(f"old_{f}") != F.col(f"new_{f}"), F.lit(f)) for f in fields]
    change = (
        F.when(only_new, F.lit("new"))
        .when(only_old, F.lit("gone"))
        .when(F.col("old_tuples") != F.col("new_tuples"), F.lit("changed"))
    )
    out = joined.select(
        "source_band_id",
        change.alias("change_type"),
        F.when(only_new | only_old, F.array().cast("array<string>"))
        .otherwise(F.filter(F.array(*diffs), lambda x: x.isNotNull()))
        .alias("changed_fields"),
    )
    return out.where(F.col("change_type").isNotNull())


def new_releases(discography_albums: DataFrame, album_rows: DataFrame) -> DataFrame:
    """Distinct freshly crawled albums whose album id the album file lacks."""
    known = album_rows.select("source_album_id").distinct()
    cols = ["source_band_id", "band_name", "source_album_id", "album_name", "album_type", "year", "album_url"]
    return discography_albums.select(*cols).distinct().join(known, "source_album_id", "left_anti").select(*cols)
