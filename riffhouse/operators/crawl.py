"""Crawl planning and bookkeeping: what to fetch next and what came back.

Nothing here does network I/O. An external fetcher lands every attempt in the
``responses`` table; these operators decide, per URL, whether its latest
attempt succeeded, should be retried (and after how long) or has failed, and
plan the URLs of the next fetch round.

Every per-URL decision is one ``groupBy(kind, url)`` with ``max_by`` over the
attempt number, so identical landed copies and late arrivals do not matter and
no page body is moved by the decision itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffhouse.functions.series import explode_series
# The letter buckets of the band listing, in the order the site lists them.
LISTING_BUCKETS = list("ABCDEFGHIJKLMNOPQRSTUVWXYZ") + ["NBR", "~"]

# Rows per listing request.
LISTING_PAGE_SIZE = 500

# Retry policy per response kind: total attempts allowed and the wait before a
# retry, in seconds.
LISTING_MAX_ATTEMPTS = 4
DISCOGRAPHY_MAX_ATTEMPTS = 3
ALBUM_MAX_ATTEMPTS = 2
LISTING_RETRY_WAIT_S = 0
DISCOGRAPHY_RETRY_WAIT_S = 120
ALBUM_RETRY_WAIT_S = 15
# HTTP status of an album page that is worth one more attempt.
ALBUM_RETRY_STATUS = 520

TRIAGED_KINDS = ["listing", "discography", "album"]

_BUCKET_IN_URL = r"/ajax-letter/l/([^/]+)/json"
_URL_BASE = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)"


def triage_outcome(kind: Column, attempts: Column, status: Column) -> Column:
    """``ok``, ``retry`` or ``failed`` for the latest attempt of one URL."""
    listing = (
        F.when(status == 200, F.lit("ok"))
        .when(status.isNull(), F.lit("failed"))
        .when(attempts < LISTING_MAX_ATTEMPTS, F.lit("retry"))
        .otherwise(F.lit("failed"))
    )
    discography = (
        F.when(status.isNotNull(), F.lit("ok"))
        .when(attempts < DISCOGRAPHY_MAX_ATTEMPTS, F.lit("retry"))
        .otherwise(F.lit("failed"))
    )
    album = (
        F.when(status.isNull(), F.lit("failed"))
        .when(status != ALBUM_RETRY_STATUS, F.lit("ok"))
        .when(attempts < ALBUM_MAX_ATTEMPTS, F.lit("retry"))
        .otherwise(F.lit("failed"))
    )
    return (
        F.when(kind == "listing", listing)
        .when(kind == "discography", discography)
        .when(kind == "album", album)
    )


def retry_wait(kind: Column, outcome: Column) -> Column:
    """Seconds to wait before the next attempt; NULL unless the outcome is retry."""
    wait = (
        F.when(kind == "listing", F.lit(LISTING_RETRY_WAIT_S))
        .when(kind == "discography", F.lit(DISCOGRAPHY_RETRY_WAIT_S))
        .when(kind == "album", F.lit(ALBUM_RETRY_WAIT_S))
    )
    return F.when(outcome == "retry", wait).cast("int")


def response_triage(responses: DataFrame) -> DataFrame:
    """One row per (kind, url): attempts, latest status, outcome and wait.

    The latest attempt is the highest attempt number; arrival order and fetch
    time are ignored. Landed copies share attempt and status, so they cannot
    change the result. The aggregation is partial on the map side, so only one
    small row per URL and task is shuffled.
    """
    latest = (
        responses.where(F.col("kind").isin(TRIAGED_KINDS))
        .groupBy("kind", "url")
        .agg(
            F.max("attempt").alias("attempts"),
            F.max_by(F.col("status"), F.col("attempt")).alias("status"),
        )
    )
    return with_outcome(latest)


def with_outcome(latest: DataFrame) -> DataFrame:
    """Add outcome and wait_s to rows carrying kind, url, attempts and status."""
    outcome = triage_outcome(F.col("kind"), F.col("attempts"), F.col("status"))
    return latest.select(
        "kind",
        "url",
        F.col("attempts").cast("int").alias("attempts"),
        F.col("status").cast("int").alias("status"),
        outcome.alias("outcome"),
        retry_wait(F.col("kind"), outcome).alias("wait_s"),
        *[c for c in latest.columns if c not in ("kind", "url", "attempts", "status")],
    )


def response_outcome_summary(triage: DataFrame) -> DataFrame:
    """Triaged URLs and their attempts per (kind, outcome, final status)."""
    return triage.groupBy("kind", "outcome", "status").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("attempts").cast("long").alias("attempts_total"),
    )


def crawl_retry_backlog(triage: DataFrame) -> DataFrame:
    """URLs due for a retry per kind and wait time."""
    due = triage.where(F.col("outcome") == "retry")
    return due.groupBy("kind", "wait_s").agg(F.count(F.lit(1)).alias("urls"))


def listing_bucket(url: Column) -> Column:
    """The letter bucket named in a listing URL's path, NULL when absent."""
    letter = F.regexp_extract(url, _BUCKET_IN_URL, 1)
    return F.when(letter != "", letter)


def url_base(url: Column) -> Column:
    """Scheme and host of a URL (``https://host``), NULL when absent."""
    base = F.regexp_extract(url, _URL_BASE, 1)
    return F.when(base != "", base)


def derive_base_url(df: DataFrame, url_col: str) -> str | None:
    """The smallest scheme-and-host among the URLs of a column (one scalar)."""
    row = df.select(F.min(url_base(F.col(url_col))).alias("base")).first()
    return row["base"] if row else None


def buckets_frame(spark) -> DataFrame:
    """The 28 letter buckets as a one-column table."""
    return spark.createDataFrame([(b,) for b in LISTING_BUCKETS], "letter string")


def listing_url(base_url: str, letter: Column, offset: Column) -> Column:
    """Request URL of one listing page."""
    return F.format_string(
        f"{base_url}/browse/ajax-letter/l/%s/json?sEcho=1&iDisplayStart=%d&iDisplayLength={LISTING_PAGE_SIZE}",
        letter,
        offset,
    )


def bucket_totals(listing_pages: DataFrame) -> DataFrame:
    """Announced row total per bucket: the largest total of its pages.

    ``listing_pages`` holds the latest ok listing pages with ``url`` and
    ``total``.
    """
    return (
        listing_pages.select(listing_bucket(F.col("url")).alias("letter"), "total")
        .where(F.col("letter").isNotNull())
        .groupBy("letter")
        .agg(F.max("total").alias("total"))
    )


def listing_page_plan(spark, totals: DataFrame, base_url: str) -> DataFrame:
    """One request per 500-row page of every bucket; offset 0 is always planned."""
    with_total = buckets_frame(spark).join(F.broadcast(totals), "letter", "left")
    last = F.greatest(F.coalesce(F.col("total"), F.lit(0)) - 1, F.lit(0))
    offsets = explode_series(with_total, "offset", F.lit(0), last, LISTING_PAGE_SIZE)
    return offsets.select("letter", "offset", listing_url(base_url, F.col("letter"), F.col("offset")).alias("url"))


def listing_completeness(plan: DataFrame, totals: DataFrame, triage: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Per bucket: announced total, planned pages, ok pages and rows received.

    ``page_rows`` holds (url, rows) for every latest ok listing page.
    """
    listing_triage = triage.where(F.col("kind") == "listing").select("url", "outcome")
    planned = (
        plan.join(listing_triage, "url", "left")
        .join(page_rows, "url", "left")
        .groupBy("letter")
        .agg(
            F.count(F.lit(1)).alias("pages_planned"),
            F.count(F.when(F.col("outcome") == "ok", F.lit(1))).alias("pages_ok"),
            F.coalesce(F.sum(F.when(F.col("outcome") == "ok", F.col("rows"))), F.lit(0)).cast("long").alias(
                "rows_received"
            ),
        )
    )
    out = planned.join(totals, "letter", "left")
    return out.select(
        "letter",
        F.col("total").cast("long").alias("total"),
        "pages_planned",
        "pages_ok",
        "rows_received",
        (F.col("total").isNotNull() & (F.col("rows_received") == F.col("total"))).alias("complete"),
    )


def discography_url(base_url: str, band_id: Column) -> Column:
    return F.format_string(f"{base_url}/band/discography/id/%d/tab/all", band_id)


def discography_url_plan(band_rows: DataFrame, base_url: str) -> DataFrame:
    """One discography request per distinct (band id, name)."""
    bands = band_rows.select("source_band_id", F.col("name").alias("band_name")).distinct()
    return bands.select("source_band_id", "band_name", discography_url(base_url, F.col("source_band_id")).alias("url"))


ALBUM_KEY_COLUMNS = ["source_band_id", "band_name", "source_album_id", "album_name", "album_url"]


def pending_albums(album_rows: DataFrame, track_rows: DataFrame) -> DataFrame:
    """Distinct album rows whose URL has no saved track yet.

    Earlier failures are not excluded, so they are retried.
    """
    saved = track_rows.select("album_url").distinct()
    return album_rows.select(*ALBUM_KEY_COLUMNS).distinct().join(saved, "album_url", "left_anti").select(
        *ALBUM_KEY_COLUMNS
    )


def crawl_progress(album_rows: DataFrame, track_rows: DataFrame) -> DataFrame:
    """One row: album rows, processed album URLs, saved tracks, percentage
    processed and the track count extrapolated to all albums.

    The two inputs are aggregated separately and the partial rows are summed,
    so the single output row needs no join.
    """
    albums = album_rows.agg(F.count(F.lit(1)).alias("album_rows")).select(
        "album_rows", F.lit(None).cast("long").alias("processed_urls"), F.lit(None).cast("long").alias("tracks")
    )
    tracks = track_rows.agg(
        F.count_distinct("album_url").alias("processed_urls"), F.count(F.lit(1)).alias("tracks")
    ).select(F.lit(None).cast("long").alias("album_rows"), "processed_urls", "tracks")
    totals = albums.unionByName(tracks).agg(
        F.coalesce(F.sum("album_rows"), F.lit(0)).cast("long").alias("album_rows"),
        F.coalesce(F.sum("processed_urls"), F.lit(0)).cast("long").alias("processed_urls"),
        F.coalesce(F.sum("tracks"), F.lit(0)).cast("long").alias("tracks"),
    )
    pct = F.try_divide(F.col("processed_urls") * F.lit(100.0), F.col("album_rows"))
    return totals.select(
        "album_rows",
        "processed_urls",
        "tracks",
        pct.alias("pct"),
        F.when(pct != 0, F.col("tracks") * F.lit(100.0) / pct).alias("estimated_tracks"),
    )


def next_fetch_plan(planned: DataFrame, triage: DataFrame) -> DataFrame:
    """Planned URLs that are unfetched or due for a retry.

    ``planned`` holds (kind, url). URLs triaged ok or failed are left out, as
    are responses for URLs that are no longer planned.
    """
    wanted = planned.select("kind", "url").distinct()
    state = triage.select("kind", "url", "attempts", "outcome", "wait_s")
    joined = wanted.join(state, ["kind", "url"], "left")
    due = joined.where(F.col("outcome").isNull() | (F.col("outcome") == "retry"))
    unfetched = F.col("outcome").isNull()
    return due.select(
        "kind",
        "url",
        F.when(unfetched, F.lit("unfetched")).otherwise(F.lit("retry")).alias("reason"),
        F.when(unfetched, F.lit(1)).otherwise(F.col("attempts") + 1).cast("int").alias("next_attempt"),
        F.when(unfetched, F.lit(0)).otherwise(F.col("wait_s")).cast("int").alias("wait_s"),
    )


def fetch_failed(status: Column) -> Column:
    """Whether a fetch raised or came back with an error status."""
    return status.isNull() | (status >= 400)


def fetch_recovery_times(fetches: DataFrame) -> DataFrame:
    """Each failed fetch with the next success of its URL, if any, and the time between.

    Fetches of one URL at one moment are merged first. Going back in time, the
    last success seen is the next one, so one pass over a URL's moments answers
    all its failures.
    """
    failed = fetch_failed(F.col("status"))
    moments = fetches.groupBy("kind", "url", "fetched_at").agg(F.max(failed).alias("failed"), F.max(~failed).alias("succeeded"))
    later = Window.partitionBy("kind", "url").orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, -1)
    next_success = F.min(F.when(F.col("succeeded"), F.col("fetched_at"))).over(later)
    found = moments.withColumn("recovered_at", next_success).where("failed")
    seconds = (F.unix_micros("recovered_at") - F.unix_micros("fetched_at")) / 1e6
    return found.select("kind", "url", F.col("fetched_at").alias("failed_at"), "recovered_at", seconds.alias("recovery_s"))


def overdue_retries(latest: DataFrame) -> DataFrame:
    """(kind, url, attempt, retry_at) of URLs whose wait had passed by the last fetch seen.

    ``latest`` has kind, url, attempts, status, fetched_at of the latest attempt
    and last_seen, the time of the URL's last fetch.
    """
    now = latest.agg(F.max("last_seen").alias("now"))
    due = with_outcome(latest.where(F.col("kind").isin(TRIAGED_KINDS))).where("outcome = 'retry'")
    retry_at = F.timestamp_micros(F.unix_micros("fetched_at") + F.col("wait_s").cast("long") * 1_000_000)
    waiting = due.select("kind", "url", F.col("attempts").alias("attempt"), retry_at.alias("retry_at"))
    return waiting.join(F.broadcast(now), F.col("retry_at") <= F.col("now")).drop("now")


def crawl_sessions(slots: DataFrame, gap_s: int) -> DataFrame:
    """Unbroken stretches of each kind's fetches: kind, session_start, session_end,
    fetches and errors.

    ``slots`` has the first and last fetch, fetches and errors of each stretch
    of ``gap_s`` seconds, within which no gap can be too long.
    """
    order = Window.partitionBy("kind").orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = slots.withColumn("pause", pause).withColumn("session", F.count(F.when(F.col("pause").isNull() | (F.col("pause") > gap_s * 1_000_000), 1)).over(order))
    return numbered.groupBy("kind", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("fetches").alias("fetches"), F.sum("errors").alias("errors")
    ).drop("session")
