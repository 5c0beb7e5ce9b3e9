"""Tables that follow a running crawl: overdue retries, crawl sessions, and
genre counts per country.

Each micro-batch writes only what it changes, into a folder of its own, and a
replayed batch rewrites that folder. Readers put the current table together
from these folders: the last row of each key, or the sum of all changes. So a
job may stop and restart at any point, and late records count like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffhouse.operators import crawl, extract, reports, staging
from riffhouse.session import scratch_path
from riffhouse.sources.tables import read_table, table_sink
from riffhouse.streaming.landing import process_landed, table_stream


def _begin_log(log: str, rows: DataFrame) -> None:
    """A folder without rows, so that the log can be read before any batch."""
    empty = rows.sparkSession.createDataFrame([], rows.schema)
    table_sink(empty, f"{log}/batch_id=-1")


def _read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.option("basePath", log).parquet(f"{log}/batch_id=*")


def _append_changes(changed: DataFrame, log: str, checkpoint: str) -> None:
    """Keep every batch's changed rows of a stateful table."""
    _begin_log(log, changed)

    def write(rows: DataFrame, batch_id: int) -> None:
        table_sink(rows, f"{log}/batch_id={batch_id}")

    process_landed(changed.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def _latest_rows(spark: SparkSession, log: str, keys: list[str]) -> DataFrame:
    """The last row written for each key."""
    rows = _read_log(spark, log)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row")).select(*keys, "row.*")


def overdue_retries(spark: SparkSession, landing_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
                    file_glob: str = "fetch_log*.parquet", max_files: int | None = None) -> DataFrame:
    """Follow the fetch log; returns the URLs whose waiting time has passed
    without a new attempt.

    State is one row per URL and is never dropped, since a lower attempt may
    come in at any time and must not count.
    """
    out = out_dir or scratch_path(spark, "overdue-retries")
    latest = table_stream(spark, landing_dir, "fetch_log", file_glob, max_files).groupBy("kind", "url").agg(
        F.max("attempt").alias("attempts"), F.max_by(F.struct("status", "fetched_at"), "attempt").alias("latest"), F.max("fetched_at").alias("last_seen")
    )
    _append_changes(latest.select("kind", "url", "attempts", "latest.*", "last_seen"), f"{out}/urls", checkpoint or f"{out}/_checkpoint")
    return crawl.overdue_retries(_latest_rows(spark, f"{out}/urls", ["kind", "url"]))


def crawl_sessions(spark: SparkSession, landing_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
                   file_glob: str = "responses*.parquet", max_files: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """Follow the landed responses; returns when each kind was fetched without
    a break longer than ``gap_minutes``.

    The stream counts fetches by stretches as long as that gap; a stretch lies
    in one session, so sessions are put together from stretches when the table
    is read. A late fetch changes one stretch, even where it joins two sessions.
    """
    out, gap_s = out_dir or scratch_path(spark, "crawl-sessions"), 60 * gap_minutes
    fetches = table_stream(spark, landing_dir, "responses", file_glob, max_files).select("kind", "url", "attempt", "status", "fetched_at")
    slot = F.floor(F.unix_micros("fetched_at") / (gap_s * 1_000_000)).alias("slot")
    slots = fetches.dropDuplicates(["kind", "url", "attempt", "fetched_at"]).groupBy("kind", slot).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(crawl.fetch_failed(F.col("status")), 1)).alias("errors"),
    )
    _append_changes(slots, f"{out}/slots", checkpoint or f"{out}/_checkpoint")
    return crawl.crawl_sessions(_latest_rows(spark, f"{out}/slots", ["kind", "slot"]), gap_s)


def _catalogue_rows(pages: DataFrame, band_rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Rows of ``bands`` (source_band_id) in the catalogue: from the newest listing
    pages, or else from the band file."""
    listed = extract.crawl_band_listing(extract.latest_pages(pages, ["valid", "total", "items"])).join(bands, "source_band_id", "left_semi")
    rest = band_rows.join(bands, "source_band_id", "left_semi").join(listed.select("source_band_id"), "source_band_id", "left_anti")
    return listed.unionByName(rest)


def _count_changes(out: str, band_rows: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table_sink(extract.parse_listing_records(batch.where("kind = 'listing'")), f"{out}/pages/batch_id={batch_id}")
        pages = _read_log(spark, f"{out}/pages").where(F.col("batch_id") <= batch_id)
        before = pages.where(F.col("batch_id") < batch_id)
        # Bands on any version of the pages that have landed now.
        urls = pages.where(F.col("batch_id") == batch_id).select("url").distinct()
        versions = (extract.latest_pages(p.join(urls, "url", "left_semi"), ["valid", "total", "items"]) for p in (before, pages))
        old, new = (extract.crawl_band_listing(v).select("source_band_id") for v in versions)
        bands = old.unionByName(new).distinct().persist()
        counts = (reports.band_file_genre_counts(staging.typed_bands(_catalogue_rows(p, band_rows, bands))) for p in (before, pages))
        less, more = counts
        changes = more.unionByName(less.withColumn("band_count", -F.col("band_count")))
        summed = changes.groupBy("country_name", "genre_name").agg(F.sum("band_count").alias("band_count")).where("band_count != 0")
        table_sink(summed, f"{out}/changes/batch_id={batch_id}")
        bands.unpersist()

    return write


def live_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Band-genre rows per country and genre as of the last finished batch."""
    summed = _read_log(spark, f"{out_dir}/changes").groupBy("country_name", "genre_name").agg(F.sum("band_count").alias("band_count"))
    return summed.where("band_count != 0")


def live_country_genre_counts(spark: SparkSession, landing_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
                              file_glob: str = "responses*.parquet", max_files: int | None = None, band_rows: DataFrame | None = None) -> DataFrame:
    """Keep the counts per country and genre current while listing pages land.

    They begin with those of the band file. A batch looks up the bands on its
    pages, as they were and as they are now, and writes the difference of their
    counts; all other bands stay as counted.
    """
    out = out_dir or scratch_path(spark, "live-counts")
    rows = band_rows if band_rows is not None else read_table(spark, landing_dir, "band_rows")
    table_sink(reports.band_file_genre_counts(staging.typed_bands(rows)), f"{out}/changes/batch_id=-1")
    stream = table_stream(spark, landing_dir, "responses", file_glob, max_files)
    _begin_log(f"{out}/pages", extract.parse_listing_records(stream))
    process_landed(stream.writeStream.foreachBatch(_count_changes(out, rows)), checkpoint or f"{out}/_checkpoint")
    return live_counts(spark, out)
