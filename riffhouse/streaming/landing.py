"""Structured Streaming jobs over landed fetch responses.

The fetcher lands response files in a folder; each job reads that folder as a
stream with the declared schema, in arrival order, and keeps its progress in a
checkpoint folder, so it can stop and restart at any point.

Two kinds of output:

* **Keyed tables** (triage, hourly fetch rates): a stateful aggregation keeps
  one row per key, and every micro-batch writes the whole table in turn to
  ``{out}/even`` or ``{out}/odd``, and then adds its number to
  ``{out}/finished``. Readers take the last finished version, which the next
  batch leaves alone; the table is stored twice at most, however many batches.
* **Page logs** (band listings, album tracks): every landed record is parsed
  in the stream (JSON natively, HTML in ``mapInArrow``) and appended with
  its URL and attempt number. The current table takes, per URL, the highest
  attempt, exactly as the batch extraction does, so a higher attempt that
  lands late replaces what a lower one produced, and copies landed twice
  collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffhouse.functions import pages
from riffhouse.operators import crawl, extract
from riffhouse.session import scratch_path, ship_by_value
from riffhouse.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, landing_dir: str, table: str, file_glob: str, max_files: int | None = None) -> DataFrame:
    """The landed files of a crawl table as a stream, oldest first.

    ``file_glob`` is matched in the landing folder and may name files or folders
    of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob}")


def response_stream(
    spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed responses as a stream."""
    return table_stream(spark, landing_dir, "responses", file_glob, max_files_per_trigger)


def _version_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/{'odd' if batch_id % 2 else 'even'}"


def _newest_version(spark: SparkSession, out_dir: str) -> int | None:
    """The last batch whose version is complete."""
    return spark.read.schema("batch_id long").parquet(f"{out_dir}/finished").agg(F.max("batch_id")).first()[0]


def _version_writer(out_dir: str):
    def write(table: DataFrame, batch_id: int) -> None:
        spark, finished = table.sparkSession, f"{out_dir}/finished"
        spark.createDataFrame([], "batch_id long").write.mode("ignore").parquet(finished)
        if _newest_version(spark, out_dir) == batch_id:
            # A replay of what readers already use: only the stream's state needs it.
            table.write.format("noop").mode("overwrite").save()
            return
        table.write.mode("overwrite").parquet(_version_path(out_dir, batch_id))
        spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(finished)

    return write


def _current_version(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as the last finished batch wrote it."""
    return spark.read.parquet(_version_path(out_dir, _newest_version(spark, out_dir) or 0))


def process_landed(stream_writer, checkpoint: str) -> None:
    """Process everything landed so far, then stop (restartable)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_log(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.option("basePath", f"{out_dir}/{table}").parquet(f"{out_dir}/{table}/batch_id=*")


# ---------------------------------------------------------------- triage


def run_response_triage(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the latest attempt and status of every URL up to date.

    State is one row per (kind, url) in the state store; it is never evicted,
    because a URL's highest attempt may be followed by late lower attempts at
    any distance and those must not override it.
    """
    latest = (
        stream.where(F.col("kind").isin(crawl.TRIAGED_KINDS))
        .groupBy("kind", "url")
        .agg(F.max("attempt").alias("attempts"), F.max_by(F.col("status"), F.col("attempt")).alias("status"))
    )
    process_landed(latest.writeStream.outputMode("complete").foreachBatch(_version_writer(out_dir)), checkpoint)


def triage_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current triage state: one row per URL."""
    return crawl.with_outcome(_current_version(spark, out_dir))


# ---------------------------------------------------------------- fetch rate


def run_fetch_rate(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Hourly fetches and errors per response kind, by fetch time.

    Copies landed twice count once. Every fetch counts, however late it lands,
    so there is no watermark: the state keeps the key of each fetch of the
    crawl, and ends with the crawl's checkpoint folder.
    """
    deduped = stream.dropDuplicates(["kind", "url", "attempt", "fetched_at"])
    hourly = deduped.groupBy(F.window("fetched_at", "1 hour").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status").isNull() | (F.col("status") >= 400), F.lit(1))).alias("errors"),
    )
    rows = hourly.select(F.col("w.start").alias("window_start"), "kind", "fetches", "errors")
    process_landed(rows.writeStream.outputMode("complete").foreachBatch(_version_writer(out_dir)), checkpoint)


def fetch_rate_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: one row per hour and kind."""
    return _current_version(spark, out_dir)


# ---------------------------------------------------------------- band listing


def run_band_listing(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Parse every landed listing record and append it to the page log."""
    listing = stream.where(F.col("kind") == "listing")
    parsed = extract.parse_listing_records(listing)
    writer = parsed.writeStream.format("parquet").option("path", f"{out_dir}/pages").outputMode("append")
    process_landed(writer, checkpoint)


def band_listing_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    return extract.latest_pages(spark.read.parquet(f"{out_dir}/pages"), ["valid", "total", "items"])


# ---------------------------------------------------------------- album pages


def _write_album_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is an ordinary DataFrame here, so the parse can be
        # spread over the cores when the batch came from few files.
        parsed = extract.parse_album_records(batch).persist()
        parsed.write.mode("overwrite").parquet(f"{out_dir}/pages/batch_id={batch_id}")
        failures = parsed.where(~F.coalesce("found", F.lit(False))).select(
            "url", "attempt", "status", F.coalesce("error", F.lit("fetch failed")).alias("error")
        )
        failures.write.mode("overwrite").parquet(f"{out_dir}/failed_pages/batch_id={batch_id}")
        parsed.unpersist()

    return write


def run_response_ingest(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Parse every landed album page (tracks or the lack of a track table)
    and append it to the page log; failed fetches and pages without a track
    table also go to the failure table. A replayed micro-batch rewrites its own folders."""
    ship_by_value(pages)
    album = stream.where(F.col("kind") == "album")
    process_landed(album.writeStream.foreachBatch(_write_album_batch(out_dir)), checkpoint)


def ingested_album_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    log = _read_log(spark, out_dir, "pages").drop("batch_id")
    return extract.latest_pages(log, ["found", "tracks", "error"])


# ---------------------------------------------------------------- jobs


def stream_response_triage(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, file_glob: str = "responses*.parquet",
                           max_files: int | None = None) -> DataFrame:
    """Run the triage stream over everything landed so far; returns the state table."""
    out = out_dir or scratch_path(spark, "stream-triage")
    run_response_triage(response_stream(spark, landing_dir, file_glob, max_files), out, checkpoint or f"{out}/_checkpoint")
    return triage_table(spark, out)


def stream_fetch_rate(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None, file_glob: str = "responses*.parquet",
                      max_files: int | None = None) -> DataFrame:
    """Run the hourly fetch-rate stream over everything landed so far; returns
    fetches and errors per UTC hour and response kind."""
    out = out_dir or scratch_path(spark, "stream-rate")
    run_fetch_rate(response_stream(spark, landing_dir, file_glob, max_files), out, checkpoint or f"{out}/_checkpoint")
    return fetch_rate_table(spark, out)


def stream_band_listing(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None, file_glob: str = "responses*.parquet",
                        max_files: int | None = None) -> DataFrame:
    """Run the band-listing stream over everything landed so far; returns the
    cleaned band rows of each listing URL's highest attempt (rejects are
    written beside them)."""
    out = out_dir or scratch_path(spark, "stream-bands")
    run_band_listing(response_stream(spark, landing_dir, file_glob, max_files), out, checkpoint or f"{out}/_checkpoint")
    latest = band_listing_pages(spark, out)
    extract.band_listing_rejects(latest).write.mode("overwrite").parquet(f"{out}/rejects")
    return extract.crawl_band_listing(latest)


def stream_response_ingest(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, file_glob: str = "responses*.parquet",
                           album_rows: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest landed album pages continuously; returns the track table over
    everything landed so far (tracks of each album URL's highest attempt,
    once per album row listing it)."""
    from riffhouse.sources.tables import read_table

    out = out_dir or scratch_path(spark, "stream-tracks")
    run_response_ingest(response_stream(spark, landing_dir, file_glob, max_files), out, checkpoint or f"{out}/_checkpoint")
    albums = album_rows if album_rows is not None else read_table(spark, landing_dir, "album_rows")
    return extract.extract_tracks(ingested_album_pages(spark, out), albums)
