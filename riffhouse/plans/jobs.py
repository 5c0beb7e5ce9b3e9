"""Catalogue jobs: each takes a session and the folder of crawl tables and
returns the job's result as a DataFrame.

These are the entry points a scheduler calls. They read the given tables (or
data Spark derives from them), so their work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffhouse.operators import analytics, crawl, extract, graphs, names, releases, reports, sketches
from riffhouse.operators import staging as stg
from riffhouse.operators import warehouse as wh
from riffhouse.plans.catalogue import Catalogue
from riffhouse.session import checkpoint_dir, stored
from riffhouse.sources.tables import read_table


# staging
def stage_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band file deduplicated, renamed and numbered (stg_band_id)."""
    return Catalogue(spark, base_dir).stg_bands


def stage_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album file with an integer year, deduplicated and numbered (stg_album_id)."""
    return Catalogue(spark, base_dir).stg_albums


def stage_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track checkpoint with an integer track number, numbered; repeats kept."""
    return Catalogue(spark, base_dir).stg_tracks


def staging_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track rows whose track number is not a 32-bit integer, with the reason."""
    return Catalogue(spark, base_dir).staging_rejects


def country_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staged countries numbered in code-point order."""
    return Catalogue(spark, base_dir).stg_countries


def genre_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised genres numbered in code-point order."""
    return Catalogue(spark, base_dir).stg_genres


def genre_token_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw genre description with its genre tokens and phases."""
    return stg.genre_token_map(read_table(spark, base_dir, "band_rows"))


def band_genre_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band-to-(genre, phase) bridge, deduplicated and numbered."""
    return Catalogue(spark, base_dir).stg_band_genres


def band_genres_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bridge with the genre id of each genre."""
    return Catalogue(spark, base_dir).band_genres_view


def genre_phase_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per band: core genres followed by its early, mid and later genres."""
    return stg.genre_phase_arrays(Catalogue(spark, base_dir).stg_band_genres)


def genre_permutations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered genre-id pairs of every two bridge rows of a band."""
    return Catalogue(spark, base_dir).stg_genre_permutations


def genre_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered genre-id pairs of every two bridge rows of a band, smaller id first."""
    return Catalogue(spark, base_dir).stg_genre_combos


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the eleven uniqueness rules of the staging tables."""
    return Catalogue(spark, base_dir).key_violations


# warehouse
def insert_new_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous countries plus newly staged names, numbered after the maximum id."""
    cat = Catalogue(spark, base_dir)
    return wh.insert_new_countries(cat.table("wh_countries"), cat.country_names)


def soft_delete_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous countries with those no longer staged flagged as deleted."""
    cat = Catalogue(spark, base_dir)
    return wh.soft_delete_countries(cat.table("wh_countries"), cat.country_names)


def insert_new_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged bands new to the warehouse (by id and name), numbered after the maximum id."""
    cat = Catalogue(spark, base_dir)
    countries = wh.insert_new_countries(cat.table("wh_countries"), cat.country_names)
    return wh.insert_new_bands(cat.table("wh_bands"), cat.bands_typed, countries)


def update_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous bands with attributes overwritten where the staged country resolves."""
    cat = Catalogue(spark, base_dir)
    countries = wh.insert_new_countries(cat.table("wh_countries"), cat.country_names)
    return wh.update_bands(cat.table("wh_bands"), cat.bands_typed, countries)


def load_band_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged band genres re-keyed to the incrementally loaded warehouse bands."""
    return Catalogue(spark, base_dir).incremental_band_genres


def warehouse_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands inserted or changed by an incremental load, with the changed columns."""
    cat = Catalogue(spark, base_dir)
    return wh.warehouse_change_log(cat.table("wh_bands"), cat.incremental_bands)


def albums_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums joined to the rebuilt warehouse bands on band id and name."""
    return Catalogue(spark, base_dir).albums_view


def band_countries_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band-to-country pairs of the rebuilt warehouse."""
    return Catalogue(spark, base_dir).band_countries_view


# reports
def bands_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse bands per raw genre text, largest first."""
    return reports.bands_per_genre(Catalogue(spark, base_dir).bands_typed)


def first_albums(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The first n albums of the albums view by band and album id."""
    return reports.first_albums(Catalogue(spark, base_dir).albums_view, n)


def country_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band-genre rows per country and genre over the rebuilt warehouse."""
    cat = Catalogue(spark, base_dir)
    return reports.country_genre_counts(cat.countries, cat.band_countries_view, cat.band_genres)


def changed_genre_flag(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """For the first n bands by id, whether any genre is tied to a career phase."""
    cat = Catalogue(spark, base_dir)
    return reports.changed_genre_flag(cat.bands, cat.band_genres, n)


def genre_phase_timeline(spark: SparkSession, base_dir: str, band_id: int = 112919) -> DataFrame:
    """One band's phased genres in early, mid and later columns beside each core genre."""
    return reports.genre_phase_timeline(Catalogue(spark, base_dir).band_genres, band_id)


def band_lookup(spark: SparkSession, base_dir: str, band_id: int = 28570) -> DataFrame:
    """One warehouse band by id."""
    return reports.band_lookup(Catalogue(spark, base_dir).bands, band_id)


# crawl bookkeeping and extraction
class Crawl:
    """Triaged and parsed responses of one folder, built once per job."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.responses = read_table(spark, base_dir, "responses")
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def triage(self) -> DataFrame:
        return self._memo("triage", lambda: crawl.response_triage(self.responses))

    @property
    def listing_pages(self) -> DataFrame:
        return self._memo("listing_pages", lambda: extract.latest_listing_pages(self.responses))

    @property
    def discography_pages(self) -> DataFrame:
        return self._memo("discography_pages", lambda: extract.latest_discography_pages(self.responses))

    @property
    def album_pages(self) -> DataFrame:
        return self._memo("album_pages", lambda: extract.latest_album_pages(self.responses))

    @property
    def bands(self) -> DataFrame:
        return self._memo("bands", lambda: extract.crawl_band_listing(self.listing_pages))

    @property
    def listing_base_url(self) -> str:
        return self._memo(
            "listing_base",
            lambda: crawl.derive_base_url(self.responses.where(F.col("kind") == "listing"), "url")
            or DEFAULT_BASE_URL,
        )

    def keep_parsed_pages(self) -> None:
        """Store the parsed pages of every kind, for jobs that read them
        several times (each HTML page is then parsed once)."""
        for name in ("listing_pages", "discography_pages", "album_pages"):
            self._cache[name] = stored(getattr(self, name), name)

    def page_plan(self) -> DataFrame:
        totals = crawl.bucket_totals(extract.listing_totals_pages(self.listing_pages))
        return crawl.listing_page_plan(self.spark, totals, self.listing_base_url)


# Scheme and host used when no URL in the data names one.
DEFAULT_BASE_URL = "https://www.archive-of-metal.example"


def response_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetched URL: latest attempt, status, outcome (ok, retry, failed) and wait."""
    return Crawl(spark, base_dir).triage


def response_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triaged URLs and attempts per kind, outcome and final status."""
    return crawl.response_outcome_summary(Crawl(spark, base_dir).triage)


def crawl_retry_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs of the running crawl round due for a retry, per kind and wait time."""
    return crawl.crawl_retry_backlog(crawl.response_triage(read_table(spark, base_dir, "fetch_log")))


def fetch_recovery_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each failed fetch took until its URL could be fetched again."""
    fetches = [read_table(spark, base_dir, t).select("kind", "url", "status", "fetched_at") for t in ("responses", "fetch_log")]
    return crawl.fetch_recovery_times(fetches[0].unionByName(fetches[1]))


def listing_page_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One listing request per 500-row page of each letter bucket."""
    return Crawl(spark, base_dir).page_plan()


def listing_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per letter bucket: announced total, planned and ok pages, rows received."""
    c = Crawl(spark, base_dir)
    totals = crawl.bucket_totals(extract.listing_totals_pages(c.listing_pages))
    plan = crawl.listing_page_plan(spark, totals, c.listing_base_url)
    return crawl.listing_completeness(plan, totals, c.triage, extract.listing_page_rows(c.listing_pages))


def discography_url_plan(spark: SparkSession, base_dir: str, base_url: str | None = None) -> DataFrame:
    """One discography request per listed band and name."""
    band_rows = read_table(spark, base_dir, "band_rows")
    base = base_url or crawl.derive_base_url(band_rows, "url") or DEFAULT_BASE_URL
    return crawl.discography_url_plan(band_rows, base)


def pending_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows whose tracks are not saved yet."""
    return crawl.pending_albums(read_table(spark, base_dir, "album_rows"), read_table(spark, base_dir, "track_rows"))


def crawl_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of album rows processed and the extrapolated final track count."""
    return crawl.crawl_progress(read_table(spark, base_dir, "album_rows"), read_table(spark, base_dir, "track_rows"))


def next_fetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned URLs that are unfetched or due for a retry, with the next attempt and wait."""
    c = Crawl(spark, base_dir)
    band_rows = read_table(spark, base_dir, "band_rows")
    base = crawl.derive_base_url(band_rows, "url") or c.listing_base_url
    planned = (
        c.page_plan().select(F.lit("listing").alias("kind"), "url")
        .unionByName(crawl.discography_url_plan(band_rows, base).select(F.lit("discography").alias("kind"), "url"))
        .unionByName(pending_albums(spark, base_dir).select(F.lit("album").alias("kind"), F.col("album_url").alias("url")))
    )
    return crawl.next_fetch_plan(planned, c.triage)


def listing_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw four-column band rows of the landed listing pages."""
    return extract.listing_scan(Crawl(spark, base_dir).listing_pages)


def crawl_band_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned band rows of the landed listing pages."""
    return Crawl(spark, base_dir).bands


def extract_discographies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows of the landed discography pages."""
    c = Crawl(spark, base_dir)
    return extract.extract_discographies(c.discography_pages, c.bands)


def extract_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track rows of the landed album pages, once per album row listing the album."""
    c = Crawl(spark, base_dir)
    return extract.extract_tracks(c.album_pages, read_table(spark, base_dir, "album_rows"))


def failed_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead-letter list of albums whose page failed or has no track table."""
    c = Crawl(spark, base_dir)
    return extract.failed_albums(
        read_table(spark, base_dir, "failed_album_rows"),
        read_table(spark, base_dir, "album_rows"),
        read_table(spark, base_dir, "track_rows"),
        c.album_pages,
    )


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands new, gone or changed between the band file and the crawled listing."""
    return extract.listing_changes(read_table(spark, base_dir, "band_rows"), Crawl(spark, base_dir).bands)


def new_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawled albums whose album id the album file lacks."""
    return extract.new_releases(extract_discographies(spark, base_dir), read_table(spark, base_dir, "album_rows"))


# analytics over the staged catalogue
def _memberships(cat: Catalogue) -> DataFrame:
    return analytics.album_genres(cat.albums_typed, cat.genre_facts)


def rereleased_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs that a band released on two or more albums, with first and last year."""
    cat = Catalogue(spark, base_dir)
    return releases.rereleased_songs(cat.track_rows, cat.albums_typed)


def genre_association_rules(spark: SparkSession, base_dir: str, min_pct: float = 2) -> DataFrame:
    """Genres that bands tend to hold beside given other genres."""
    facts = Catalogue(spark, base_dir).genre_facts.select("band", "genre_name").distinct()
    checkpoint_dir(spark)
    return releases.genre_association_rules(facts.checkpoint(), min_pct)


def albums_per_year_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct albums per release year and type."""
    return analytics.albums_per_year_type(Catalogue(spark, base_dir).albums_typed)


def band_discography_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per band: releases, full-lengths, first and last year, saved tracks."""
    cat = Catalogue(spark, base_dir)
    return analytics.band_discography_stats(cat.albums_typed, cat.track_rows)


def album_runtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per album: tracks, tracks with a readable length, total seconds."""
    return analytics.album_runtime(read_table(spark, base_dir, "track_rows"))


def album_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and average percentage per album."""
    return analytics.album_review_scores(read_table(spark, base_dir, "album_rows"))


def genre_review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed albums, reviews and review-weighted score per genre."""
    cat = Catalogue(spark, base_dir)
    return analytics.genre_review_stats(_memberships(cat), analytics.album_review_scores(cat.album_rows))


def best_reviewed_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums of each genre that no other beats in both reviews and score."""
    cat = Catalogue(spark, base_dir)
    return analytics.best_reviewed_albums(_memberships(cat), analytics.album_review_scores(cat.album_rows))


def album_type_mix_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release types per genre and their share of the genre's albums."""
    return analytics.album_type_mix_by_genre(_memberships(Catalogue(spark, base_dir)))


def genre_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Releases per genre and year."""
    return analytics.genre_year_trend(_memberships(Catalogue(spark, base_dir)))


def genre_trend_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Releases per genre over continuous years with a five-year trailing mean."""
    trend = analytics.genre_year_trend(_memberships(Catalogue(spark, base_dir)))
    return analytics.genre_trend_moving_average(trend)


def genre_origin_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """First release year per genre and the bands releasing in it that year."""
    return analytics.genre_origin_year(_memberships(Catalogue(spark, base_dir)))


def top_bands_per_country(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k bands per country with most releases, ties kept."""
    cat = Catalogue(spark, base_dir)
    return analytics.top_bands_per_country(cat.bands_typed, cat.albums_typed, k)


def shared_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums listed under two or more bands."""
    return analytics.shared_albums(read_table(spark, base_dir, "album_rows"))


def debut_year_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: bands with a dated debut, earliest and median debut year."""
    cat = Catalogue(spark, base_dir)
    return analytics.debut_year_by_country(cat.bands_typed, cat.albums_typed)


def genre_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bands per genre, overall, as core genre and as phase genre."""
    return analytics.genre_band_counts(Catalogue(spark, base_dir).genre_facts)


def genre_cooccurrence_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands holding each pair of different genres."""
    return analytics.genre_cooccurrence_weights(Catalogue(spark, base_dir).genre_facts)


def genre_pair_jaccard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaccard index of the band sets of each co-occurring genre pair."""
    bridge = Catalogue(spark, base_dir).genre_facts
    return analytics.genre_pair_jaccard(
        analytics.genre_cooccurrence_weights(bridge), analytics.genre_band_counts(bridge)
    )


def phase_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands per (early genre, later genre) pair."""
    return analytics.phase_transitions(Catalogue(spark, base_dir).genre_facts)


def top_genres_per_country(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k genres per country held by most bands, ties kept."""
    cat = Catalogue(spark, base_dir)
    return analytics.top_genres_per_country(cat.genre_facts, k)


def genre_share_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of a country's genre-tagged bands holding each genre."""
    cat = Catalogue(spark, base_dir)
    return analytics.genre_share_by_country(cat.genre_facts)


def band_status_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bands per country and status."""
    return analytics.band_status_by_country(Catalogue(spark, base_dir).bands_typed)


def country_genre_phase_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bands by country, genre and phase with subtotals and a total."""
    cat = Catalogue(spark, base_dir)
    return analytics.country_genre_phase_rollup(cat.genre_facts)


def orphan_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the crawl files pointing at unlisted bands or albums, per check."""
    return analytics.orphan_rows_report(
        *[read_table(spark, base_dir, t) for t in ("band_rows", "album_rows", "track_rows", "failed_album_rows")]
    )


def track_number_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums whose saved track numbers are not exactly 1 to n."""
    return analytics.track_number_anomalies(read_table(spark, base_dir, "track_rows"))


def duplicate_band_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-folded band names shared by several band ids."""
    return analytics.duplicate_band_names(Catalogue(spark, base_dir).bands_typed)


def track_title_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies in track titles, with the albums using each word."""
    return analytics.track_title_word_counts(read_table(spark, base_dir, "track_rows"))


def misspelt_band_names(spark: SparkSession, base_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of band names that are probably misspellings of each other."""
    return names.misspelt_names(names.band_names(Catalogue(spark, base_dir).bands_typed), max_distance)


def band_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band ids known under two or more names across staging and the warehouse."""
    cat = Catalogue(spark, base_dir)
    return analytics.band_renames(cat.bands_typed, cat.table("wh_bands"))


# graphs
def genre_graph_components(spark: SparkSession, base_dir: str, min_bands: int = 2) -> DataFrame:
    """Connected clusters of the genre co-occurrence graph (minimum edge support)."""
    bridge = Catalogue(spark, base_dir).genre_facts
    vertices = bridge.select(F.col("genre_name").alias("id")).distinct()
    weights = analytics.genre_cooccurrence_weights(bridge)
    edges = weights.where(F.col("band_count") >= min_bands).select(
        F.col("genre_a").alias("src"), F.col("genre_b").alias("dst")
    )
    comps = graphs.component_sizes(graphs.connected_components(vertices, edges))
    return comps.select(F.col("id").alias("genre_name"), "component", "size")


def genre_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of genres in the weighted co-occurrence graph."""
    bridge = Catalogue(spark, base_dir).genre_facts
    vertices = bridge.select(F.col("genre_name").alias("id")).distinct()
    edges = analytics.genre_cooccurrence_weights(bridge).select(
        F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"), F.col("band_count").cast("double").alias("weight")
    )
    return graphs.pagerank(vertices, edges).select(F.col("id").alias("genre_name"), "rank")


def band_split_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of bands connected through shared releases."""
    album_rows = read_table(spark, base_dir, "album_rows")
    pairs = album_rows.select("source_album_id", "source_band_id").distinct()
    # Link every band of an album to the album's smallest band: a star per
    # album instead of all pairs, with the same components.
    hubs = pairs.groupBy("source_album_id").agg(F.min("source_band_id").alias("hub"))
    edges = (
        pairs.join(hubs, "source_album_id")
        .where(F.col("source_band_id") != F.col("hub"))
        .select(F.col("hub").alias("src"), F.col("source_band_id").alias("dst"))
        .distinct()
    )
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    comps = graphs.component_sizes(graphs.connected_components(vertices, edges))
    return comps.select(F.col("id").alias("source_band_id"), "component", "size")


def genre_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres divided into families that bands combine more often than chance would."""
    facts = Catalogue(spark, base_dir).genre_facts
    genres = facts.select(F.col("genre_name").alias("id")).distinct()
    pairs = analytics.genre_cooccurrence_weights(facts).select(
        F.col("genre_a").alias("src"), F.col("genre_b").alias("dst"), F.col("band_count").alias("weight")
    )
    found = stored(graphs.families(genres, pairs), "genre-families")
    sizes = found.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "family").select(F.col("id").alias("genre_name"), "family", "size")


def _band_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """(src, dst): bands on a common album, in both directions, once. A release
    lists few bands, so the pairs of an album are few."""
    listed = read_table(spark, base_dir, "album_rows").select("source_album_id", F.col("source_band_id").alias("src")).distinct()
    # Most albums have one band only.
    shared = listed.groupBy("source_album_id").agg(F.count(F.lit(1)).alias("bands")).where("bands > 1").select("source_album_id")
    listed = listed.join(shared, "source_album_id")
    return stored(listed.join(listed.withColumnRenamed("src", "dst"), "source_album_id").where("src != dst").select("src", "dst").distinct(), "band-links")


def band_separation(spark: SparkSession, base_dir: str, start_band_id: int | None = None) -> DataFrame:
    """How many shared releases separate each band from one band, by default the most linked one."""
    links = _band_links(spark, base_dir)
    if start_band_id is None:
        most = links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "src").first()
        if most is None:
            return links.select(F.col("src").alias("source_band_id"), F.lit(0).alias("distance"), F.col("dst").alias("via"))
        start_band_id = most["src"]
    return graphs.distances(links, start_band_id).withColumnRenamed("id", "source_band_id")


def band_core_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely linked the bands around each band are, by shared releases."""
    return graphs.core_numbers(_band_links(spark, base_dir)).withColumnRenamed("id", "source_band_id")


# sketches and similarity
def approx_distinct_genres_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct genres among a country's bands."""
    cat = Catalogue(spark, base_dir)
    return sketches.approx_distinct_genres_per_country(cat.genre_facts)


def approx_track_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile track length per release type."""
    cat = Catalogue(spark, base_dir)
    return sketches.approx_track_length_quantiles(cat.track_rows, cat.albums_typed)


def approx_genre_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres held by at least one percent of bands, with band counts."""
    return sketches.approx_genre_heavy_hitters(Catalogue(spark, base_dir).genre_facts)


def similar_bands_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band pairs whose genre sets have a Jaccard index of at least 0.8."""
    cat = Catalogue(spark, base_dir)
    return sketches.similar_bands_by_genre(cat.genre_facts)


def genre_country_lift(spark: SparkSession, base_dir: str, min_bands: int = 1) -> DataFrame:
    """How much more often a genre occurs among a country's bands than overall."""
    return analytics.genre_country_lift(Catalogue(spark, base_dir).genre_facts, min_bands)


def album_track_gaps_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per band: saved albums, albums with track-number gaps or repeats, and their share."""
    return analytics.album_track_gaps_by_band(read_table(spark, base_dir, "track_rows"))
