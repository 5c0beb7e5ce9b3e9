"""Analytic queries over the staged catalogue: releases, reviews, genres,
countries and data-quality checks.

Conventions that keep these plans balanced at scale:

* counts per band, album or genre use partial (map-side) aggregation, so a
  band holding a third of all albums costs one row per task, not a third of
  the data in one task;
* joins from albums to a band's genres go through ``skewed_join``, because
  the album side is keyed by band and one band may dominate it;
* "top k per group" and "median per group" rank the distinct values of the
  measure per group (a small table) instead of sorting every row of a group
  in one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffhouse.functions.genres import strip_ws
from riffhouse.functions.text import duration_seconds, is_bad_int32, parse_int32_col
from riffhouse.functions.series import explode_series
from riffhouse.operators.skew import skewed_join

# An album review summary: review count, then the average percentage.
_REVIEW = r"(?U)^\s*([0-9]+)\s*\(\s*([0-9]+)\s*%\s*\)\s*\z"
# A word of a track title: letters, digits and apostrophes.
_WORD = r"[\p{L}\p{Nd}']+"

TRACK_COLUMNS = [
    "source_band_id", "band_name", "source_album_id", "album_name",
    "album_url", "track_name", "track_number", "track_length",
]


# ------------------------------------------------------------ albums, tracks


def albums_per_year_type(stg_albums: DataFrame) -> DataFrame:
    """Distinct albums per (year, album type); NULL is a group of its own."""
    return stg_albums.groupBy("year", "album_type").agg(F.count_distinct("source_album_id").alias("albums"))


def distinct_tracks(track_rows: DataFrame) -> DataFrame:
    """Track rows with whole-row repeats removed."""
    return track_rows.select(*TRACK_COLUMNS).distinct()


def band_discography_stats(stg_albums: DataFrame, track_rows: DataFrame) -> DataFrame:
    """Per band of the album file: releases, full-lengths, first and last
    year, and distinct saved tracks (rows whose number is a valid integer)."""
    albums = stg_albums.groupBy("source_band_id").agg(
        F.count_distinct("source_album_id").alias("albums"),
        F.count_distinct(F.when(F.col("album_type") == "Full-length", F.col("source_album_id"))).alias("full_lengths"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    staged = track_rows.where(~is_bad_int32("track_number")).select(
        *[parse_int32_col(c).alias(c) if c == "track_number" else F.col(c) for c in TRACK_COLUMNS]
    )
    tracks = staged.distinct().groupBy("source_band_id").agg(F.count(F.lit(1)).alias("tracks"))
    return albums.join(tracks, "source_band_id", "left").select(
        "source_band_id", "albums", "full_lengths", "first_year", "last_year",
        F.coalesce(F.col("tracks"), F.lit(0)).alias("tracks"),
    )


def album_runtime(track_rows: DataFrame) -> DataFrame:
    """Per album: distinct tracks, tracks with a readable length, total seconds."""
    tracks = distinct_tracks(track_rows).select("source_album_id", duration_seconds(F.col("track_length")).alias("s"))
    return tracks.groupBy("source_album_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count("s").alias("timed_tracks"),
        F.sum("s").cast("long").alias("runtime_s"),
    )


def album_review_scores(album_rows: DataFrame) -> DataFrame:
    """Review count and average percentage per album, from ``N (P%)`` texts.

    When one album carries several readable reviews, the largest count (then
    the largest percentage) wins.
    """
    parsed = album_rows.select(
        "source_album_id",
        F.regexp_extract("review", _REVIEW, 1).try_cast("int").alias("n"),
        F.regexp_extract("review", _REVIEW, 2).try_cast("int").alias("p"),
    ).where(F.col("review").rlike(_REVIEW) & F.col("n").isNotNull() & F.col("p").isNotNull())
    best = parsed.groupBy("source_album_id").agg(F.max(F.struct("n", "p")).alias("_b"))
    return best.select("source_album_id", F.col("_b.n").alias("review_count"), F.col("_b.p").alias("review_pct"))


def album_genres(stg_albums: DataFrame, facts: DataFrame) -> DataFrame:
    """(genre_name, source_album_id, source_band_id, album_type, year): an
    album belongs to every genre of every staged band row listing it.

    The join is salted on heavy band ids, since one band may list a large
    share of all albums.
    """
    band_genres = facts.select("source_band_id", "genre_name").distinct()
    albums = stg_albums.select("source_band_id", "source_album_id", "album_type", "year")
    return skewed_join(albums, band_genres, ["source_band_id"]).select(
        "genre_name", "source_album_id", "source_band_id", "album_type", "year"
    )


def genre_review_stats(memberships: DataFrame, scores: DataFrame) -> DataFrame:
    """Reviewed albums, reviews and review-weighted score per genre; an album
    counts once per genre."""
    pairs = memberships.select("genre_name", "source_album_id").distinct()
    rows = pairs.join(scores, "source_album_id")
    agg = rows.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("albums"),
        F.sum("review_count").cast("long").alias("reviews"),
        F.sum(F.col("review_count").cast("long") * F.col("review_pct")).alias("_w"),
    )
    return agg.select("genre_name", "albums", "reviews", F.try_divide(F.col("_w").cast("double"), F.col("reviews")).alias("avg_pct"))


def album_type_mix_by_genre(memberships: DataFrame) -> DataFrame:
    """Distinct albums per (genre, release type) and their share of the genre."""
    rows = memberships.select("genre_name", "album_type", "source_album_id").distinct()
    per_type = rows.groupBy("genre_name", "album_type").agg(F.count(F.lit(1)).alias("albums"))
    per_genre = rows.select("genre_name", "source_album_id").distinct().groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("_genre_albums")
    )
    return per_type.join(per_genre, "genre_name").select(
        "genre_name", "album_type", "albums", (F.col("albums") / F.col("_genre_albums")).alias("share")
    )


def genre_year_trend(memberships: DataFrame) -> DataFrame:
    """Distinct albums per (genre, year), years known."""
    rows = memberships.where(F.col("year").isNotNull()).select("genre_name", "year", "source_album_id").distinct()
    return rows.groupBy("genre_name", "year").agg(F.count(F.lit(1)).alias("albums"))


def genre_trend_moving_average(trend: DataFrame) -> DataFrame:
    """Every year from a genre's first to its last release year, with its
    release count (0 when none) and the five-year trailing mean.

    One window per genre over at most (last - first + 1) rows: the genre
    vocabulary and the calendar bound it, whatever the number of albums.
    """
    spans = trend.groupBy("genre_name").agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    years = explode_series(spans, "year", F.col("_first"), F.col("_last")).select("genre_name", F.col("year").cast("int"))
    filled = years.join(trend, ["genre_name", "year"], "left").select(
        "genre_name", "year", F.coalesce(F.col("albums"), F.lit(0)).cast("long").alias("albums")
    )
    trailing = Window.partitionBy("genre_name").orderBy("year").rowsBetween(-4, 0)
    return filled.select("genre_name", "year", "albums", (F.sum("albums").over(trailing) / F.lit(5.0)).alias("avg_5y"))


def genre_origin_year(memberships: DataFrame) -> DataFrame:
    """First release year per genre and the bands of the genre releasing that year."""
    dated = memberships.where(F.col("year").isNotNull())
    first = dated.groupBy("genre_name").agg(F.min("year").alias("first_year"))
    pioneers = dated.join(first, "genre_name").where(F.col("year") == F.col("first_year"))
    return pioneers.groupBy("genre_name", "first_year").agg(F.count_distinct("source_band_id").alias("pioneer_bands"))


def _rank_by_measure(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Add ``rnk`` = 1 + number of rows of the group with a larger measure.

    The rank is computed over the distinct (group, measure) values with their
    row counts, a table bounded by the number of distinct measures per group,
    then joined back; no window sorts all rows of a large group.
    """
    counts = df.groupBy(group, measure).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(group, measure, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rnk"))
    return df.join(ranks, [group, measure])


def top_bands_per_country(stg_bands: DataFrame, stg_albums: DataFrame, k: int = 10) -> DataFrame:
    """The k bands per country with most releases, ties at the boundary kept."""
    countries = stg_bands.where(F.col("country").isNotNull()).select("source_band_id", "country").distinct()
    albums = stg_albums.groupBy("source_band_id").agg(F.count_distinct("source_album_id").alias("albums"))
    rows = countries.join(albums, "source_band_id")
    return _rank_by_measure(rows, "country", "albums").where(F.col("rnk") <= k).select(
        "country", "source_band_id", "albums", "rnk"
    )


def shared_albums(album_rows: DataFrame) -> DataFrame:
    """Albums listed under two or more bands, with the band ids ascending."""
    pairs = album_rows.select("source_album_id", "source_band_id").distinct()
    per_album = pairs.groupBy("source_album_id").agg(
        F.count(F.lit(1)).alias("bands"), F.array_sort(F.collect_list("source_band_id")).alias("band_ids")
    )
    return per_album.where(F.col("bands") >= 2)


def debut_year_by_country(stg_bands: DataFrame, stg_albums: DataFrame) -> DataFrame:
    """Per country: bands with a dated album, the earliest debut and the
    median debut (lower median), from (country, debut year) counts."""
    debuts = stg_albums.groupBy("source_band_id").agg(F.min("year").alias("debut")).where(F.col("debut").isNotNull())
    countries = stg_bands.where(F.col("country").isNotNull()).select("source_band_id", "country").distinct()
    rows = countries.join(debuts, "source_band_id")
    per_year = rows.groupBy("country", "debut").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("country").orderBy("debut").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("country")
    cum = per_year.select(
        "country", "debut", F.sum("_n").over(upto).alias("_cum"), F.sum("_n").over(whole).alias("_total")
    )
    return cum.groupBy("country").agg(
        F.max("_total").cast("long").alias("bands"),
        F.min("debut").alias("earliest"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("debut"))).alias("median"),
    )


# ------------------------------------------------------------ genres


def genre_band_counts(facts: DataFrame) -> DataFrame:
    """Distinct bands per genre: in any phase, as a core genre, as a phased genre."""
    return facts.groupBy("genre_name").agg(
        F.count_distinct("band").alias("bands"),
        F.count_distinct(F.when(F.col("phase_name").isNull(), F.col("band"))).alias("core_bands"),
        F.count_distinct(F.when(F.col("phase_name").isNotNull(), F.col("band"))).alias("phased_bands"),
    )


def genre_sets(facts: DataFrame) -> DataFrame:
    """(genres, bands): each distinct sorted genre set and how many bands hold it.

    Bands with the same genre set collapse into one row, so pair counting
    below works on distinct sets, not on bands.
    """
    per_band = facts.groupBy("band").agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
    return per_band.groupBy("genres").agg(F.count(F.lit(1)).alias("bands"))


def _set_pairs(genres: Column) -> Column:
    """All (a, b) with a before b in a sorted array, as an array of structs."""
    n = F.size(genres)
    return F.flatten(
        F.transform(
            genres,
            lambda a, i: F.transform(
                F.slice(genres, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )


def genre_cooccurrence_weights(facts: DataFrame) -> DataFrame:
    """Bands holding each pair of different genres (any phase).

    Pairs are generated per distinct genre set and weighted by the number of
    bands holding that set, then summed per pair with map-side combining.
    """
    pairs = genre_sets(facts).select(F.explode(_set_pairs(F.col("genres"))).alias("p"), "bands")
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.sum("bands").cast("long").alias("band_count")
    )


def genre_pair_jaccard(weights: DataFrame, counts: DataFrame) -> DataFrame:
    """Jaccard index of the band sets of each co-occurring genre pair."""
    a = counts.select(F.col("genre_name").alias("genre_a"), F.col("bands").alias("bands_a"))
    b = counts.select(F.col("genre_name").alias("genre_b"), F.col("bands").alias("bands_b"))
    rows = weights.join(a, "genre_a").join(b, "genre_b")
    return rows.select(
        "genre_a", "genre_b", F.col("band_count").alias("shared"), "bands_a", "bands_b",
        (F.col("band_count") / (F.col("bands_a") + F.col("bands_b") - F.col("band_count"))).alias("jaccard"),
    )


def phase_transitions(facts: DataFrame) -> DataFrame:
    """Bands per (early genre, later genre) pair; mid and core are ignored."""
    early = facts.where(F.col("phase_name") == "early").select("band", F.col("genre_name").alias("from_genre"))
    later = facts.where(F.col("phase_name") == "later").select("band", F.col("genre_name").alias("to_genre"))
    pairs = early.join(later, "band").select("band", "from_genre", "to_genre").distinct()
    return pairs.groupBy("from_genre", "to_genre").agg(F.count(F.lit(1)).alias("band_count"))


def _country_genre_bands(facts: DataFrame) -> DataFrame:
    """Distinct (country, genre_name, band) for bands with a country."""
    return facts.where(F.col("country").isNotNull()).select("country", "genre_name", "band").distinct()


def top_genres_per_country(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k genres per country held by most bands, ties at the boundary kept."""
    counts = _country_genre_bands(facts).groupBy("country", "genre_name").agg(
        F.count(F.lit(1)).alias("band_count")
    )
    return _rank_by_measure(counts, "country", "band_count").where(F.col("rnk") <= k).select(
        "country", "genre_name", "band_count", "rnk"
    )


def genre_share_by_country(facts: DataFrame) -> DataFrame:
    """Share of a country's genre-tagged bands that hold each genre."""
    rows = _country_genre_bands(facts)
    per_genre = rows.groupBy("country", "genre_name").agg(F.count(F.lit(1)).alias("bands"))
    per_country = rows.select("country", "band").distinct().groupBy("country").agg(
        F.count(F.lit(1)).alias("country_bands")
    )
    return per_genre.join(per_country, "country").select(
        "country", "genre_name", "bands", "country_bands", (F.col("bands") / F.col("country_bands")).alias("share")
    )


def band_status_by_country(stg_bands: DataFrame) -> DataFrame:
    """Distinct band ids per (country, status); NULL country is a group."""
    return stg_bands.groupBy("country", "band_status").agg(F.count_distinct("source_band_id").alias("bands"))


def country_genre_phase_rollup(facts: DataFrame) -> DataFrame:
    """Distinct bands by (country, genre, phase) with subtotals per (country,
    genre), per country and overall, labelled by level 0 to 3."""
    rows = facts.where(F.col("country").isNotNull()).select("country", "genre_name", "phase_name", "band")
    rolled = rows.rollup("country", "genre_name", "phase_name").agg(
        F.grouping_id().alias("_g"), F.count_distinct("band").alias("bands")
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "country", "genre_name", "phase_name", "bands")


# ------------------------------------------------------------ data quality


def orphan_rows_report(
    band_rows: DataFrame, album_rows: DataFrame, track_rows: DataFrame, failed_album_rows: DataFrame
) -> DataFrame:
    """Rows of the crawl files pointing at bands or albums that are not listed."""
    band_ids = band_rows.select("source_band_id").distinct()
    album_urls = album_rows.select("album_url").distinct()
    album_pairs = album_rows.select("source_band_id", "source_album_id").distinct()

    def missing(name: str, rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
        # Counted by key before the join, so a band with a large share of the
        # rows is one row there, and only the keys are read.
        counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return counted.join(known, keys, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).select(
            F.lit(name).alias("check_name"), "rows"
        )

    return (
        missing("album_band_missing", album_rows, band_ids, ["source_band_id"])
        .unionByName(missing("track_album_missing", track_rows, album_urls, ["album_url"]))
        .unionByName(missing("track_band_mismatch", track_rows, album_pairs, ["source_band_id", "source_album_id"]))
        .unionByName(missing("failure_album_missing", failed_album_rows, album_urls, ["album_url"]))
    )


def _track_number_figures(track_rows: DataFrame) -> DataFrame:
    """Figures on the saved track numbers of every album."""
    tracks = distinct_tracks(track_rows).select("source_band_id", "source_album_id", parse_int32_col("track_number").alias("n"))
    per_album = tracks.groupBy("source_band_id", "source_album_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.max("n").alias("max_number"),
        F.count(F.when(F.col("n").isNull(), F.lit(1))).alias("null_numbers"),
        F.count_distinct("n").alias("_distinct"),
        F.count_distinct(F.when(F.col("n") >= 1, F.col("n"))).alias("_positive"),
    )
    return per_album.select(
        "source_band_id",
        "source_album_id",
        "tracks",
        "max_number",
        "null_numbers",
        (F.col("tracks") - F.col("_distinct") - F.col("null_numbers")).alias("repeated_numbers"),
        F.greatest(F.coalesce(F.col("max_number"), F.lit(0)).cast("long") - F.col("_positive"), F.lit(0)).alias(
            "missing_numbers"
        ),
    )


def _has_gaps() -> Column:
    return (
        (F.col("null_numbers") > 0)
        | (F.col("repeated_numbers") > 0)
        | (F.col("missing_numbers") > 0)
        | (F.col("max_number") > F.col("tracks"))
    )


def track_number_anomalies(track_rows: DataFrame) -> DataFrame:
    """Albums whose saved track numbers are not exactly 1 to n."""
    return _track_number_figures(track_rows).where(_has_gaps())


def duplicate_band_names(stg_bands: DataFrame) -> DataFrame:
    """Case-folded, trimmed band names shared by several band ids."""
    keyed = stg_bands.select(F.lower(strip_ws(F.col("band_name"))).alias("name_key"), "source_band_id", "country")
    per_name = keyed.groupBy("name_key").agg(
        F.count_distinct("source_band_id").alias("bands"),
        F.array_sort(F.collect_set("country")).alias("countries"),
    )
    return per_name.where(F.col("bands") >= 2)


def title_words(title: Column) -> Column:
    """The words of a track title, in lower case and in order."""
    # Lower case can turn a letter into two characters, so the title is split first.
    return F.transform(F.regexp_extract_all(title, F.lit(_WORD), F.lit(0)), F.lower)


def track_title_word_counts(track_rows: DataFrame) -> DataFrame:
    """Word frequencies in distinct track titles, with the albums using each."""
    titles = distinct_tracks(track_rows).where(F.col("track_name").isNotNull())
    words = titles.select("source_album_id", F.explode(title_words(F.col("track_name"))).alias("word"))
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_album_id").alias("albums")
    )


def band_renames(stg_bands: DataFrame, wh_bands: DataFrame) -> DataFrame:
    """Band ids known under two or more names across staging and the warehouse."""
    staged = stg_bands.select("source_band_id", "band_name", F.lit(1).alias("_s"), F.lit(0).alias("_w"))
    stored = wh_bands.select("source_band_id", "band_name", F.lit(0).alias("_s"), F.lit(1).alias("_w"))
    names = staged.unionByName(stored).groupBy("source_band_id", "band_name").agg(
        F.max("_s").alias("_s"), F.max("_w").alias("_w")
    )
    per_band = names.groupBy("source_band_id").agg(
        F.array_sort(F.collect_list("band_name")).alias("names"),
        F.sum("_s").cast("long").alias("in_staging"),
        F.sum("_w").cast("long").alias("in_warehouse"),
    )
    return per_band.where(F.size("names") >= 2)


def genre_country_lift(facts: DataFrame, min_bands: int = 1) -> DataFrame:
    """How much more often a genre is held by a country's bands than by all
    bands: lift = (bands of the genre in the country / tagged bands of the
    country) / (bands of the genre / all tagged bands).

    A lift well above 1 marks a regional scene; cells of few bands vary most,
    and ``min_bands`` leaves out those below it. Bands count once per genre in any phase; countries are those of
    the staged band rows (NULL countries are left out of the country side but
    count in the overall totals).
    """
    pairs = facts.select("band", "country", "genre_name").distinct()
    all_bands = pairs.agg(F.count_distinct("band")).scalar()
    per_genre = pairs.select("band", "genre_name").distinct().groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("genre_bands")
    )
    located = pairs.where(F.col("country").isNotNull())
    per_cell = located.groupBy("country", "genre_name").agg(F.count(F.lit(1)).alias("bands"))
    per_country = located.select("country", "band").distinct().groupBy("country").agg(
        F.count(F.lit(1)).alias("country_bands")
    )
    rows = per_cell.where(F.col("bands") >= min_bands).join(per_country, "country").join(per_genre, "genre_name")
    lift = (F.col("bands") / F.col("country_bands")) / (F.col("genre_bands") / all_bands)
    return rows.select("country", "genre_name", "bands", "country_bands", "genre_bands", lift.alias("lift"))


def album_track_gaps_by_band(track_rows: DataFrame) -> DataFrame:
    """Per band with saved tracks: albums saved, albums whose track numbers
    are not exactly 1 to n (as ``track_number_anomalies``), and their share,
    to rank the bands whose checkpoints most need a re-crawl.

    Both counts come from one set of per-album figures, aggregated per band with
    map-side combining, so a band with a large share of the tracks costs one row
    per task.
    """
    rows = _track_number_figures(track_rows).groupBy("source_band_id").agg(
        F.count(F.lit(1)).alias("albums"), F.count_if(F.coalesce(_has_gaps(), F.lit(False))).alias("albums_with_gaps")
    )
    return rows.select("*", (F.col("albums_with_gaps") / F.col("albums")).alias("gap_share"))


def best_reviewed_albums(memberships: DataFrame, scores: DataFrame) -> DataFrame:
    """Albums that no other album of their genre beats in both reviews and score.

    A genre's albums are first reduced to the best score for each number of
    reviews; one of these is unbeaten if no larger number of reviews has a score
    as good.
    """
    albums = memberships.select("genre_name", "source_album_id").distinct().join(scores, "source_album_id")
    best = albums.groupBy("genre_name", "review_count").agg(F.max("review_pct").alias("review_pct"))
    more_reviews = Window.partitionBy("genre_name").orderBy(F.desc("review_count")).rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = best.withColumn("rival", F.max("review_pct").over(more_reviews)).where("rival IS NULL OR review_pct > rival").drop("rival")
    return albums.join(unbeaten, ["genre_name", "review_count", "review_pct"]).select("genre_name", "source_album_id", "review_count", "review_pct")
