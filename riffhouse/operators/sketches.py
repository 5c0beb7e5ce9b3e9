"""Approximate and similarity queries: distinct counts, quantiles, frequent
genres and bands with nearly the same genre profile.

Quantiles use Spark's own sketch (``percentile_approx``), which merges
map-side like any other aggregate, so a release type holding a third of the
rows still costs one small sketch per task. Where the exact figure is as cheap
as a sketch, it is computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffhouse.functions.text import duration_seconds
from riffhouse.operators.analytics import distinct_tracks

# Accuracy of the quantile sketch: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000
# Most bands of one genre profile that a single task pairs with another block.
PROFILE_BLOCK = 1000
# Tolerance for float products such as 0.8 * 15 in the similarity bounds.
_SLACK = 1e-9


def approx_distinct_genres_per_country(facts: DataFrame) -> DataFrame:
    """Number of distinct genres among each country's bands.

    There are few distinct (country, genre) pairs and they combine map-side, so
    counting them is faster than merging a sketch per country, and exact.
    """
    pairs = facts.where(F.col("country").isNotNull()).select("country", "genre_name").distinct()
    return pairs.groupBy("country").agg(F.count("genre_name").cast("double").alias("distinct_genres"))


def approx_track_length_quantiles(track_rows: DataFrame, stg_albums: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile track length per release type.

    Tracks are distinct saved rows with a readable length; an album's type is
    taken from the album file (one type per album id).
    """
    seconds = distinct_tracks(track_rows).select("source_album_id", duration_seconds(F.col("track_length")).alias("s"))
    timed = seconds.where(F.col("s").isNotNull())
    types = stg_albums.groupBy("source_album_id").agg(F.min("album_type").alias("album_type"))
    rows = timed.join(types, "source_album_id")
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("album_type").agg(F.count(F.lit(1)).alias("tracks"), q.alias("_q"))
    return agg.select(
        "album_type",
        "tracks",
        F.col("_q")[0].cast("double").alias("p50_s"),
        F.col("_q")[1].cast("double").alias("p90_s"),
        F.col("_q")[2].cast("double").alias("p99_s"),
    )


def approx_genre_heavy_hitters(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Genres held by at least ``min_share`` of the tagged bands, with their
    band counts.

    The per-genre band counts are computed exactly: each genre's aggregation
    state is a single number that combines map-side, which is as cheap as a
    frequency sketch here and has no error. The cut-off compares against the
    number of tagged bands.
    """
    pairs = facts.select("band", "genre_name").distinct()
    counts = pairs.groupBy("genre_name").agg(F.count(F.lit(1)).alias("_bands"))
    tagged = pairs.agg(F.count_distinct("band")).scalar()
    return counts.where(F.col("_bands") >= F.lit(min_share) * tagged).select(
        "genre_name", F.col("_bands").cast("double").alias("est_bands")
    )


def similar_bands_by_genre(facts: DataFrame, min_jaccard: float = 0.8, min_genres: int = 4) -> DataFrame:
    """Band pairs whose genre sets have a Jaccard index of at least ``min_jaccard``.

    Bands are first grouped by their exact genre set (profile); candidates
    are searched among distinct profiles, so common profiles cost one row,
    not one row per band. Prefix filtering: with genres ordered from rarest
    to most common, two sets reaching the threshold must share a genre among
    the first ``n - ceil(min_jaccard * n) + 1`` of either set, so candidate
    profile pairs share a prefix genre (rare genres, so small groups) within
    the size bound ``|b| >= min_jaccard * |a|``. Each candidate's exact
    Jaccard index is checked, then the profile pairs are expanded to band
    pairs; bands with the same profile pair with each other at index 1. This
    finds every qualifying pair, and the band pairs produced are exactly the
    output. A profile's bands are split into blocks of about ``PROFILE_BLOCK``
    and paired block by block, so a profile that many bands share is spread
    over many tasks.
    """
    genres = facts.select("source_band_id", "genre_name").distinct()
    band_sets = genres.groupBy("source_band_id").agg(F.array_sort(F.collect_set("genre_name")).alias("profile"))
    band_sets = band_sets.where(F.size("profile") >= min_genres)
    profiles = band_sets.select("profile").distinct().select("profile", F.size("profile").alias("_n"))
    freq = genres.groupBy("genre_name").agg(F.count(F.lit(1)).alias("_freq"))
    members = profiles.select("profile", "_n", F.explode("profile").alias("genre_name")).join(freq, "genre_name")
    order = Window.partitionBy("profile").orderBy("_freq", "genre_name")
    # The small slack keeps float rounding from shortening a prefix.
    prefix_len = F.col("_n") - F.ceil(F.lit(min_jaccard) * F.col("_n") - F.lit(_SLACK)) + 1
    prefixes = members.select(
        "profile", "genre_name", "_n", F.row_number().over(order).alias("_pos"), prefix_len.alias("_plen")
    ).where(F.col("_pos") <= F.col("_plen"))
    a = prefixes.select(F.col("profile").alias("_pa"), "genre_name", F.col("_n").alias("_na"))
    b = prefixes.select(F.col("profile").alias("_pb"), "genre_name", F.col("_n").alias("_nb"))
    candidates = (
        a.join(b, "genre_name")
        .where(
            (F.col("_pa") < F.col("_pb"))
            & (F.col("_nb") >= F.lit(min_jaccard) * F.col("_na") - F.lit(_SLACK))
            & (F.col("_na") >= F.lit(min_jaccard) * F.col("_nb") - F.lit(_SLACK))
        )
        .select("_pa", "_pb")
        .distinct()
    )
    similar = candidates.select(
        "_pa", "_pb",
        (F.size(F.array_intersect("_pa", "_pb")) / F.size(F.array_union("_pa", "_pb"))).alias("jaccard"),
    ).where(F.col("jaccard") >= F.lit(min_jaccard))
    same = profiles.select(F.col("profile").alias("_pa"), F.col("profile").alias("_pb"), F.lit(1.0).alias("jaccard"))
    profile_pairs = similar.unionByName(same)
    blocks = band_sets.groupBy("profile").agg(F.ceil(F.count(F.lit(1)) / PROFILE_BLOCK).alias("_blocks"))
    in_blocks = band_sets.join(blocks, "profile").withColumn("_block", F.pmod(F.xxhash64("source_band_id"), "_blocks"))
    left = in_blocks.select(F.col("source_band_id").alias("_ba"), F.col("profile").alias("_pa"), F.col("_block").alias("_ka"))
    right = in_blocks.select(F.col("source_band_id").alias("_bb"), F.col("profile").alias("_pb"), F.col("_block").alias("_kb"))

    def numbered(profile: str, block: str) -> DataFrame:
        numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
        return blocks.select(F.col("profile").alias(profile), numbers.alias(block))

    block_pairs = profile_pairs.join(numbered("_pa", "_ka"), "_pa").join(numbered("_pb", "_kb"), "_pb")
    # A band has one profile, so each band pair comes from one profile pair;
    # within one profile only the ordered half is kept.
    pairs = block_pairs.join(left, ["_pa", "_ka"]).join(right, ["_pb", "_kb"]).where(
        (F.col("_pa") != F.col("_pb")) | (F.col("_ba") < F.col("_bb"))
    )
    return pairs.select(F.least("_ba", "_bb").alias("band_a"), F.greatest("_ba", "_bb").alias("band_b"), "jaccard")
