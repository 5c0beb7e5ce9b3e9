"""Staging: typed, deduplicated and numbered copies of the crawl files, the
country and genre dimensions, the band-genre bridge and its pair tables, and
the key checks over them.

Row ids are dense from 0 in a stated total order (NULLs first, strings by
code point), so that a rerun on the same input produces identical tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffhouse.functions.genres import explode_genre_tokens
from riffhouse.functions.ids import assign_row_ids
from riffhouse.functions.text import is_bad_int32, parse_int32_col

STG_BAND_COLUMNS = ["source_band_id", "band_name", "genre", "country", "band_status", "band_url"]
STG_ALBUM_ORDER = [
    "source_album_id", "source_band_id", "band_name", "album_name",
    "album_type", "year", "review", "album_url",
]
STG_ALBUM_COLUMNS = [
    "source_band_id", "band_name", "source_album_id", "album_name",
    "album_type", "year", "review", "album_url",
]
STG_TRACK_ORDER = [
    "source_album_id", "source_band_id", "track_number", "band_name",
    "album_name", "album_url", "track_name", "track_length",
]
STG_TRACK_COLUMNS = [
    "source_band_id", "band_name", "source_album_id", "album_name",
    "album_url", "track_name", "track_number", "track_length",
]


def typed_bands(band_rows: DataFrame) -> DataFrame:
    """Distinct band rows with staging column names, not numbered."""
    return band_rows.select(
        "source_band_id",
        F.col("name").alias("band_name"),
        "genre",
        "country",
        F.col("status").alias("band_status"),
        F.col("url").alias("band_url"),
    ).distinct()


def stage_bands(band_rows: DataFrame) -> DataFrame:
    """Distinct band rows, renamed, numbered from 0 by all columns."""
    return assign_row_ids(typed_bands(band_rows), STG_BAND_COLUMNS, "stg_band_id")


def typed_albums(album_rows: DataFrame) -> DataFrame:
    """Distinct album rows with an integer year, not numbered."""
    return album_rows.select(
        "source_band_id", "band_name", "source_album_id", "album_name", "album_type",
        parse_int32_col("year").alias("year"), "review", "album_url",
    ).distinct()


def stage_albums(album_rows: DataFrame) -> DataFrame:
    """Distinct album rows with an integer year; a split album stays one row
    per band."""
    numbered = assign_row_ids(typed_albums(album_rows), STG_ALBUM_ORDER, "stg_album_id")
    return numbered.select("stg_album_id", *STG_ALBUM_COLUMNS)


def typed_tracks(track_rows: DataFrame) -> DataFrame:
    """Every track row with an integer track number, repeats kept, not numbered.

    A row whose number is present but not a 32-bit integer goes to
    ``staging_rejects`` instead.
    """
    return track_rows.where(~is_bad_int32("track_number")).select(
        "source_band_id", "band_name", "source_album_id", "album_name", "album_url",
        "track_name", parse_int32_col("track_number").alias("track_number"), "track_length",
    )


def stage_tracks(track_rows: DataFrame) -> DataFrame:
    """The rows of ``typed_tracks``, numbered."""
    numbered = assign_row_ids(typed_tracks(track_rows), STG_TRACK_ORDER, "stg_track_id")
    return numbered.select("stg_track_id", *STG_TRACK_COLUMNS)


def staging_rejects(track_rows: DataFrame) -> DataFrame:
    """Track rows whose track number fails its integer cast, with the reason."""
    return track_rows.where(is_bad_int32("track_number")).select(
        F.lit("tracks").alias("source_table"),
        F.lit("bad track_number").alias("reason"),
        F.col("track_number").alias("raw_value"),
        "source_band_id",
        "source_album_id",
        "album_url",
    )


def country_dim(stg_bands: DataFrame) -> DataFrame:
    """Distinct non-NULL staged countries, numbered from 0 in code-point order."""
    names = stg_bands.where(F.col("country").isNotNull()).select(
        F.col("country").alias("country_name")
    ).distinct()
    return assign_row_ids(names, ["country_name"], "stg_country_id")


def genre_token_map(band_rows: DataFrame) -> DataFrame:
    """Each distinct raw description with its normalised tokens and phases."""
    raw = band_rows.where(F.col("genre").isNotNull()).select(F.col("genre").alias("raw_genre")).distinct()
    return explode_genre_tokens(raw, "raw_genre", ["raw_genre"]).distinct()


def band_identity(*cols: str) -> Column:
    """A narrow identity of a distinct staged band row: its band id and two
    independent hashes (64 and 32 bits) of all its columns.

    Two different rows share an identity only if they have the same band id
    and both hashes collide, about one chance in 2**96 for each pair of rows
    under one band id, so it stands in for the numbered staging id without
    numbering and without carrying the row's text through every shuffle.
    """
    # Spark's hashes skip NULL inputs; a NULL flag per column keeps rows that
    # differ only in which column is NULL apart.
    parts = [p for c in cols for p in (F.col(c), F.col(c).isNull())]
    return F.struct(F.col("source_band_id").alias("id"), F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def genre_facts(bands: DataFrame) -> DataFrame:
    """(band, source_band_id, band_name, country, genre_name, phase_name), distinct.

    ``band`` identifies the staged band row (``band_identity``): the same
    grouping as a staging band id, without numbering the rows. Analyses that
    only count or join bands use this table and skip the ordering and
    checkpoint of the id assignment.
    """
    keyed = bands.select(
        band_identity(*STG_BAND_COLUMNS).alias("band"), "source_band_id", "band_name", "country", "genre"
    )
    return explode_genre_tokens(keyed, "genre", ["band", "source_band_id", "band_name", "country"]).distinct()


def band_genre_bridge(stg_bands: DataFrame) -> DataFrame:
    """Band-to-(genre, phase) rows, deduplicated and numbered.

    The tokens are computed per band row with column expressions, so the
    normalisation needs no shuffle and no join on the (skew-prone) raw text;
    the only shuffle is the deduplication.
    """
    rows = explode_genre_tokens(stg_bands, "genre", ["stg_band_id"]).distinct()
    return assign_row_ids(rows, ["stg_band_id", "genre_name", "phase_name"], "stg_band_genre_id")


def genre_dim(bridge: DataFrame) -> DataFrame:
    """Distinct genre names of the bridge, numbered from 0 in code-point order."""
    names = bridge.select("genre_name").distinct()
    return assign_row_ids(names, ["genre_name"], "stg_genre_id")


def band_genres_view(bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """The bridge with the genre id of each genre name."""
    return bridge.join(genres, "genre_name").select(
        "stg_band_id", "stg_genre_id", "genre_name", "phase_name"
    )


def genre_phase_arrays(bridge: DataFrame) -> DataFrame:
    """Per band, core genres followed by the genres of each phase.

    A genre that is both core and phased appears twice; an empty list is an
    empty array.
    """

    def phase_list(phase: str):
        return F.array_sort(F.collect_set(F.when(F.col("phase_name") == phase, F.col("genre_name"))))

    grouped = bridge.groupBy("stg_band_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("phase_name").isNull(), F.col("genre_name")))).alias("_core"),
        phase_list("early").alias("_early"),
        phase_list("mid").alias("_mid"),
        phase_list("later").alias("_later"),
    )
    return grouped.select(
        "stg_band_id",
        F.concat("_core", "_early").alias("early_phase"),
        F.concat("_core", "_mid").alias("mid_phase"),
        F.concat("_core", "_later").alias("later_phase"),
    )


def _row_pairs(view: DataFrame) -> DataFrame:
    """Unordered pairs of two different bridge rows of one band.

    A self-join on the band id: every band's rows are bounded by the genre
    vocabulary times the three phases plus core, so a band never produces more
    than a bounded number of pairs, and the pairs are the output itself.
    """
    rows = view.select(
        "stg_band_id",
        "stg_genre_id",
        F.struct("genre_name", F.coalesce("phase_name", F.lit(""))).alias("_row"),
    )
    a = rows.alias("a")
    b = rows.alias("b")
    joined = a.join(b, (F.col("a.stg_band_id") == F.col("b.stg_band_id")) & (F.col("a._row") < F.col("b._row")))
    return joined.select(
        F.col("a.stg_band_id").alias("stg_band_id"),
        F.least("a.stg_genre_id", "b.stg_genre_id").alias("stg_genre_id"),
        F.greatest("a.stg_genre_id", "b.stg_genre_id").alias("related_stg_genre_id"),
    )


def genre_combinations(view: DataFrame) -> DataFrame:
    """All unordered pairs of a band's bridge rows, smaller genre id first."""
    pairs = _row_pairs(view)
    numbered = assign_row_ids(
        pairs, ["stg_band_id", "stg_genre_id", "related_stg_genre_id"], "stg_genre_combination_id"
    )
    return numbered.select("stg_genre_combination_id", "stg_genre_id", "related_stg_genre_id")


def genre_permutations(view: DataFrame) -> DataFrame:
    """All ordered pairs of a band's bridge rows: the combinations and their
    mirror images."""
    pairs = _row_pairs(view)
    mirrored = pairs.select(
        "stg_band_id",
        F.col("related_stg_genre_id").alias("stg_genre_id"),
        F.col("stg_genre_id").alias("related_stg_genre_id"),
    )
    both = pairs.unionByName(mirrored)
    numbered = assign_row_ids(
        both, ["stg_band_id", "stg_genre_id", "related_stg_genre_id"], "stg_genre_permutation_id"
    )
    return numbered.select("stg_genre_permutation_id", "stg_genre_id", "related_stg_genre_id")


def _violations(df: DataFrame, constraint: str, key) -> DataFrame:
    keys = [k if not isinstance(k, str) else F.col(k) for k in key]
    texts = [k.cast("string") for k in keys]
    with_key = df.select(F.array(*texts).alias("key_values"), *[t.isNull().alias(f"_n{i}") for i, t in enumerate(texts)])
    not_null = F.lit(True)
    for i in range(len(texts)):
        not_null = not_null & ~F.col(f"_n{i}")
    return (
        with_key.where(not_null)
        .groupBy("key_values")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(constraint).alias("constraint_name"), "key_values", "row_count")
    )


def _repeated_ids(df: DataFrame, constraint: str, id_col: str) -> DataFrame:
    """``_violations`` of one integer id, for ids that lie close together.

    Each block of 64 neighbouring ids has one bit per id. Where fewer bits are
    set than the block has rows, an id is repeated; only such blocks are grouped
    by id, so the groups held in memory are a small part of the rows.
    """
    block = F.shiftright(F.col(id_col), 6).alias("_block")
    bit = F.expr(f"shiftleft(1L, cast(`{id_col}` & 63 AS int))")
    repeated = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(block)
        .agg(F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_bits"))
        .where(F.bit_count("_bits") < F.col("_rows"))
        .select("_block")
    )
    suspects = df.select(id_col, block).join(F.broadcast(repeated), "_block", "left_semi")
    return _violations(suspects, constraint, [id_col])


def check_unique_keys(
    stg_albums: DataFrame,
    bridge: DataFrame,
    stg_bands: DataFrame,
    countries: DataFrame,
    stg_tracks: DataFrame,
    genres: DataFrame,
) -> DataFrame:
    """Every key value held by more than one row, for the eleven uniqueness
    rules of the staging tables. A key with a NULL part never collides."""
    checks = [
        _violations(stg_albums, "dk_albums", ["source_album_id", "source_band_id"]),
        _repeated_ids(stg_albums, "ix_albums_album_id", "stg_album_id"),
        _violations(
            bridge,
            "dk_band_genres",
            ["stg_band_id", F.left("genre_name", F.lit(40)), F.left("phase_name", F.lit(5))],
        ),
        _repeated_ids(bridge, "ix_band_genres_band_genre_id", "stg_band_genre_id"),
        _violations(stg_bands, "dk_bands", ["source_band_id"]),
        _repeated_ids(stg_bands, "ix_bands_band_id", "stg_band_id"),
        _violations(countries, "dk_countries", [F.left("country_name", F.lit(50))]),
        _repeated_ids(countries, "ix_countries_country_id", "stg_country_id"),
        _repeated_ids(stg_tracks, "ix_tracks_track_id", "stg_track_id"),
        _violations(genres, "dk_genres", [F.left("genre_name", F.lit(50))]),
        _repeated_ids(genres, "ix_genres_genre_id", "stg_genre_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
