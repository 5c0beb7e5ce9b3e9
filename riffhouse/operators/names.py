"""Band names that are probably misspellings of each other.

Two names are ``d`` edits apart if ``d`` characters must be inserted, deleted or
replaced to turn one into the other. Names up to two edits apart become equal
once at most two characters are deleted from each, so names meet under all such
shortened forms. A long name has very many of them. It is cut into three parts
instead: one part of the shorter name lies unchanged in the longer one, at most
two characters away from its place. Either way only pairs that meet are
compared, and every pair within the distance meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffhouse.functions.genres import strip_ws

#: Characters up to which names meet under shortened forms.
SHORT = 32
#: A pair may be one edit apart for this many characters of its shorter name.
CHARS_PER_EDIT = 5


def band_names(bands: DataFrame) -> DataFrame:
    """(name_key, bands): names in lower case without surrounding white space,
    and the number of bands with each."""
    names = bands.select(F.lower(strip_ws(F.col("band_name"))).alias("name_key"), "source_band_id")
    return names.groupBy("name_key").agg(F.count_distinct("source_band_id").alias("bands"))


def _without(text: Column, at: Column) -> Column:
    """``text`` without the character at ``at`` (from 1)."""
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def _shortened(names: DataFrame, edits: int) -> DataFrame:
    """(name, bands, key): each name with all its forms that lack up to ``edits``
    characters, or fewer where the name allows fewer edits."""
    latest = names.select("name", "bands", F.col("name").alias("key"), F.lit(1).alias("at"))
    forms = latest
    for edit in range(1, edits + 1):
        # Characters are deleted from left to right, so each choice comes up once.
        places = latest.where(F.length("name") >= CHARS_PER_EDIT * edit).select("name", "bands", "key", F.explode(F.sequence("at", F.length("key"))).alias("at"))
        latest = places.select("name", "bands", _without(F.col("key"), F.col("at")).alias("key"), "at")
        forms = forms.unionByName(latest)
        latest = latest.where(F.col("at") <= F.length("key"))
    return forms.drop("at")


def _part(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and size of a part of a name of ``length`` characters."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    return start + 1, F.floor(length * (number + 1) / (edits + 1)).cast("int") - start


def _parts(name: Column, edits: int) -> Column:
    """The parts of ``name`` with its length and their numbers."""
    parts = []
    for number in range(edits + 1):
        start, size = _part(F.length(name), number, edits)
        parts.append(F.struct(F.length(name).alias("length"), F.lit(number).alias("number"), F.substring(name, start, size).alias("text")))
    return F.array(*parts)


def _places(name: Column, edits: int) -> Column:
    """What the parts of a name that is up to ``edits`` characters shorter could be in ``name``."""
    places = []
    for shorter in range(edits + 1):
        length = F.length(name) - shorter
        for number in range(edits + 1):
            start, size = _part(length, number, edits)
            places += [F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring(name, F.greatest(start + shift, F.lit(1)), size).alias("text"))
                       for shift in range(-edits, edits + 1)]
    return F.array_distinct(F.array(*places))


def misspelt_names(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """(rare_name, common_name, distance, rare_bands, common_bands): pairs of
    names at most ``max_distance`` edits apart, and one edit at most for every
    five characters of the shorter name.

    ``names`` comes from ``band_names``. The rare name has fewer bands, or comes
    first in code-point order.
    """
    long_enough = names.where(F.length("name_key") >= CHARS_PER_EDIT).select(F.col("name_key").alias("name"), "bands")
    renamed = {"name": "other", "bands": "other_bands"}
    forms = _shortened(long_enough.where(F.length("name") <= SHORT), max_distance)
    pairs = forms.join(forms.withColumnsRenamed(renamed), "key").where("name < other")
    # A pair with one name beyond SHORT meets by parts; the other name may be shorter by the distance.
    parts = long_enough.where(F.length("name") > SHORT - max_distance).withColumn("key", F.explode(_parts(F.col("name"), max_distance)))
    places = long_enough.where(F.length("name") > SHORT).withColumn("key", F.explode(_places(F.col("name"), max_distance)))
    met = parts.join(places.withColumnsRenamed(renamed), "key")
    shorter_first = (F.length("name") < F.length("other")) | (F.length("name") == F.length("other")) & (F.col("name") < F.col("other"))
    pairs = pairs.drop("key").unionByName(met.where(shorter_first).drop("key"))
    distance = F.levenshtein("name", "other", max_distance)
    close = pairs.distinct().withColumn("distance", distance).where(
        (F.col("distance") > 0) & (CHARS_PER_EDIT * F.col("distance") <= F.least(F.length("name"), F.length("other")))
    )
    first = (F.col("bands") < F.col("other_bands")) | (F.col("bands") == F.col("other_bands")) & (F.col("name") < F.col("other"))
    return close.select(
        F.when(first, F.col("name")).otherwise(F.col("other")).alias("rare_name"), F.when(first, F.col("other")).otherwise(F.col("name")).alias("common_name"),
        "distance", F.least("bands", "other_bands").alias("rare_bands"), F.greatest("bands", "other_bands").alias("common_bands"),
    )
