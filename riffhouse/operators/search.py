"""A word index of song titles and ranked search in it.

The index has one row per word and song, dealt into folders by word, so that a
search reads only the folders of its words. Songs are ranked by how often they
hold the words, how rare the words are, and how short the titles are (BM25).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffhouse.functions.genres import strip_ws
from riffhouse.operators.analytics import title_words

BUCKETS = 64
SATURATION, LENGTH_SHARE = 1.2, 0.75
INDEX = "word string, song string, albums long, often long, length int, bucket int"
#: Scores closer than this count as equal.
TIE = 1e-6


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def songs(track_rows: DataFrame) -> DataFrame:
    """(song, albums, words): distinct titles in lower case without surrounding
    white space, the albums with each, and its words in order."""
    titles = track_rows.select(F.lower(strip_ws(F.col("track_name"))).alias("song"), "source_album_id", "track_name").where("song != ''")
    return titles.groupBy("song").agg(F.count_distinct("source_album_id").alias("albums"), title_words(F.min("track_name")).alias("words"))


def postings(found: DataFrame) -> DataFrame:
    """(bucket, word, song, albums, often, length) for every word of every song."""
    counted = found.select("song", "albums", F.size("words").alias("length"), F.explode("words").alias("word"))
    # A song's words lie in one task already, so nothing moves.
    per_word = counted.groupBy("song", "albums", "length", "word").agg(F.count(F.lit(1)).alias("often"))
    return per_word.select(bucket(F.col("word")).alias("bucket"), "word", "song", "albums", "often", "length")


def index_size(found: DataFrame) -> DataFrame:
    """One row with the number of songs and their average number of words."""
    return found.agg(F.count(F.lit(1)).alias("songs"), F.avg(F.size("words")).alias("average"))


def search(index: DataFrame, size: DataFrame, words: list[str], k: int) -> DataFrame:
    """(song, score, albums): the ``k`` best songs for ``words``, with all ties of the last."""
    wanted = sorted(set(words))
    rows = index.where(F.col("bucket").isin(_buckets(index, wanted)) & F.col("word").isin(wanted))
    totals = size.first()
    held = rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(totals["songs"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = F.lit(SATURATION) * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(totals["average"] or 1.0))
    part = rarity * (SATURATION + 1) * F.col("often") / (F.col("often") + length)
    # One row for each of the search's words.
    scored = rows.join(F.broadcast(held), "word").groupBy("song", "albums").agg(F.sum(part).alias("score"))
    last = scored.orderBy(F.desc("score")).limit(k).agg(F.min("score").alias("last"))
    return scored.join(F.broadcast(last), F.col("score") >= F.col("last") - TIE).select("song", "score", "albums")


def _buckets(index: DataFrame, words: list[str]) -> list[int]:
    """The folders that hold ``words``."""
    listed = index.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, words)).cast("array<string>")).alias("word"))
    return [r[0] for r in listed.select(bucket(F.col("word"))).distinct().collect()]
