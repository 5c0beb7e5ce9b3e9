"""Quality rules for documents, with cross-document line frequency.

A line that many different documents of one host share (menus, notices,
footers) is boilerplate: it is removed, and a document that consists mostly of
such lines is rejected. Documents are also rejected on their own figures: too
few words, or too much of the text inside repeated 8-word windows.

Everything is built-in column expressions, so it runs in the JVM. Line counts
are taken over distinct (host, text) pairs, so exact copies count once. Near
copies count each, and the lines they share may become boilerplate, but the
first of each group keeps its lines: pages that are mostly a common notice are
rejected but for one, and so are the near copies of an article.

Defined results: NULL text is empty, a NULL host is the host with an empty name, repeated rows
get equal verdicts, an empty table gives an empty result, extra columns are
ignored (``score``) or passed through (``apply_rules``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
BLANKS = r"[\x09-\x0D\x20]+"
SYMBOLS = r"[#*$%&|<>]"
#: Hashes that stand for a text when near copies are sought, and how many of them texts meet under.
SKETCH, MEETINGS = 16, 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    An expression named inside a lambda is evaluated again for every array
    element; binding it as a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def _doubled(hashes: Column, step: int) -> Column:
    """Hashes of windows twice as long, from those of ``step`` words."""
    return _let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))


def _window_hashes(words: Column) -> Column:
    """One hash per run of eight consecutive words, by doubling."""
    singles = F.transform(words, lambda w: F.xxhash64(w))
    return F.slice(_doubled(_doubled(_doubled(singles, 1), 2), 4), 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice in ``hashes``."""

    def starts(t: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(t, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(t, i + 1)["h"] == x["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(t, repeated), lambda x: x["i"]))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    widths = _let(
        _let(ordered, starts),
        lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))
        ),
    )
    return F.aggregate(widths, F.lit(0), lambda total, w: total + w)


def text_figures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (words inside 8-word windows found twice or more)."""

    def figures(words: Column) -> Column:
        repeats = _let(
            _window_hashes(words),
            lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(F.lit(0)),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeats.cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    dup_lines = _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
    return _let(
        _let(_words(text), figures),
        lambda f: F.struct(
            f["n_words"].alias("n_words"),
            f["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            dup_lines.cast("long").alias("n_dup_lines"),
            f["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def _line_key(line: Column) -> Column:
    """Hash of a line in lower case, with single blanks.

    Every digit counts as 0, so that notices with dates and page numbers are
    equal; where digits outnumber letters, as in table rows, they are the content
    and stay.
    """
    plain = F.trim(F.regexp_replace(F.lower(line), BLANKS, " "))
    masked = F.regexp_replace(plain, r"\d", "0")
    table_row = F.regexp_count(plain, F.lit(r"\d")) > F.regexp_count(plain, F.lit(r"\p{L}"))
    return F.xxhash64(F.when(plain.rlike(r"\d") & table_row, plain).otherwise(masked))


def _keyed(docs: DataFrame, *extra: Column) -> DataFrame:
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(
        F.coalesce(docs["source"], F.lit("")).alias("host"), F.xxhash64(text).alias("text_key"), text.alias("text"), *extra
    )


def _sketch(text: Column) -> Column:
    """The smallest hashes of the text's four-word windows: near copies share
    most of them."""

    def windows(words: Column) -> Column:
        hashes = _doubled(_doubled(F.transform(words, lambda w: F.xxhash64(w)), 1), 2)
        return F.slice(hashes, 1, F.greatest(F.size(words) - 3, F.lit(1)))

    return F.slice(F.sort_array(F.array_distinct(_let(_words(text), windows))), 1, SKETCH)


def first_copies(docs: DataFrame) -> DataFrame:
    """(host, text_key) of the texts that have near copies on their host and come
    first among them, so that one of each group can stay as it is.

    Texts meet under their smallest hashes, and each is compared with the first
    text under each of them, so a group of any size costs one comparison a hash.
    """
    texts = _keyed(docs).select("host", "text_key", _sketch(F.col("text")).alias("sketch"))
    texts = texts.groupBy("host", "text_key").agg(F.first("sketch").alias("sketch"))
    met = texts.withColumn("hash", F.explode(F.slice("sketch", 1, MEETINGS)))
    first = met.groupBy("host", "hash").agg(F.min(F.struct("text_key", "sketch")).alias("first"), F.count(F.lit(1)).alias("n"))
    pairs = met.join(first.where("n > 1").select("host", "hash", "first"), ["host", "hash"]).where("first.text_key < text_key")
    # Of the smallest hashes of both texts together, the share that both hold
    # estimates how much of all their windows they share.
    both = F.slice(F.sort_array(F.array_union("sketch", "first.sketch")), 1, SKETCH)
    shared = F.array_intersect(both, F.array_intersect("sketch", "first.sketch"))
    alike = pairs.where(5 * F.size(shared) >= 3 * F.size(both))
    places = F.array(F.struct(F.col("first.text_key").alias("text_key"), F.lit(False).alias("later")), F.struct("text_key", F.lit(True).alias("later")))
    roles = alike.select("host", F.explode(places).alias("place")).select("host", "place.*")
    return roles.groupBy("host", "text_key").agg(F.max("later").alias("later")).where("NOT later").select("host", "text_key")


def boilerplate(docs: DataFrame, max_docs: int = 10, max_percent: int = 5) -> DataFrame:
    """(host, text_key, keys, removed_words): the boilerplate lines of each text.

    A line of any length is boilerplate when more than ``max_docs`` different
    texts of its host hold it, and more than ``max_percent`` percent of them.
    The first of a group of near copies keeps its lines: an article that was
    copied often then stays once. ``docs`` has text and source.
    """
    lines = _keyed(docs).select("host", "text_key", F.explode(F.split("text", "\n")).alias("line"))
    lines = (
        lines.withColumn("n", F.size(_words(F.col("line"))))
        .where("n > 0")
        .groupBy("host", "text_key", _line_key(F.col("line")).alias("line_key"))
        .agg(F.sum("n").alias("n"))
    )
    common = lines.groupBy("host", "line_key").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") > max_docs)
    # Every copy of a text has added its words.
    copies = _keyed(docs).groupBy("host", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    hosts = copies.groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    common = common.join(hosts, "host").where(100 * F.col("docs") > max_percent * F.col("texts"))
    removed = (
        lines.join(common.select("host", "line_key"), ["host", "line_key"])
        .groupBy("host", "text_key")
        .agg(F.collect_list("line_key").alias("keys"), F.sum("n").alias("n"))
        .join(first_copies(docs), ["host", "text_key"], "left_anti")
    )
    return removed.join(copies, ["host", "text_key"]).select(
        "host", "text_key", "keys", (F.col("n") / F.col("copies")).cast("long").alias("removed_words")
    )


def _verdict(figures: Column, removed: Column, min_words: int, max_repeat: int, min_left: float) -> tuple[Column, Column]:
    failed = (figures["n_words"] < min_words) | (100 * figures["n_repeat_words"] > max_repeat * figures["n_words"])
    depleted = figures["n_words"] - F.coalesce(removed, F.lit(0)) < min_left * figures["n_words"]
    # One expression that needs both sides of the join: a plain conjunction would
    # be pushed below it in part, and the figures would be computed twice.
    return failed, ~F.greatest(failed, depleted)


def score(docs: DataFrame, min_words: int = 20, max_repeat: int = 30, min_left: float = 0.3, **line_limits: int) -> DataFrame:
    """One row per document: doc_id, its figures, n_removed_words, base_failed, kept.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat`` percent of them in repeated windows. ``kept`` is also false
    when less than ``min_left`` of the words remain without boilerplate lines.
    """
    figures = _keyed(docs, docs["doc_id"]).withColumn("f", text_figures(F.col("text"))).drop("text")
    joined = figures.join(boilerplate(docs, **line_limits), ["host", "text_key"], "left")
    failed, kept = _verdict(F.col("f"), F.col("removed_words"), min_words, max_repeat, min_left)
    return joined.select(
        "doc_id", "f.*", failed.alias("base_failed"), kept.alias("kept"),
        F.coalesce("removed_words", F.lit(0)).alias("n_removed_words"),
    )


def apply_rules(docs: DataFrame, min_words: int = 20, max_repeat: int = 30, min_left: float = 0.3, **line_limits: int) -> DataFrame:
    """The documents that ``score`` keeps, in the columns of ``docs``, without
    their boilerplate lines. ``n_chars`` is brought up to date."""
    whole = _keyed(docs, F.struct("*").alias("doc"))
    judged = whole.withColumn("f", text_figures(F.col("text"))).drop("text")
    joined = judged.join(boilerplate(docs, **line_limits), ["host", "text_key"], "left")
    _, kept = _verdict(F.col("f"), F.col("removed_words"), min_words, max_repeat, min_left)
    left = F.array_join(
        F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("keys", _line_key(line))), "\n"
    )
    text = F.when(F.col("keys").isNull(), F.col("doc.text")).otherwise(left)
    out = joined.where(kept).select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else out
