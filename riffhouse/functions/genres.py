"""Normalisation of free-text genre descriptions into genre tokens and phases.

A description such as ``Doom Metal (early, mid); Hard Rock (later)`` becomes
the rows doom@early, doom@mid and hard-rock@later. The steps run in a fixed
order, each as native column expressions (regular expressions, ``split``,
``transform``), so the whole normalisation runs inside the JVM, row by row,
without a shuffle:

1. split on commas that are not inside parentheses;
2. scrub: lower-case, delete zero-width spaces, repair a Cyrillic look-alike
   ``с``, separate ``word(`` into ``word (``, turn ``) `` and ``)/ `` into
   ``); `` and `` - `` into a space;
3. split on ``;`` into phase segments;
4. move a trailing parenthesis into phases (early, mid, later; other labels
   become NULL, a core genre);
5. rewrite phrases so that multi-word names stay whole;
6. expand fusions (``deathgrind``, ``...core``, ``...'n'roll``);
7. tokenise on `` with ``, `` and ``, ``/`` and spaces;
8. canonicalise tokens and drop stop tokens.

Java regular expressions are written with ``(?U)`` so that ``\\w``, ``\\s`` and
``\\b`` follow Unicode, and with ``(?d)`` where ``.`` and ``$`` must treat only
``\\n`` as a line end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Career phases recognised inside a trailing parenthesis.
PHASES = ["early", "mid", "later"]

# Words whose following space becomes a hyphen ("nu metal" -> "nu-metal").
# The rewrite is unanchored: any occurrence of the word and a space matches.
HYPHEN_PREFIXES = ["nu", "new", "hard", "free", "post"]

# Multi-word genre names joined with hyphens so that tokenising keeps them
# whole, applied in this order. Two spellings are deliberate: "a cappella"
# becomes "a-cappela", and only the misspelt "psychedellic rock" is joined.
HYPHENATED_PHRASES = [
    ("pop rock", "pop-rock"),
    ("trip hop", "trip-hop"),
    ("cloud rap", "cloud-rap"),
    ("a cappella", "a-cappela"),
    ("bossa nova", "bossa-nova"),
    ("spoken word", "spoken-word"),
    ("film score", "film-score"),
    ("world music", "world-music"),
    ("middle eastern", "middle-eastern"),
    ("ethnic music", "ethnic-music"),
    ("game music", "game-music"),
    ("drum and bass", "drum-and-bass"),
    ("psychedellic rock", "psychedellic-rock"),
    ("power electronics", "power-electronics"),
    ("neue deutsche härte", "neue-deutsche-härte"),
]

# Single tokens mapped to their closest canonical genre.
TOKEN_ALIASES = [
    ("post", "post-metal"),
    ("hard", "hard-rock"),
    ("soft", "soft-rock"),
    ("electronics", "power-electronics"),
    ("atmoshpheric", "atmospheric"),
    ("world", "world-music"),
]

# Tokens that carry no genre on their own and are dropped.
STOP_TOKENS = ["", "metal", "elements", "influences", "music"]

# Separators used to tokenise, applied one after the other; the order matters
# because " with " and " and " overlap in text such as "a and with b".
TOKEN_SEPARATORS = [" with ", " and ", "/", " "]

# Comma outside parentheses: not followed by a ")" (with no "(" before it)
# that is itself followed by a non-word character or the end.
_ITEM_SPLIT = r"(?U),(?![^(]*\)\B)"
# Trailing parenthesis holding the phases, leftmost and greedy.
_PHASE_SUFFIX = r"(?Ud) \((.+)\)$"
# Separators between phase labels: comma, slash and backslash.
_PHASE_SPLIT = r"[,/\\]"
# White space as stripped by the cleaning rules (Unicode white space and the
# four ASCII information separators).
_WS = r"[\s\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def split_genre_list(genre: Column) -> Column:
    """Step 1: the comma-separated items of a description (array)."""
    return F.split(genre, _ITEM_SPLIT)


def scrub_genre_text(item: Column) -> Column:
    """Step 2: lower-case and repair invisible and look-alike characters."""
    c = F.lower(item)
    c = F.replace(c, F.lit("​"), F.lit(""))
    c = F.replace(c, F.lit("с"), F.lit("c"))  # Cyrillic small es to Latin c
    c = F.regexp_replace(c, r"(?U)(\w)\(", "$1 (")
    c = F.regexp_replace(c, r"\)/? ", "); ")
    return F.replace(c, F.lit(" - "), F.lit(" "))


def split_phase_segments(item: Column) -> Column:
    """Step 3: the ``;``-separated segments of a scrubbed item (array)."""
    return F.split(item, ";")


def segment_phase_text(segment: Column) -> Column:
    """Step 4a: the inside of the trailing parenthesis, NULL when there is none."""
    inner = F.regexp_extract(segment, _PHASE_SUFFIX, 1)
    return F.when(inner != "", inner)


def segment_genre_text(segment: Column) -> Column:
    """Step 4b: the segment with every copy of its trailing parenthesis removed."""
    whole = F.regexp_extract(segment, r"(?Ud) \(.+\)$", 0)
    return F.when(whole == "", segment).otherwise(F.replace(segment, whole, F.lit("")))


def extract_phases(phase_text: Column) -> Column:
    """Step 4c: distinct phases of a parenthesis; unknown labels become NULL.

    A segment without a parenthesis has the single phase NULL (a core genre).
    """
    labels = F.transform(F.split(phase_text, _PHASE_SPLIT), strip_ws)
    phases = F.transform(labels, lambda p: F.when(p.isin(PHASES), p))
    return F.when(phase_text.isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(phases)
    )


def normalize_genre_phrases(text: Column) -> Column:
    """Step 5: ordered phrase rewrites that keep multi-word names whole."""
    c = strip_ws(text)
    c = F.regexp_replace(c, r" '?n'? ", "'n'")
    for word in HYPHEN_PREFIXES:
        c = F.replace(c, F.lit(f"{word} "), F.lit(f"{word}-"))
    c = F.replace(c, F.lit("jazzy"), F.lit("jazz"))
    for phrase, joined in HYPHENATED_PHRASES:
        c = F.replace(c, F.lit(phrase), F.lit(joined))
    return c


def expand_genre_fusions(text: Column) -> Column:
    """Step 6: expand fused genre names into their parts."""
    c = F.replace(text, F.lit("deathgrind"), F.lit("death grind"))
    c = F.regexp_replace(c, r"(?U)(\S+)core", "$1 hardcore")
    c = F.replace(c, F.lit("hard hardcore"), F.lit("hardcore"))
    return F.regexp_replace(c, r"(?U)(\S+)'n'roll", "$1 rock'n'roll")


def tokenize_genres(text: Column) -> Column:
    """Step 7: split on each separator in turn (array, repeats possible)."""
    parts = F.array(text)
    for sep in TOKEN_SEPARATORS:
        parts = F.flatten(F.transform(parts, _splitter(_literal_regex(sep))))
    return parts


def _splitter(pattern: str):
    return lambda p: F.split(p, pattern)


def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in TOKEN_ALIASES for x in pair])


def canonicalize_genre_tokens(tokens: Column) -> Column:
    """Step 8 over an array of tokens: strip, complete dangling hyphens, apply
    the aliases and drop stop tokens.

    Each step is its own ``transform`` pass, so every lambda reads its token
    once; chaining the steps inside one lambda would repeat the earlier steps'
    work for every later reference.
    """
    stripped = F.transform(tokens, strip_ws)
    completed = F.transform(stripped, lambda t: F.when(t.endswith("-"), F.concat(t, F.lit("metal"))).otherwise(t))
    aliased = F.transform(completed, lambda t: F.coalesce(F.element_at(_alias_map(), t), t))
    return F.filter(aliased, lambda t: ~t.isin(STOP_TOKENS))


def genre_tokens(text: Column) -> Column:
    """Steps 5 to 8: distinct canonical tokens of one phase segment (array)."""
    tokens = tokenize_genres(expand_genre_fusions(normalize_genre_phrases(text)))
    return F.array_distinct(canonicalize_genre_tokens(tokens))


def _literal_regex(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\/" else ch for ch in s)


def explode_genre_tokens(df: DataFrame, genre_col: str, keep: list[str]) -> DataFrame:
    """Rows ``keep + (genre_name, phase_name)`` for every token of ``genre_col``.

    A NULL description gives no rows; so does one whose tokens are all stop
    tokens. The result may hold repeats; callers deduplicate.
    """
    items = df.where(F.col(genre_col).isNotNull()).select(
        *keep, F.explode(split_genre_list(F.col(genre_col))).alias("_item")
    )
    segments = items.select(
        *keep, F.explode(split_phase_segments(scrub_genre_text(F.col("_item")))).alias("_seg")
    )
    phased = segments.select(
        *keep,
        segment_genre_text(F.col("_seg")).alias("_text"),
        F.explode(extract_phases(segment_phase_text(F.col("_seg")))).alias("phase_name"),
    )
    return phased.select(
        *keep,
        F.explode(genre_tokens(F.col("_text"))).alias("genre_name"),
        "phase_name",
    )
