"""Benchmark decontamination with an FM-index per shard of training texts.

A benchmark item contaminates a document through its windows of ``WINDOW``
consecutive words (an item with fewer words is one window). Each shard of
training texts, a few hundred documents inside one task, gets an FM-index over
word numbers: a suffix array gives the Burrows-Wheeler transform, a wavelet
matrix answers its rank queries, and all windows are searched backwards at
once. Occurrences are located through sampled suffix positions and merged into
removal spans.

The index needs only words that some window holds, in runs at least as long as
the shortest window; other text cannot match and is left out. Documents never
move between machines. The benchmark travels to the tasks in blocks of at most
``BLOCK_CHARS`` characters, one pass over the documents for each, so its size
is not limited either.

Defined results: NULL texts have no words, NULL item ids mark words but are
not listed, repeated items count once, an empty benchmark leaves all clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

WINDOW = 13
BLOCK_CHARS = 32_000_000
SHARD_ROWS = 512
SAMPLE = 8
#: ASCII letters in lower case and digits are kept, other ASCII parts words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
#: The same words in a text, and what takes the place of removed ones.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
MARK = "[BENCHMARK]"
STATE = "array<struct<start:long,end:long>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Phrases:
    """The windows of a block of benchmark items, over numbered words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[i : i + window])].add(item)
        self.owners = [sorted(x for x in who if x is not None) for who in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        # Right-aligned, so that a column holds the words of one backward step.
        self.table = np.zeros((len(owners), window), np.int64)
        for row, w in zip(self.table, owners, strict=True):
            row[window - len(w) :] = w


class FMIndex:
    """FM-index of a sequence of symbols; symbol 0 separates runs."""

    def __init__(self, text: np.ndarray) -> None:
        n, gaps = len(text), text == 0
        # Separators differ, in order of position, so no match crosses one and
        # doubling ends once the longest repeated run is told apart.
        rank = np.where(gaps, np.cumsum(gaps), text + n)
        step = 1
        while True:
            following = np.concatenate((rank[step:], np.zeros(min(step, n), np.int64)))[:n]
            self.suffixes = np.lexsort((following, rank))
            pairs = rank[self.suffixes], following[self.suffixes]
            new = np.concatenate(([0], np.cumsum((np.diff(pairs[0]) != 0) | (np.diff(pairs[1]) != 0))))
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = new + 1
            if new[-1] == n - 1:
                break
            step *= 2
        last = text[self.suffixes - 1]
        # Walks stop before a separator, whose order a rank query cannot tell.
        self.sampled = (self.suffixes % SAMPLE == 0) | (last == 0)
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), int(n - ones.sum())))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))

    def before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the first suffix that starts with ``symbol`` and goes on
        like suffix ``row`` or a later one."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return self.first[symbol] + row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol before each suffix."""
        found = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = ones[row + 1] > ones[row]
            found |= up.astype(np.int64) << bit
            row = np.where(up, zeros + ones[row], row - ones[row])
        return found

    def search(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the right-aligned phrases."""
        phrase = np.arange(len(table))
        low, high = np.zeros(len(table), np.int64), np.full(len(table), len(self.suffixes))
        for column in range(table.shape[1] - 1, -1, -1):
            symbols = table[phrase, column]
            known = symbols < len(self.first) - 1
            phrase, low, high, symbols = phrase[known], low[known], high[known], symbols[known]
            more = symbols > 0
            low = np.where(more, self.before(symbols, low), low)
            high = np.where(more, self.before(symbols, high), high)
            phrase, low, high = phrase[low < high], low[low < high], high[low < high]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps, walking = np.zeros_like(rows), np.arange(len(rows))
        while len(walking := walking[~self.sampled[rows[walking]]]):
            rows[walking] = self.before(self.symbol(rows[walking]), rows[walking])
            steps[walking] += 1
        return np.repeat(phrase, counts), self.suffixes[rows] + steps


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find(texts: list[str | None], phrases: Phrases) -> tuple[list[int], dict[int, tuple[list, set]]]:
    """Word counts of a shard's texts, and by text number the merged word spans
    of benchmark windows and the items they belong to."""
    get = phrases.numbers.get
    parts, counts = [], []
    for text in texts:
        found = words(text)
        counts.append(len(found))
        parts.append(np.fromiter((get(w, 0) for w in found), np.int64, len(found)))
        parts.append(np.zeros(1, np.int64))
    hits: dict[int, tuple[list, set]] = defaultdict(lambda: ([], set()))
    if not len(phrases.table):
        return counts, hits
    shard = np.concatenate([np.zeros(1, np.int64), *parts])
    gaps = np.flatnonzero(shard == 0)
    long = np.diff(gaps) > phrases.lengths.min()
    keep = np.zeros(len(shard) + 1, np.int64)
    np.add.at(keep, gaps[:-1][long] + 1, 1)
    np.add.at(keep, gaps[1:][long] + 1, -1)
    places = np.flatnonzero(np.cumsum(keep[:-1]))
    if not len(places):
        return counts, hits
    starts = np.cumsum([1, *(c + 1 for c in counts)])
    phrase, at = FMIndex(shard[places]).search(phrases.table)
    where = places[at]
    for p, begin, doc in zip(phrase.tolist(), where.tolist(), (np.searchsorted(starts, where, "right") - 1).tolist(), strict=True):
        spans, items = hits[doc]
        begin -= int(starts[doc])
        spans.append((begin, begin + int(phrases.lengths[p])))
        items.update(phrases.owners[p])
    return counts, {doc: (merged(spans), items) for doc, (spans, items) in hits.items()}


def cut_out(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with the words of each [start, end) span replaced by a mark. The
    mark is a word, so that what it parts doesn't join to a new window."""
    found = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for start, end in spans:
        parts += [text[at : found[start][0]], MARK]
        at = found[end - 1][1]
    return "".join([*parts, text[at:]])


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // BLOCK_CHARS + 1
    for block in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()]


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (with text) plus n_words, spans, items and rest.

    ``spans`` are merged [start, end) ranges of word numbers inside benchmark
    windows; ``items`` the ids, as strings, of the items found; ``rest`` the text
    without those windows, NULL where there are none. Columns of
    ``docs`` with these names are replaced.
    """
    added = _parse_datatype_string(f"n_words long, spans {STATE}, items array<string>, rest string")
    own = [f for f in docs.schema.fields if f.name not in added.names]
    names = [f.name for f in own]
    out = docs.select(*(f"`{n}`" for n in names), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(STATE).alias("spans"), F.array().cast("array<string>").alias("items"), F.lit(None).cast("string").alias("rest"))
    schema = StructType([*own, *added.fields])
    for block in _blocks(benchmark):
        phrases = Phrases(block, window)

        def run(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, SHARD_ROWS):
                    batch = whole.slice(at, SHARD_ROWS)
                    texts = batch.column(names.index("text")).to_pylist()
                    counts, hits = find(texts, phrases)
                    spans, items, rest = (batch.column(len(names) + i).to_pylist() for i in (1, 2, 3))
                    for doc, (new, who) in hits.items():
                        joined = merged([*((s["start"], s["end"]) for s in spans[doc]), *new])
                        spans[doc] = [{"start": a, "end": b} for a, b in joined]
                        items[doc] = sorted(who.union(items[doc]))
                        rest[doc] = cut_out(texts[doc], joined)
                    columns = [pa.array(v, t) for v, t in zip((counts, spans, items, rest), batch.schema.types[len(names) :], strict=True)]
                    yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *columns], schema=batch.schema)

        out = out.mapInArrow(run, schema)
    return out


def judge(scanned: DataFrame, least: int = 20) -> DataFrame:
    """``scanned`` plus n_hit and contaminated: at least one word in
    ``least`` lies inside a benchmark window."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return scanned.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (least * F.col("n_hit") >= F.col("n_words")))


def remove(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, without the benchmark windows
    that some of them still hold. ``n_chars`` is brought up to date."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    clean = judge(scan(whole, benchmark)).where(~F.col("contaminated"))
    out = clean.select(F.col("doc").withField("text", F.coalesce("rest", "text")).alias("doc")).select("doc.*")
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else out
