"""Removal of repeated passages with a run-length index.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

Equal strings have to meet before they can be compared, without moving the
whole corpus to one place. Every string of ``LENGTH`` bytes names its least
``GRAM``-byte gram (by hash) as anchor, so equal strings name equal anchors and
neighbouring strings mostly share one. Only anchors that occur twice matter;
the text around them is sent to the task that looks after the anchor. There,
the pieces are joined in document order and indexed: a suffix array gives the
Burrows-Wheeler transform, and only the suffixes at the ends of its runs are
sampled. Matching statistics, the length each position has in common with its
neighbour in suffix order, then stream over the text from those samples alone,
which are few where the text repeats itself.

Large groups stay spread out. Exact copies are judged by their first document.
Equal pieces of one batch are reduced to the first before they are sent. An
anchor in more than ``crowd`` places, such as the end of a common line with
different text after it, is divided further: strings meet under a hash of all
but three of their bytes.

Defined results: NULL text is empty; a NULL doc_id counts as the largest;
different texts with one doc_id are ordered by a hash of the text; rows with
equal id and text are one document and get equal results; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 100
GRAM = 32
STEP = 4
BLOCK = 1 << 20
INDEX_BYTES = 400_000
LAST_ID = (1 << 63) - 1


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of every gram, by doubling."""
    total, factor = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    for step in (1, 2, 4, 8, 16):
        total = total[:-step] * np.uint64(factor) + total[step:]
        factor = factor * factor % (1 << 64)
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def anchor_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(hash, place, first, last) of the anchors of a text, block by block:
    strings that start at ``first`` to ``last`` have the anchor at ``place``."""
    width = LENGTH - GRAM + 1
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        hashes = gram_hashes(np.frombuffer(text[at : at + BLOCK + LENGTH - 1], np.uint8))
        least, place, span = hashes, np.arange(len(hashes)), 1
        while span < width:
            step = min(span, width - span)
            later = least[step:] < least[: len(least) - step]
            place = np.where(later, place[step:], place[: len(place) - step])
            least = np.minimum(least[step:], least[: len(least) - step])
            span += step
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        ends = np.append(starts[1:], len(place)) - 1
        yield least[starts].view(np.int64), place[starts] + at, starts + at, ends + at


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, texts): the anchors of a batch of texts, each with the keys of
    the texts that hold it, once for every place."""
    for batch in batches:
        hashes, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
            for found, *_ in anchor_runs(text.as_py().encode("utf-8", "surrogatepass")):
                hashes.append(found)
                owners.append(np.full(len(found), key, np.int64))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        starts = np.flatnonzero(np.concatenate((hashes[:1] == hashes[:1], hashes[1:] != hashes[:-1])))
        texts = pa.ListArray.from_arrays(pa.array(np.append(starts, len(hashes)), pa.int32()), pa.array(owners))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[starts]), texts], names=["anchor", "texts"])


def _cut(text: bytes, wanted: dict[int, bool]) -> Iterator[tuple[int, int, bytes]]:
    """(meeting key, start, piece): the text around the wanted anchors. Pieces
    of crowded anchors hold at most ``STEP`` strings, which share all but
    ``STEP - 1`` bytes, and meet under a hash of those."""
    asked = np.fromiter(wanted, np.int64, len(wanted))
    for hashes, places, firsts, lasts in anchor_runs(text):
        for i in np.flatnonzero(np.isin(hashes, asked)).tolist():
            anchor, place, first, last = int(hashes[i]), int(places[i]), int(firsts[i]), int(lasts[i])
            if not wanted[anchor]:
                yield anchor, first, text[first : last + LENGTH]
                continue
            while first <= last:
                group = (place - first) // STEP
                end = min(last, place - group * STEP)
                core = text[place - group * STEP : place - group * STEP - STEP + 1 + LENGTH]
                yield int.from_bytes(hashlib.blake2b(core, digest_size=8, salt=bytes([group])).digest(), "little", signed=True), first, text[first : end + LENGTH]
                first = end + 1


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces to compare (meet, id, key, start, piece), and ranges that an equal
    piece of the same batch already decides (no piece; they meet anywhere)."""
    for batch in batches:
        rows, first = [], {}
        texts = sorted(zip(batch["id"].to_pylist(), batch["key"].to_pylist(), range(batch.num_rows), strict=True))
        for number, key, row in texts:
            wanted = {w["anchor"]: w["crowded"] for w in batch["wanted"][row].as_py()}
            for meet, start, piece in _cut(batch["text"][row].as_py().encode("utf-8", "surrogatepass"), wanted):
                if first.setdefault((meet, piece), (key, start)) == (key, start):
                    rows.append((meet, number, key, start, len(piece), piece))
                else:
                    rows.append((key, number, key, start, len(piece), None))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.binary()], strict=True)], names=["meet", "id", "key", "start", "size", "piece"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of pieces in order. Each piece ends with a 0; equal ends of
    pieces are ordered by position."""
    n = len(text)
    ends = np.flatnonzero(text == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n) + 1
    codes, step = np.cumsum(np.bincount(text) > 0)[text] - 1, 1
    while True:
        # As many ranks of following stretches as fit make up the next sort key.
        bits, key = max(1, int(codes.max()).bit_length()), np.zeros(n, np.int64)
        for ahead in range(0, 63 // bits * step, step):
            key <<= bits
            if ahead < n:
                key[: n - ahead] |= np.where(left[: n - ahead] > ahead, codes[ahead:], 0)
        step *= 63 // bits
        last = step >= left.max()
        order = np.argsort(key, kind="stable" if last else "quicksort")
        key = key[order]
        codes[order] = np.cumsum(np.concatenate(([1], key[1:] != key[:-1])))
        if last or codes[order[-1]] == n:
            return order


def repeated(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` symbols from each position on also occur further
    left. Pieces end with a 0, which no match crosses."""
    order = suffix_order(text)
    before = text[order - 1]
    # A run of the transform goes on while the symbol before the suffixes stays
    # the same. Suffixes within a run keep their neighbour one symbol further
    # on, so the first suffixes of the runs are samples enough.
    heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    places, others = order[heads], order[heads - 1]
    common, going = np.zeros(len(heads), np.int64), np.arange(len(heads))
    while len(going):
        one = text[places[going] + common[going]]
        going = going[(one == text[others[going] + common[going]]) & (one != 0)]
        common[going] += 1
    # Matching statistics: one symbol less with every step from a sample on.
    reach = np.zeros(len(text), np.int64)
    reach[places] = places + common
    reach[order[0]] = order[0]
    sampled = np.zeros(len(text), np.int64)
    sampled[places], sampled[order[0]] = places, order[0]
    matching = reach[np.maximum.accumulate(sampled)] - np.arange(len(text))
    # Suffixes that share ``length`` symbols are neighbours in suffix order.
    alone = matching[order] < length
    alone[0] = True
    earliest = np.minimum.reduceat(order, np.flatnonzero(alone))[np.cumsum(alone) - 1]
    found = np.zeros(len(text), bool)
    found[order] = earliest < order
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, start, size) of repeated ranges, from pieces sorted by where they meet."""

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        seen, firsts, out = set(), [], []
        for meet, _, key, start, size, piece in sorted(rows, key=itemgetter(1, 2, 3)):
            if piece is None or piece in seen:
                out.append((key, start, size))
            else:
                seen.add(piece)
                firsts.append((key, start, size, piece, meet))
        # Strings of one piece have one anchor at different distances, so they
        # differ; a piece that met no other has nothing to be compared with.
        met = Counter(f[4] for f in firsts)
        kept = [f for f in firsts if met[f[4]] > 1]
        ends = np.cumsum([len(k[3]) + 1 for k in kept], dtype=np.int64)
        text = np.frombuffer(b"\0".join([*(k[3] for k in kept), b""]), np.uint8).astype(np.int64) + 1
        text[ends - 1] = 0
        marks = repeated(text) if kept else np.zeros(0, bool)
        edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
        owners = np.searchsorted(ends, edges[::2], "right")
        for start, end, owner in zip(edges[::2].tolist(), edges[1::2].tolist(), owners.tolist(), strict=True):
            key, at, size, *_ = kept[owner]
            out.append((key, at + start - int(ends[owner]) + size + 1, end - start + LENGTH - 1))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else ((), (), ()))], names=["key", "start", "size"])

    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held >= INDEX_BYTES and row[0] != rows[-1][0]:
                yield judged(rows)
                rows, held = [], 0
            rows.append(row)
            held += row[4]
    if rows:
        yield judged(rows)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated ranges."""
    for batch in batches:
        rows = []
        for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
            data = text.as_py().encode("utf-8", "surrogatepass")
            parts, at, removed, spans = [], 0, 0, 0
            for start, end in sorted((r["start"], r["start"] + r["size"]) for r in ranges.as_py() or []):
                if start > at or not spans:
                    parts.append(data[at:start])
                    spans += 1
                    at = start
                removed += max(0, end - at)
                at = max(at, end)
            rows.append((len(data), removed, spans, b"".join([*parts, data[at:]])))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch["text_key"], batch["id"], *columns], names=["text_key", "id", "n_bytes", "n_removed", "n_spans", "kept"])


def distinct_kept(docs: DataFrame, crowd: int = 20_000) -> DataFrame:
    """(text_key, id, n_bytes, n_removed, n_spans, kept) of every distinct text
    in its first document; ``kept`` is binary, as a cut may split a character."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    firsts = rows.groupBy("text_key").agg(F.min("id").alias("id"))
    key = F.xxhash64("text_key", "id").alias("key")
    # Texts cross the network once: the three uses below read the same exchange.
    texts = rows.select(key, "id", "text_key", "text").join(firsts.select(key), "key", "left_semi").dropDuplicates(["key"])
    anchors = texts.mapInArrow(_anchors, "anchor long, texts array<long>")
    places = F.sum(F.size("texts")).over(Window.partitionBy("anchor"))
    shared = anchors.withColumn("places", places).where("places > 1").select(F.explode(F.array_distinct("texts")).alias("key"), "anchor", (F.col("places") > crowd).alias("crowded"))
    wanted = shared.groupBy("key").agg(F.collect_list(F.struct("anchor", "crowded")).alias("wanted"))
    pieces = texts.join(wanted, "key").mapInArrow(_pieces, "meet long, id long, key long, start long, size long, piece binary")
    meeting = pieces.repartition("meet").sortWithinPartitions("meet")
    ranges = meeting.mapInArrow(_compare, "key long, start long, size long").groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    return texts.join(ranges, "key", "left").mapInArrow(_kept, "text_key long, id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, output: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` for every row of ``docs``.

    ``kept`` is what ``output`` makes of the remaining bytes, for example a
    digest. All but the first of several exact copies are repeats throughout.
    """
    kept = distinct_kept(docs).withColumn("kept", output(F.col("kept")))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("row_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    copy = (F.col("row_id") != F.col("id")) & (F.col("n_bytes") >= LENGTH)
    return rows.join(kept, "text_key").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, F.lit(1).cast("long")).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(copy, output(F.lit(b""))).otherwise(F.col("kept")).alias("kept"),
    )
