"""SimHash near-duplicate groups, with pigeonring filtering.

A text's fingerprint has one bit per bit position of its shingle hashes: 1
where more than half of the hashes have a 1. Two texts are linked when their
fingerprints differ in at most ``MAX_BITS`` bits, and groups are the connected
components of those links.

Candidates come from the pigeonring rule. The 64 bits form a ring of
``MAX_BITS + 1`` segments. If two fingerprints differ in at most ``MAX_BITS``
bits, some segment starts a chain whose summed differences stay within the
proportional budget at every length: 0 after one segment, 1 after two, 2 after
three and so on. Fingerprints therefore meet under keys made of one exact
segment and the next one with a single bit left out; the rest of the chain is
checked before the full distance.

Only distinct fingerprints are compared, so exact copies cost nothing. A key
shared by a large cluster of near copies never yields all its pairs: each
fingerprint is reached once from the ones already reached. Keys shared by more
than ``dense`` fingerprints skip that search and meet at midpoints instead:
two fingerprints at most four bits apart share a value at most two bits from
each, so linking every fingerprint to the smallest one around each such value
joins the same groups with a plain aggregation.

Defined results: NULL and wordless texts have fingerprint zero, rows with
equal text have equal fingerprints, a NULL doc_id joins its group but never
names it (a group of only NULLs has a NULL name), an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffhouse.llm.batches import map_texts
from riffhouse.operators.graphs import connected_components
from riffhouse.session import checkpoint_dir

SHINGLE = 4
MAX_BITS = 4
WIDTHS = (13, 13, 13, 13, 12)
STARTS = (0, 13, 26, 39, 52)


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = list(zip(starts[: max(1, len(words) - size + 1)].tolist(), ends[min(size, len(words)) - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at : at + (1 << 16)]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``docs`` with its text replaced by the fingerprint ``fp`` (long)."""
    return map_texts(docs, "text", "fp long", lambda texts: [(fingerprint(t, size),) for t in texts])


def _ring_keys() -> list:
    """Key columns: one exact segment, then the next with one bit left out."""
    keys = []
    for i, (start, width) in enumerate(zip(STARTS, WIDTHS, strict=True)):
        j = (i + 1) % len(WIDTHS)
        segment = ((1 << width) - 1) << start
        for bit in range(WIDTHS[j]):
            mask = segment | (((1 << WIDTHS[j]) - 1) << STARTS[j]) & ~(1 << (STARTS[j] + bit))
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(i * 16 + bit).cast("short").alias("kind"), F.col("fp").bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return keys


def _within(one: np.uint64, others: np.ndarray, start: int) -> np.ndarray:
    """Which ``others`` pass every chain budget from segment ``start`` on; the
    last budget is the full distance."""
    differ = others ^ one
    total, passed = np.zeros(len(others), np.int64), np.ones(len(others), bool)
    for step in range(len(WIDTHS)):
        j = (start + step) % len(WIDTHS)
        segment = np.uint64(((1 << WIDTHS[j]) - 1) << STARTS[j])
        total += np.bitwise_count(differ & segment)
        passed &= total <= (step + 1) * MAX_BITS // len(WIDTHS)
    return passed


def _links(kind: int, members: np.ndarray) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among the fingerprints of one key."""
    left = members
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        root = front[0]
        while front and len(left):
            near = _within(front.pop(), left, kind // 16)
            if near.any():
                found = left[near]
                left = left[~near]
                front.extend(found)
                for x in found.view(np.int64).tolist():
                    yield int(root.view(np.int64)), x


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows (kind, bits, fp) sorted by kind and bits."""
    rows = np.empty((3, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.hstack((rows, [c.to_numpy(zero_copy_only=False) for c in batch.columns]))
        cuts = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0)) + 1
        ends = cuts.tolist() if batch is not None else [*cuts.tolist(), rows.shape[1]]  # the last key may go on
        found = []
        for start, end in pairwise([0, *ends]):
            if end - start > 1:
                found.extend(_links(int(rows[0, start]), rows[2, start:end].view(np.uint64)))
        rows = rows[:, ends[-1] :] if ends else rows
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["src", "dst"])


def _midpoint_links(fps: DataFrame) -> DataFrame:
    """Links through every value at most two bits from a fingerprint."""
    masks = [0, *(1 << b for b in range(64)), *((1 << a) | (1 << b) for a, b in combinations(range(64), 2))]
    flips = F.lit([m - (1 << 64) if m >> 63 else m for m in masks])
    met = fps.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("mid"))
    lowest = met.groupBy("mid").agg(F.min("fp").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return met.join(lowest, "mid").where("fp != dst").select(F.col("fp").alias("src"), "dst").distinct()


def links(fps: DataFrame, dense: int = 20_000) -> DataFrame:
    """(src, dst): enough links between the distinct values of ``fp`` to
    connect every two that differ in at most ``MAX_BITS`` bits."""
    # Few bytes become many rows here, so they are spread by number of tasks and not by size.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fps.select("fp").distinct().repartition(tasks)
    keyed = spread.select("fp", F.explode(F.array(*_ring_keys())).alias("key")).select("key.*", "fp")
    sizes = keyed.groupBy("kind", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["kind", "bits"])
    searched = (
        shared.where(F.col("n") <= dense).select("kind", "bits", "fp")
        .repartition("kind", "bits").sortWithinPartitions("kind", "bits")
        .mapInArrow(_search, "src long, dst long")
    )
    return searched.unionByName(_midpoint_links(shared.where(F.col("n") > dense).select("fp").distinct()))


def groups(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """The columns of ``docs`` but its text, with fp, component and component_id.

    ``component_id`` is the smallest doc_id reachable over links, ``component``
    the smallest fingerprint. The fingerprints are written to the checkpoint
    folder once, because reading the texts is the costly part.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs, size).checkpoint()
    lowest = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    found = links(lowest).checkpoint()
    members = connected_components(found.select(F.explode(F.array("src", "dst")).alias("id")), found)
    placed = lowest.join(members.withColumnRenamed("id", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(placed.select("fp", "component").join(names, "component"), "fp")


def keep_one(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` that stand for their group: the smallest doc_id,
    and of different texts sharing it the smallest text hash. Equal rows stay
    once. Columns are those of ``docs``."""
    row = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("row_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")]
    grouped = groups(docs.select("doc_id", "text", *row), size)
    first = grouped.groupBy("component").agg(F.min(F.struct("row_id", "text_key")).alias("row")).select("row.*")
    whole = docs.select(F.struct("*").alias("doc"), *row)
    return whole.join(first, ["row_id", "text_key"]).dropDuplicates(["row_id", "text_key"]).select("doc.*")
