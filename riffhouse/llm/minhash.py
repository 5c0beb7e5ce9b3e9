"""Near-duplicate groups by word shingles, through MinHash signatures.

Texts are linked when at least ``PERCENT`` percent of their shingles (runs of
``SHINGLE`` words, both texts together) are common to both; groups are the
connected components of those links. Only distinct shingle sets are compared,
so exact copies cost nothing.

A set's signature has 36 values of 16 bits, each the low bits of the set's
smallest hash under another hash function. Two sets with similarity s differ in
about 36 * (1 - s) values. The values form 9 chunks of 4, and if two signatures
differ in at most 17 places, some chunk differs in at most one. So sets meet
under keys made of a chunk with one value left out, which finds every pair up to
that distance, and pairs beyond it are dropped. At similarity 0.8 a pair is
farther apart once in 19,000 times, at 0.9 once in 700 million.

Sets that are near by signature form clusters. Within a cluster, links are
confirmed on the full sets. A cluster too large for one task is cut into blocks
that share some sets; what remains outside its largest group then goes into
every block, so that no two sets of different groups stay uncompared.

Defined results: texts without words and NULL texts have no shingles and are
linked with nothing, a text of fewer words is one shingle, a NULL doc_id joins
its group but names it only if all its ids are NULL, repeated rows are in one
group, an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffhouse.llm.batches import map_texts
from riffhouse.operators.graphs import connected_components
from riffhouse.session import checkpoint_dir

SHINGLE = 4
PERCENT = 80
CHUNKS, WIDTH = 9, 4
VALUES = CHUNKS * WIDTH
MOST_APART = 2 * CHUNKS - 1
#: Odd factors and offsets of the hash functions.
FACTORS, OFFSETS = (np.array([xxhash.xxh3_64_intdigest(bytes([kind, i])) | odd for i in range(VALUES)], np.uint64) for kind, odd in ((0, 1), (1, 0)))
#: Sets under one key from which on all are taken as near, without a look at their signatures.
CROWD = 20_000
#: Shingles that a block of a cluster holds.
BLOCK = 500_000


def shingles(text: str, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles as sorted 64-bit hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(size, len(words))
    runs = np.full(max(0, len(words) - length + 1) if length else 0, length, np.uint64)
    for i in range(length):
        runs = (runs ^ hashes[i : i + len(runs)]) * FACTORS[0]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(found: np.ndarray) -> bytes:
    lowest = [((found[at : at + 4096, None] ^ OFFSETS) * FACTORS).min(axis=0) for at in range(0, len(found), 4096)]
    return np.min(lowest, axis=0).astype("<u2").tobytes() if lowest else b""


def with_signature(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``docs`` with text replaced by n_shingles, set_key (a 128-bit hash of its
    shingles, NULL without any) and signature."""

    def run(texts: list[str]) -> list[tuple]:
        found = [shingles(t, size) for t in texts]
        return [(len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, signature(s)) for s in found]

    return map_texts(docs, "text", "n_shingles long, set_key binary, signature binary", run)


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a byte matrix as an Arrow column."""
    n, width = rows.shape
    offsets = np.arange(n + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, width: int, kind: str) -> np.ndarray:
    """A column of equally long binary values as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, id, near) from (id, signature): the keys that a set meets others
    under. ``near`` has a byte of each value, to compare signatures by."""
    for whole in batches:
        for at in range(0, whole.num_rows, 2048):
            batch = whole.slice(at, 2048)
            values = _matrix(batch.column(1), VALUES, "<u2").astype(np.int64)
            chunks = values.reshape(-1, CHUNKS, WIDTH)
            keys = np.empty((len(values), CHUNKS, WIDTH), np.int64)
            for out in range(WIDTH):
                keys[:, :, out] = np.arange(CHUNKS) * WIDTH + out
                for kept in range(WIDTH):
                    if kept != out:
                        keys[:, :, out] = keys[:, :, out] << 16 | chunks[:, :, kept]
            ids = np.repeat(batch.column(0).to_numpy(), VALUES)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids), _binary(np.repeat(values.astype(np.uint8), VALUES, axis=0))], names=["key", "id", "near"])


def _near(near: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (near != other).sum(axis=1) <= MOST_APART


def _spanning(ids: np.ndarray, near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever near signatures connect."""
    left = np.arange(len(ids))
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = [root]
        while front and len(left):
            close = _near(near[left], near[front.pop()])
            found, left = left[close], left[~close]
            front.extend(found.tolist())
            yield np.full(len(found), ids[root]), ids[found]


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(src, dst): links between near sets, from rows (key, id, near) sorted by key."""
    held = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, VALUES), np.uint8))
    crowded = None
    links: list[tuple[np.ndarray, np.ndarray]] = []

    def settle(keys: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        first = np.repeat(starts, sizes)
        rest = np.flatnonzero(first != np.arange(len(keys)))
        close = _near(near[rest], near[first[rest]])
        links.append((ids[first[rest[close]]], ids[rest[close]]))
        for start in np.unique(first[rest[~close]]).tolist():  # others may be near each other
            group = slice(start, start + sizes[np.searchsorted(starts, start)])
            if group.stop - start > 2:
                links.extend(_spanning(ids[group], near[group]))

    for batch in batches:
        new = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), VALUES, np.uint8))
        keys, ids, near = (np.concatenate(x) for x in zip(held, new, strict=True))
        if crowded is not None:
            more = keys == crowded[0]
            links.append((np.full(more.sum(), crowded[1]), ids[more]))
            keys, ids, near = keys[~more], ids[~more], near[~more]
            crowded = crowded if not len(keys) else None
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            settle(keys[:last], ids[:last], near[:last])
        held = keys[last:], ids[last:], near[last:]
        if len(held[0]) > CROWD:
            crowded = int(held[0][0]), int(held[1][0])
            links.append((np.full(len(held[1]), crowded[1]), held[1]))
            held = tuple(x[:0] for x in held)
        yield from _link_batches(links, pa.int64())
        links.clear()
    if len(held[0]):
        settle(*held)
        yield from _link_batches(links, pa.int64())


def _link_batches(links: list, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if sum(len(a) for a, _ in links):
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side), kind) for side in zip(*links, strict=True)], names=["src", "dst"])


def confirmed(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of sets, each with others that similar sets connect it to: enough
    to join all sets that links connect."""
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    left, starts = np.arange(len(sets)), np.cumsum(sizes) - sizes
    held = np.zeros(len(vocabulary), bool)
    own = [flat[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
    while len(left) > 1:
        root, left = left[0], left[1:]
        front, packed = [root], None
        while front and len(left):
            one = front.pop()
            if packed is None or 2 * len(left) < len(packed[0]):
                packed = left, np.concatenate([own[i] for i in left]), np.cumsum(sizes[left]) - sizes[left]
            held[own[one]] = True
            common = np.add.reduceat(held[packed[1]], packed[2], dtype=np.int64)
            held[own[one]] = False
            linked = packed[0][100 * common >= percent * (sizes[packed[0]] + sizes[one] - common)]
            linked = linked[np.isin(linked, left, assume_unique=True)]
            if len(linked):
                left = left[~np.isin(left, linked, assume_unique=True)]
                front.extend(linked.tolist())
                yield root, linked


def _confirm(members: DataFrame, everywhere: Column, size: int, percent: int) -> DataFrame:
    """(src, dst): links among the sets of each cluster.

    ``members`` has cluster, blocks, set_key and text. Every set is in a block
    by its key, and those marked ``everywhere`` are in all blocks, a part of
    them at a time if they exceed a block too.
    """
    marked = members.withColumn("everywhere", everywhere)
    parts = marked.where("everywhere").groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("parts"))
    marked = marked.join(parts, "cluster", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    own, part = (F.pmod(F.xxhash64("set_key", F.lit(salt)), F.col(count)).cast("int") for salt, count in ((0, "blocks"), (1, "parts")))
    places = F.transform(numbers("parts"), lambda p: F.struct(p.alias("part"), own.alias("block")))
    spread = F.transform(numbers("blocks"), lambda b: F.struct(part.alias("part"), b.alias("block")))
    placed = marked.select("cluster", "set_key", "text", F.explode(F.when(F.col("everywhere"), F.array_union(places, spread)).otherwise(places)).alias("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sets = None, {}

        def finish() -> list:
            keys = list(sets)
            found = confirmed(list(sets.values()), percent) if len(sets) > 1 else []
            return [(keys[a], keys[b]) for a, others in found for b in others.tolist()]

        for batch in batches:
            links = []
            for cluster, part, block, set_key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (cluster, part, block) != place:
                    links += finish()
                    place, sets = (cluster, part, block), {}
                found = shingles(text or "", size)
                if xxhash.xxh3_128_digest(found.tobytes()) == set_key:
                    sets[set_key] = found
            yield from pairs(links)
        yield from pairs(finish())

    def pairs(links: list) -> Iterator[pa.RecordBatch]:
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links, strict=True)], names=["src", "dst"])

    dealt = placed.select("cluster", "place.part", "place.block", "set_key", "text").repartition("cluster", "part", "block")
    return dealt.sortWithinPartitions("cluster", "part", "block").mapInArrow(run, "src binary, dst binary")


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)


def groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest
    doc_id of its group. ``docs`` has doc_id and text."""
    checkpoint_dir(docs.sparkSession)
    text_key = F.xxhash64("text").alias("text_key")
    prints = with_signature(docs.select("doc_id", text_key, "text"), size).checkpoint()
    # Copies of a set count once; one document stands for each set.
    sets = prints.where("n_shingles > 0").groupBy("set_key").agg(
        F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"), F.min(F.struct("doc_id", "text_key")).alias("first"),
    ).withColumn("id", F.xxhash64("set_key"))
    keyed = sets.select("id", "signature").mapInArrow(_keys, "key long, id long, near binary")
    near = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_meet, "src long, dst long").distinct().checkpoint()
    clusters = _components(near).withColumnRenamed("component", "cluster")
    clustered = sets.drop("signature").join(clusters, "id")
    blocks = clustered.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("sets"))
    texts = docs.select(F.col("doc_id").alias("first_id"), text_key, "text")
    chosen = clustered.join(blocks, "cluster").select("cluster", "blocks", "sets", "set_key", "n_shingles", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("text_key"))
    members = chosen.withColumnRenamed("first_id", "chosen_id").join(texts, "text_key").where(F.col("chosen_id").eqNullSafe(F.col("first_id")))
    members = members.select("cluster", "blocks", "sets", "set_key", "n_shingles", "text").checkpoint()
    # The shared sets of a large cluster fill about an eighth of a block.
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("set_key", F.lit(2)), 8 * F.col("blocks")) == 0)
    links = _confirm(members, shared, size, percent).checkpoint()
    large = members.where("blocks > 1")
    if not large.isEmpty():
        placed = large.join(_components(links).withColumnRenamed("id", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        counts = placed.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
        largest = counts.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("largest"))
        links = links.unionByName(_confirm(placed.join(largest, "cluster"), F.col("component") != F.col("largest.component"), size, percent)).checkpoint()
    named = prints.select("doc_id", "n_shingles", "set_key").join(_components(links).withColumnRenamed("id", "set_key"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    names = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
