"""Ranked lexical search: the best documents for every one of many queries.

A document's score for a query is a sum over the query's terms, so queries that
share terms share parts of that sum. Term pairs that several queries hold are
mined first, then pairs of such pairs and so on. The result is a graph in which
every node is the sum of two others and each query ends in one node. A batch of
documents gets one accumulator for each node: shared parts are computed once,
and queries are put together from them.

Documents stay where they are. A first pass counts documents, terms and the
documents that hold each query term; a second one scores, and every task hands
on its best ``k`` documents for each query only. Queries go to the tasks in
blocks of at most ``BLOCK_CHARS`` characters, with two passes for each block.

Defined results: NULL and wordless texts hold no terms and are not counted,
NULL and wordless queries find nothing, repeated queries count once, repeated
documents rank one behind the other, a NULL doc_id ranks last among equal
scores, an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from riffhouse.llm.decontaminate import words
from riffhouse.session import scratch_path

BLOCK_CHARS = 4_000_000
#: Share of a document's length, in percent, that lowers its scores.
LENGTH_PERCENT = 75
#: Accumulators held at once: nodes of the graph times documents.
CELLS = 1 << 22
NO_ID = (1 << 63) - 1


class SharedSums:
    """A graph of two-term sums that ends in one node for each query.

    ``queries`` are lists of term numbers below ``terms``, repeats included.
    Nodes from ``terms`` on are sums; ``levels`` holds for each level the nodes
    to add up, in order, and ``ends`` the node of each query.
    """

    def __init__(self, queries: list[list[int]], terms: int) -> None:
        held = Counter(chain.from_iterable(map(set, queries)))
        # Terms of many queries first, so that what queries share lies side by side.
        lists = [sorted(q, key=lambda t: (-held[t], t)) for q in queries]
        self.size, self.levels = terms, []
        while any(len(q) > 1 for q in lists):
            shared = {p for p, n in Counter(chain.from_iterable(map(pairwise, lists))).items() if n > 1}
            nodes: dict[tuple[int, int], int] = {}
            lists = [self._paired(q, shared, nodes) for q in lists]
            self.levels.append(np.array(list(nodes), np.int64).T)
        self.ends = np.array([q[0] for q in lists], np.int64)

    def _paired(self, query: list[int], shared: set, nodes: dict) -> list[int]:
        """``query`` with neighbours replaced by their sum: those that other
        queries share, or all once nothing is shared."""
        out, at = [], 0
        while at < len(query):
            pair = tuple(query[at : at + 2])
            if len(pair) == 2 and (pair in shared or not shared):
                if pair not in nodes:
                    nodes[pair] = self.size
                    self.size += 1
                out.append(nodes[pair])
                at += 2
            else:
                out.append(query[at])
                at += 1
        return out

    def evaluate(self, values: np.ndarray) -> np.ndarray:
        """Sums for every query (row) and document (column) from the values of
        the terms (rows)."""
        sums = np.zeros((self.size, values.shape[1]), np.int64)
        sums[: len(values)] = values
        at = len(values)
        for left, right in self.levels:
            np.add(sums[left], sums[right], out=sums[at : at + len(left)])
            at += len(left)
        return sums[self.ends]


class Best:
    """The best documents so far for each query: highest score, then smallest id."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), NO_ID)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.flatnonzero((scores >= np.maximum(self.scores[:, -1:], 1)).any(axis=1))
        scores = np.hstack((self.scores[rows], scores[rows]))
        ids = np.hstack((self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))))
        first = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = (np.take_along_axis(x, first, 1) for x in (scores, ids))


def _term_numbers(texts: list[str | None], numbers: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray]]:
    """How many terms each text has, and the numbers of those in ``numbers``."""
    for text in texts:
        found = words(text)
        known = np.fromiter(map(numbers.get, found, [-1] * len(found)), np.int64, len(found))
        yield len(found), known[known >= 0]


def _count(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents holding each of ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for n, known in _term_numbers(batch.column(0).to_pylist(), numbers):
                totals[np.unique(known)] += 1
                totals[-2:] += (n > 0, n)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["number", "n"])

    counted = docs.select("text").mapInArrow(run, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(numbers) + 2, np.int64)
    for row in counted.collect():  # at most one row for each term of a block
        totals[row["number"]] = row["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _rank_block(docs: DataFrame, items: list, kind: StructField, k: int) -> DataFrame:
    """The best documents for a block of (item_id, text) queries."""
    numbers: dict[bytes, int] = {}
    queries = [[numbers.setdefault(w, len(numbers)) for w in words(text)] for _, text in items]
    n_docs, n_terms, held = _count(docs, numbers)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) if df else 0 for df in held], np.int64)
    useful = {old: new for new, old in enumerate(np.flatnonzero(weights).tolist())}
    numbers = {w: useful[i] for w, i in numbers.items() if i in useful}
    weights = weights[list(useful)]
    queries = [(item, [useful[t] for t in q if t in useful]) for (item, _), q in zip(items, queries, strict=True)]
    queries = [(item, q) for item, q in queries if q]
    sums = SharedSums([q for _, q in queries], len(numbers))
    names = pa.array([item for item, _ in queries], to_arrow_schema(StructType([kind])).field(0).type)
    step = max(1, CELLS // max(1, sums.size))

    def values(texts: list[str | None]) -> np.ndarray:
        """What each term adds to each document's scores."""
        out = np.zeros((len(weights), len(texts)), np.int64)
        for doc, (n, known) in enumerate(_term_numbers(texts, numbers)):
            terms, often = np.unique(known, return_counts=True)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms
            out[terms, doc] = weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * length))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(names), k)
        for whole in batches:
            for at in range(0, whole.num_rows if len(names) else 0, step):
                batch = whole.slice(at, step)
                ids = batch.column(0).fill_null(NO_ID).to_numpy()
                best.add(sums.evaluate(values(batch.column(1).to_pylist())), ids)
        query, place = np.nonzero(best.scores)
        ids = best.ids[query, place]
        columns = [names.take(pa.array(query)), pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(best.scores[query, place])]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "query", "doc_id", "score"])

    schema = StructType([kind, *(StructField(n, LongType()) for n in ("query", "doc_id", "score"))])
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each query.

    ``docs`` has doc_id (a number) and text, ``queries`` item_id and text.
    Every block of queries is answered when its turn comes, and its result
    lies in the shared folder.
    """
    spark = docs.sparkSession
    kind = StructField("item_id", queries.schema["item_id"].dataType)
    items = queries.select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // BLOCK_CHARS + 1
    folder = scratch_path(spark, "search")
    for number in range(count):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).collect()
        ranked = _rank_block(docs, [tuple(r) for r in block], kind, k)
        ranked.write.parquet(f"{folder}/{number}")
    return spark.read.schema(ranked.schema).parquet(*(f"{folder}/{number}" for number in range(count)))
