"""Repair of conversation structure with the fewest, cheapest edits.

Training needs conversations of the form: an optional system turn, then user
and assistant turns in alternation, ending with an assistant's. Every turn is
kept (K), given the role that fits (R) or deleted (D), and empty turns may be
inserted (I). Blank and repeated turns must go, and a text that breaks off
costs extra where it stays. The edits' letters in order are the conversation's
audit; of equally cheap audits the one first in ASCII order counts.

The edits form a graph with a node for each place in the conversation and role
before it. A cost table gives the cheapest way on from every node; only the
arcs of cheapest ways remain. Their nodes are ranked by the first letter of
their audits, then by the first two, four, eight and so on: the rank of a
doubled length is a pair of ranks, the second found by a pointer that has moved
as far. The final ranks pick one arc at each node, and the doubled pointers
list the nodes of the path. Conversations are repaired together, long ones in
pieces of ``PIECE`` turns, of which a task keeps one byte a turn.

Defined results: NULL text is blank, a NULL or unknown role fits nowhere, turns
are ordered by turn, role and text (NULLs first), a NULL conv_id is a
conversation of its own, an empty table gives an empty result. Extra columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ByteType, IntegerType, LongType, StringType, StructField, StructType

PIECE = 4096
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Edits in ASCII order.
LETTERS = "DIKR"
#: What came before: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that fits next, and where a kept turn leads by its own role.
FITS = np.array([USER, USER, ASSISTANT, USER])
KEEPS = np.full((4, 4), -1)
KEEPS[SYSTEM, NOTHING], KEEPS[USER, FITS == USER], KEEPS[ASSISTANT, USER] = SYSTEM, USER, ASSISTANT
NEVER = 1 << 60
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text with ``place`` (from 1), ``fault`` (the first of
    blank, duplicate and truncated, or NULL) and ``illegal`` (the role can't
    follow the one before it)."""
    rows = turns.select("conv_id", "turn", "role", "text")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.regexp_extract("text", rf"({WORD_CHARACTER})[\x20\x09-\x0D]*\z", 1)
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    return (
        rows.withColumn("copy", F.row_number().over(copies))
        .withColumn("place", F.row_number().over(order))
        .withColumn("illegal", (F.col("place") > 1) & ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn("fault", F.when(F.coalesce(last, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
        .drop("copy")
    )


def _with_inserts(ways: list[int]) -> list[int]:
    """Costs of going on from each state once turns may be inserted first."""
    user = min(ways[USER], INSERT + ways[ASSISTANT])
    return [min(ways[NOTHING], INSERT + user), min(ways[SYSTEM], INSERT + user), user, min(ways[ASSISTANT], INSERT + user)]


END = _with_inserts([0, NEVER, NEVER, 0])


def cost_table(codes: bytes, after: list[int]) -> np.ndarray:
    """The least cost from every place and state to the end, given the costs
    ``after`` the last turn. A code is 4 * role + 2 * must go + breaks off."""
    table = [after]
    for code in reversed(codes):
        following = table[-1]
        ways = [DELETE + c for c in following]
        if not code & 2:
            extra = CUT_OFF * (code & 1)
            for state in range(4):
                ways[state] = min(ways[state], extra + RETYPE + following[FITS_LIST[state]])
                if (kept := KEEPS_LIST[code >> 2][state]) >= 0:
                    ways[state] = min(ways[state], extra + following[kept])
        table.append(_with_inserts(ways))
    return np.array(table[::-1])


FITS_LIST, KEEPS_LIST = FITS.tolist(), KEEPS.tolist()


def least_edits(pieces: list[tuple[bytes, int, list[int], bool]]) -> tuple[np.ndarray, ...]:
    """The edits of several pieces: piece number, letter, turn in the piece
    and new state, in order, and the state at the end of each piece.

    A piece has its turns' codes, the state before it, the costs after it and
    whether the conversation ends there.
    """
    costs = np.concatenate([cost_table(codes, after) for codes, _, after, _ in pieces])
    lengths = np.array([len(codes) for codes, *_ in pieces])
    first = np.cumsum(lengths + 1) - lengths - 1
    codes = np.frombuffer(b"".join(codes + b"\x02" for codes, *_ in pieces), np.uint8).astype(np.int64)[:, None]
    inside = np.ones((len(codes), 1), bool)
    inside[first + lengths] = False
    open_end = np.zeros_like(inside)
    open_end[(first + lengths)[[not ends for *_, ends in pieces]]] = True
    layer, state = np.arange(len(codes))[:, None], np.arange(4)[None, :]
    stays, extra = inside & (codes & 2 == 0), CUT_OFF * (codes & 1)
    kept = KEEPS[codes >> 2, state]
    # Where each edit leads, what it costs and whether it is allowed, in the order of LETTERS.
    arcs = [
        (layer + 1, state, DELETE, inside),
        (layer, FITS[state], INSERT, ~open_end),
        (layer + 1, kept, extra, stays & (kept >= 0)),
        (layer + 1, FITS[state], RETYPE + extra, stays),
    ]
    nodes = np.arange(costs.size)
    targets, best = np.empty((4, costs.size), np.int64), np.empty((4, costs.size), bool)
    for letter, (to_layer, to_state, cost, allowed) in enumerate(arcs):
        target = np.where(allowed, 4 * to_layer + to_state, nodes.reshape(-1, 4))
        targets[letter] = target.ravel()
        best[letter] = (allowed & (cost + costs.ravel()[target] == costs) & (costs < NEVER)).ravel()
    goes_on = best.any(axis=0)
    pointer = np.where(goes_on, targets[best.argmax(axis=0), nodes], nodes)
    rank = np.where(goes_on, 1 + best.argmax(axis=0), 0)
    while (pointer[pointer] != pointer).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    # The least arc by its letter and the rank of the audit behind it.
    keys = np.where(best, np.arange(4)[:, None] * (rank.max() + 1) + rank[targets], NEVER)
    letter = keys.argmin(axis=0)
    pointer = np.where(goes_on, targets[letter, nodes], nodes)
    last = first + lengths
    node = 4 * first + np.array([before for _, before, *_ in pieces])
    piece, step = np.arange(len(pieces)), np.zeros(len(pieces), np.int64)
    ends, hop, jump = node, 1, pointer
    while True:
        ends = jump[ends]
        on = goes_on[jump[node]]
        node, piece, step = (np.concatenate(x) for x in ((node, jump[node][on]), (piece, piece[on]), (step, step[on] + hop)))
        if not on.any():
            break
        hop, jump = 2 * hop, jump[jump]
    while (jump[ends] != ends).any():
        ends = jump[ends]
    real = goes_on[node]
    order = np.lexsort((step[real], piece[real]))
    node, piece = node[real][order], piece[real][order]
    return piece, letter[node], node // 4 - first[piece], pointer[node] % 4, ends - 4 * last


def _conversation(codes: bytes) -> Iterator[tuple[bytes, int, list[int], bool]]:
    """The pieces of one conversation; each needs the state that the piece
    before it ended in, which is sent in."""
    starts = range(0, max(1, len(codes)), PIECE)
    after = [END]
    for start in reversed(starts[1:]):
        after.append(cost_table(codes[start : start + PIECE], after[-1])[0].tolist())
    state = NOTHING
    for start in starts:
        state = yield codes[start : start + PIECE], state, after.pop(), start == starts[-1]


def find_edits(turns: DataFrame) -> DataFrame:
    """The audit of every conversation, one edit a row: conv_id, step, place (of
    the turn, or of the one that an insertion precedes), edit and role (the new
    one, for R and I). ``turns`` comes from ``with_faults``."""
    kind = turns.schema["conv_id"]
    schema = StructType([kind, StructField("step", LongType()), StructField("place", IntegerType()), StructField("edit", StringType()), StructField("role", StringType())])
    arrow = to_arrow_schema(schema)
    letters, roles = pa.array(list(LETTERS)), pa.array(["", "system", "user", "assistant"])

    def edits(ids: list, conversations: list[bytes]) -> Iterator[pa.RecordBatch]:
        walks = [_conversation(codes) for codes in conversations]
        which, pieces = list(range(len(walks))), [next(w) for w in walks]
        offset, steps = np.zeros(len(walks), np.int64), np.zeros(len(walks), np.int64)
        while pieces:
            piece, letter, place, state, ends = least_edits(pieces)
            conversation = np.array(which)[piece]
            counts = np.bincount(piece, minlength=len(pieces))
            step = steps[conversation] + np.arange(len(piece)) - (np.cumsum(counts) - counts)[piece] + 1
            changed = (letter == LETTERS.index("R")) | (letter == LETTERS.index("I"))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[c] for c in conversation.tolist()], arrow.field(0).type), pa.array(step),
                pa.array((offset[conversation] + place + 1).astype(np.int32)), letters.take(pa.array(letter)),
                roles.take(pa.array(state, mask=~changed)),
            ], schema=arrow)
            steps[which] += counts
            offset[which] += [len(codes) for codes, *_ in pieces]
            going = [(c, walks[c].send(int(end))) for c, (*_, over), end in zip(which, pieces, ends, strict=True) if not over]
            which, pieces = [c for c, _ in going], [p for _, p in going]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        conversations: list[bytearray] = []
        for batch in batches:
            codes = batch.column("code").to_numpy().astype(np.uint8)
            starts = np.flatnonzero(batch.column("place").to_numpy() == 1).tolist()
            if conversations:
                conversations[-1] += codes[: starts[0] if starts else None].tobytes()
            if len(conversations) > 1 and sum(map(len, conversations)) > PIECE:
                yield from edits(ids[:-1], [bytes(c) for c in conversations[:-1]])
                ids, conversations = ids[-1:], conversations[-1:]
            for start, end in zip(starts, [*starts[1:], None], strict=True):
                ids.append(batch.column("conv_id")[start].as_py())
                conversations.append(bytearray(codes[start:end].tobytes()))
        if conversations:
            yield from edits(ids, [bytes(c) for c in conversations])

    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).cast("int")
    code = 4 * role + 2 * must_go + F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int")
    coded = turns.select("conv_id", "place", code.cast(ByteType()).alias("code"))
    return coded.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """Every turn and insertion: conv_id, step, edit, role, text, turn, fault, illegal, first.

    The repaired conversations are the rows whose edit isn't D, by step, with
    the role they now have; an inserted text is empty. ``turns`` has conv_id,
    turn, role and text. ``first`` marks the first row of each turn number.
    """
    found = with_faults(turns)
    numbered = found.withColumn("first", F.coalesce(F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("place")) == 1, F.lit(False)) & F.col("turn").isNotNull())
    edits = find_edits(found).withColumnsRenamed({"role": "new_role", "conv_id": "conversation", "place": "at"})
    same = F.col("conversation").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")) & (F.col("edit") != "I")
    joined = edits.join(numbered, same, "left")
    return joined.select(
        F.col("conversation").alias("conv_id"), "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "turn", "fault", "illegal", "first",
    )


def report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what repairing it took: conv_id,
    gaps (missing turn numbers), blank, duplicate, truncated, illegal, cost,
    audit, and the SHA-256 of the repaired ``role:text`` lines.

    Counts are summed where the rows lie. A digest needs a conversation's turns
    in order, so they stream through one task.
    """
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).otherwise(
        F.when(F.col("edit") == "R", RETYPE).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0))
    counts = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count(F.when(F.col("first"), 1)), F.lit(0)).cast("long").alias("gaps"),
        *(F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count(F.when(F.col("illegal"), 1)).alias("illegal"), F.sum(price).cast("long").alias("cost"),
    )
    kind = repaired.schema["conv_id"]
    schema = StructType([kind, StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conversation, audit, digest = None, [], None
        for batch in batches:
            for conv_id, step, edit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step == 1:
                    if digest:
                        done.append((conversation, "".join(audit), digest.hexdigest()))
                    conversation, audit, digest, before = conv_id, [], hashlib.sha256(), ""
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{before}{role}:{text}".encode("utf-8", "surrogatepass"))
                    before = "\n"
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), arrow.types, strict=True)], schema=arrow)
                done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((conversation, "".join(audit), digest.hexdigest()), arrow.types, strict=True)], schema=arrow)

    digests = repaired.select("conv_id", "step", "edit", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(run, schema)
    return counts.join(digests.withColumnRenamed("conv_id", "digested"), F.col("conv_id").eqNullSafe(F.col("digested"))).drop("digested")
