"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from riffhouse.llm import conversation_repair as repairs

BLANKS = " \t\n\v\f\r"


def by_hand(rows):
    """The report of one conversation, from (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))
    faults, seen = [], set()
    for _, role, text in rows:
        left = (text or "").rstrip(BLANKS)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "" if left[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def least(at, before, insertions=3):
        """(cost, audit, lines) of the rest; before: n(othing), s, u or a. More
        than three insertions side by side never help."""
        fits = "assistant" if before == "u" else "user"
        ways = [(0, "", ())] if at == len(rows) and before in "na" else []

        def way(price, letter, line, rest):
            ways.append((rest[0] + price, letter + rest[1], (*line, *rest[2])))

        if insertions:
            way(5, "I", [f"{fits}:"], least(at, fits[0], insertions - 1))
        if at < len(rows):
            _, role, text = rows[at]
            way(2, "D", [], least(at + 1, before))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                way(1 + extra, "R", [f"{fits}:{text}"], least(at + 1, fits[0]))
                first = (role or " ")[:1]
                if first == fits[0] or first == "s" and before == "n":
                    way(extra, "K", [f"{role}:{text}"], least(at + 1, first))
        return min(ways, key=lambda w: w[:2], default=(10**9, "", ()))

    cost, audit, lines = least(0, "n")
    turns = [t for t, *_ in rows if t is not None]
    initials = [(r or " ")[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("piece", [4096, 3])
def test_equals_all_edits_tried(spark, monkeypatch, piece):
    monkeypatch.setattr(repairs, "PIECE", piece)
    rng = random.Random(piece)
    # Made-up conversations with every fault, odd roles and NULLs.
    texts = ["Yes.", "No!", "Why?", "It breaks off", "", " \n", None, "Good.\n", "ok"]
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts))
                 for _ in range(rng.randint(1, 9))] for i in range(150)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    talks[200] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(60) if t % 7]
    rows = [(i, *r, "x", 1) for i, talk in talks.items() for r in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string, place int")
    found = repairs.report(repairs.repair(turns))
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert got == {i: by_hand(talk) for i, talk in talks.items()}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repairs.report(repairs.repair(none)).count() == 0
