"""License notices in texts, found by patience alignment.

A text stretch and a notice are anchored on the words that each holds exactly
once. The longest increasing subsequence of those anchors keeps their order,
and the gaps between them are aligned the same way until nothing is left. The
share of the notice's words that found a partner is its coverage, so reflowed,
re-punctuated or slightly edited notices are still recognised. Where a notice
names its license and version, the text must name the same ones.

Each text is compared in overlapping stretches of twice a notice's length, so
a notice is found wherever it stands and as often as it occurs. Stretches that
lack too many of its words are passed over: they can't reach the coverage.

Defined results: NULL and empty texts have no notices, repeated rows have equal
findings, an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffhouse.llm.batches import map_texts
from riffhouse.llm.license_notices import NAMES, NOTICES

WORD = re.compile(r"[a-z0-9]+")


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members rise."""
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for n, (_, value) in enumerate(pairs):
        pile = bisect_left(tails, value)
        back.append(ends[pile - 1] if pile else -1)
        tails[pile : pile + 1] = [value]
        ends[pile : pile + 1] = [n]
    out, n = [], ends[-1] if ends else -1
    while n >= 0:
        out.append(pairs[n])
        n = back[n]
    return out[::-1]


def align(notice: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Partners (place in notice, place in text), rising in both."""
    found, gaps = [], [(0, len(notice), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and notice[a] == text[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and notice[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        ours, theirs = Counter(notice[a:b]), Counter(text[c:d])
        places = {w: i for i, w in enumerate(text[c:d], c) if theirs[w] == 1}
        anchors = _rising([(i, places[w]) for i, w in enumerate(notice[a:b], a) if ours[w] == 1 and w in places])
        found += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(found)


def _names_it(license: str, notice: list[str], found: list[str]) -> bool:
    """Whether ``found`` holds the license's name and version where ``notice`` does."""
    ours, theirs = " ".join(notice), " ".join(found)
    return all(re.search(p, theirs) or not re.search(p, ours) for p in NAMES.get(license, ()))


def find(text: str, notices: list[tuple[str, list[str]]], least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) in order, in code points; of overlapping
    findings the one that pairs most words, then the better covered, stays."""
    lowered = text.lower() if text.isascii() else "".join(c.lower() if c.isascii() else c for c in text)
    held = set(WORD.findall(lowered))
    hits, spans, words = [], [], []
    for name, notice in notices:
        own, spare = set(notice), (1 - least) * len(notice) + 1e-9
        if len(own - held) > spare:
            continue
        if not spans:
            spans = [m.span() for m in WORD.finditer(lowered)]
            words = [lowered[a:b] for a, b in spans]
        size = len(notice)
        for at in range(0, len(words), size):
            stretch = words[at : at + 2 * size]
            if len(own.difference(stretch)) <= spare:
                pairs = align(notice, stretch)
                if len(pairs) >= size - spare and _names_it(name, notice, stretch[pairs[0][1] : pairs[-1][1] + 1]):
                    hits.append((len(pairs), len(pairs) / size, name, spans[at + pairs[0][1]][0], spans[at + pairs[-1][1]][1]))
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, name, start, end in sorted(hits, key=lambda h: (-h[0], -h[1], h[2], h[3])):
        if all(end <= a or b <= start for _, _, a, b in kept):
            kept.append((name, coverage, start, end))
    return sorted(kept, key=lambda k: k[2])


def scan(docs: DataFrame, least: float = 0.8, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per notice found in ``docs`` (doc_id, text): doc_id, license,
    coverage, start, end."""
    prepared = [(name, WORD.findall(notice.lower())) for name, notice in notices]

    def run(texts: list[str]) -> list[tuple]:
        return [([dict(zip(("license", "coverage", "start", "end"), f, strict=True)) for f in find(t, prepared, least)],) for t in texts]

    found = map_texts(docs.select("doc_id", "text"), "text", "found array<struct<license:string,coverage:double,start:long,end:long>>", run)
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
