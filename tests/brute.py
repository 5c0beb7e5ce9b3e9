"""Plain-Python versions of the genre rules and of the bridge-based queries,
used as brute-force references on small tables."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import combinations

PHASES = {"early", "mid", "later"}
PREFIXES = ["nu", "new", "hard", "free", "post"]
PHRASES = [
    ("pop rock", "pop-rock"), ("trip hop", "trip-hop"), ("cloud rap", "cloud-rap"),
    ("a cappella", "a-cappela"), ("bossa nova", "bossa-nova"), ("spoken word", "spoken-word"),
    ("film score", "film-score"), ("world music", "world-music"), ("middle eastern", "middle-eastern"),
    ("ethnic music", "ethnic-music"), ("game music", "game-music"), ("drum and bass", "drum-and-bass"),
    ("psychedellic rock", "psychedellic-rock"), ("power electronics", "power-electronics"),
    ("neue deutsche härte", "neue-deutsche-härte"),
]
ALIASES = {"post": "post-metal", "hard": "hard-rock", "soft": "soft-rock", "electronics": "power-electronics",
           "atmoshpheric": "atmospheric", "world": "world-music"}
STOP = {"", "metal", "elements", "influences", "music"}


def genre_rows(text: str) -> set[tuple[str, str | None]]:
    """(genre, phase) pairs of one raw description."""
    out = set()
    for item in re.split(r",(?![^(]*\)\B)", text):
        s = item.lower().replace("​", "").replace("с", "c")
        s = re.sub(r"(\w)\(", r"\1 (", s)
        s = re.sub(r"\)/? ", "); ", s)
        s = s.replace(" - ", " ")
        for seg in s.split(";"):
            m = re.search(r" \((.+)\)$", seg)
            if m:
                phases = {p.strip() if p.strip() in PHASES else None for p in re.split(r"[,/\\]", m.group(1))}
                seg = seg.replace(m.group(0), "")
            else:
                phases = {None}
            t = seg.strip()
            t = re.sub(r" '?n'? ", "'n'", t)
            for w in PREFIXES:
                t = t.replace(f"{w} ", f"{w}-")
            t = t.replace("jazzy", "jazz")
            for a, b in PHRASES:
                t = t.replace(a, b)
            t = t.replace("deathgrind", "death grind")
            t = re.sub(r"(\S+)core", r"\1 hardcore", t)
            t = t.replace("hard hardcore", "hardcore")
            t = re.sub(r"(\S+)'n'roll", r"\1 rock'n'roll", t)
            parts = [t]
            for sep in [" with ", " and ", "/", " "]:
                parts = [q for p in parts for q in p.split(sep)]
            for tok in parts:
                tok = tok.strip()
                if tok.endswith("-"):
                    tok += "metal"
                tok = ALIASES.get(tok, tok)
                if tok in STOP:
                    continue
                for ph in phases:
                    out.add((tok, ph))
    return out


def bridge_from_bands(stg_bands) -> list[tuple[int, str, str | None]]:
    rows = set()
    for b in stg_bands:
        if b["genre"] is None:
            continue
        for g, p in genre_rows(b["genre"]):
            rows.add((b["stg_band_id"], g, p))
    return sorted(rows, key=lambda r: (r[0], r[1], "" if r[2] is None else "~" + r[2]))


def cooccurrence(bridge):
    per_band = defaultdict(set)
    for band, g, _ in bridge:
        per_band[band].add(g)
    counts = defaultdict(int)
    for gs in per_band.values():
        for a, b in combinations(sorted(gs), 2):
            counts[(a, b)] += 1
    return dict(counts)


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        root = min(members)
        for m in members:
            out[m] = (root, len(members))
    return out


def pagerank(nodes, weights, damping=0.85, rounds=2000):
    nodes = sorted(nodes)
    n = len(nodes)
    nbrs = defaultdict(list)
    for (a, b), w in weights.items():
        nbrs[a].append((b, w))
        nbrs[b].append((a, w))
    total = {v: sum(w for _, w in nbrs[v]) for v in nodes}
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        d = sum(r[v] for v in nodes if not nbrs[v])
        new = {v: (1 - damping) / n + damping * d / n for v in nodes}
        for u in nodes:
            for v, w in nbrs[u]:
                new[v] += damping * r[u] * w / total[u]
        if sum(abs(new[v] - r[v]) for v in nodes) < 1e-15:
            r = new
            break
        r = new
    return r


def close(a: float, b: float, rel: float) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
