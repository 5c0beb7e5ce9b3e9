"""Crawl planning and change detection against plain-Python versions over
the small tables."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from riffhouse.operators.crawl import LISTING_BUCKETS
from riffhouse.plans import jobs
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


def table(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def triage(responses):
    latest = {}
    for r in responses:
        if r["kind"] not in ("listing", "discography", "album"):
            continue
        key = (r["kind"], r["url"])
        if key not in latest or r["attempt"] > latest[key]["attempt"]:
            latest[key] = r
    out = {}
    for (kind, url), r in latest.items():
        a, s = r["attempt"], r["status"]
        if kind == "listing":
            o = "ok" if s == 200 else "failed" if s is None else "retry" if a < 4 else "failed"
        elif kind == "discography":
            o = "ok" if s is not None else "retry" if a < 3 else "failed"
        else:
            o = "failed" if s is None else "ok" if s != 520 else "retry" if a < 2 else "failed"
        wait = {"listing": 0, "discography": 120, "album": 15}[kind] if o == "retry" else None
        out[(kind, url)] = (a, s, o, wait, r["body"])
    return out


def listing_pages(folder):
    pages = {}
    for (kind, url), (a, s, o, _, body) in triage(table(folder, "responses")).items():
        if kind == "listing" and o == "ok" and s == 200 and body is not None:
            try:
                pages[url] = json.loads(body)
            except ValueError:
                pages[url] = None
    return pages


def bucket_of(url):
    m = re.search(r"/ajax-letter/l/([^/]+)/json", url)
    return m.group(1) if m else None


def plan(folder):
    totals = {}
    for url, page in listing_pages(folder).items():
        if page is None:
            continue
        t = str(page.get("iTotalRecords")).strip()
        if re.fullmatch(r"-?[0-9]+", t) and bucket_of(url):
            totals[bucket_of(url)] = max(totals.get(bucket_of(url), int(t)), int(t))
    urls = [r["url"] for r in table(folder, "responses") if r["kind"] == "listing"]
    base = min(re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", u).group(1) for u in urls)
    rows = []
    for letter in LISTING_BUCKETS:
        last = max((totals.get(letter) or 0) - 1, 0)
        for off in range(0, last + 1, 500):
            rows.append((letter, off, f"{base}/browse/ajax-letter/l/{letter}/json?sEcho=1&iDisplayStart={off}&iDisplayLength=500"))
    return totals, rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_completeness(spark, folder):
    totals, rows = plan(folder)
    tri = triage(table(folder, "responses"))
    pages = listing_pages(folder)
    expected = {}
    for letter in LISTING_BUCKETS:
        mine = [u for l, _, u in rows if l == letter]
        ok = [u for u in mine if tri.get(("listing", u), (0, 0, None))[2] == "ok"]
        received = sum(len((pages.get(u) or {}).get("aaData") or []) for u in ok)
        total = totals.get(letter)
        expected[letter] = (total, len(mine), len(ok), received, total is not None and received == total)
    got = {r["letter"]: (r["total"], r["pages_planned"], r["pages_ok"], r["rows_received"], r["complete"])
           for r in jobs.listing_completeness(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_fetch_plan(spark, folder):
    _, rows = plan(folder)
    tri = triage(table(folder, "responses"))
    bands = table(folder, "band_rows")
    base = min(re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", b["url"]).group(1) for b in bands)
    saved = {t["album_url"] for t in table(folder, "track_rows")}
    planned = {("listing", u) for _, _, u in rows}
    planned |= {("discography", f"{base}/band/discography/id/{b['source_band_id']}/tab/all") for b in bands}
    planned |= {("album", a["album_url"]) for a in table(folder, "album_rows") if a["album_url"] not in saved}
    expected = {}
    for key in planned:
        state = tri.get(key)
        if state is None:
            expected[key] = ("unfetched", 1, 0)
        elif state[2] == "retry":
            expected[key] = ("retry", state[0] + 1, state[3])
    got = {(r["kind"], r["url"]): (r["reason"], r["next_attempt"], r["wait_s"])
           for r in jobs.next_fetch_plan(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_changes(spark, folder):
    new = [tuple(r) for r in jobs.crawl_band_listing(spark, data_dir(folder)).collect()]
    old = [(b["source_band_id"], b["name"], b["genre"], b["country"], b["status"], b["url"]) for b in table(folder, "band_rows")]

    def sets(rows):
        out = defaultdict(set)
        for r in rows:
            out[r[0]].add(tuple(r[1:5]))
        return out

    o, n = sets(old), sets(new)
    expected = {}
    for bid in set(o) | set(n):
        if bid not in o:
            expected[bid] = ("new", [])
        elif bid not in n:
            expected[bid] = ("gone", [])
        elif o[bid] != n[bid]:
            fields = [f for i, f in enumerate(["name", "genre", "country", "status"])
                      if {t[i] for t in o[bid]} != {t[i] for t in n[bid]}]
            expected[bid] = ("changed", fields)
    got = {r["source_band_id"]: (r["change_type"], list(r["changed_fields"]))
           for r in jobs.listing_changes(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_releases(spark, folder):
    known = {a["source_album_id"] for a in table(folder, "album_rows")}
    found = {tuple(r[c] for c in ["source_band_id", "band_name", "source_album_id", "album_name", "album_type", "year", "album_url"])
             for r in jobs.extract_discographies(spark, data_dir(folder)).collect()}
    expected = sorted((r for r in found if r[2] not in known), key=str)
    got = sorted((tuple(r) for r in jobs.new_releases(spark, data_dir(folder)).collect()), key=str)
    assert got == expected


def test_crawl_progress_example(spark):
    # Made-up checkpoint: 8 album rows, 2 processed URLs and 18 tracks.
    from riffhouse.operators import crawl

    albums = spark.createDataFrame([(i, f"u{i % 4}") for i in range(8)], "source_album_id long, album_url string")
    tracks = spark.createDataFrame([(f"u{i % 2}",) for i in range(18)], "album_url string")
    row = crawl.crawl_progress(albums, tracks).first()
    assert (row["album_rows"], row["processed_urls"], row["tracks"]) == (8, 2, 18)
    assert math.isclose(row["pct"], 25.0) and math.isclose(row["estimated_tracks"], 72.0)
    empty = crawl.crawl_progress(albums.limit(0), tracks.limit(0)).first()
    assert empty["pct"] is None and empty["estimated_tracks"] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_band_split_components(spark, folder):
    from tests import brute

    bands_of = defaultdict(set)
    for a in table(folder, "album_rows"):
        bands_of[a["source_album_id"]].add(a["source_band_id"])
    edges = [(min(s), b) for s in bands_of.values() for b in s if b != min(s)]
    linked = {x for e in edges for x in e}
    expected = brute.components(linked, edges)
    got = {r["source_band_id"]: (r["component"], r["size"]) for r in jobs.band_split_components(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_album_track_gaps_by_band(spark, folder):
    tracks = {tuple(sorted(t.items())) for t in table(folder, "track_rows")}
    per_album = defaultdict(list)
    for t in map(dict, tracks):
        n = t["track_number"]
        num = int(n) if n is not None and re.fullmatch(r"-?[0-9]+", n) and -2**31 <= int(n) < 2**31 else None
        per_album[(t["source_band_id"], t["source_album_id"])].append(num)
    saved, gaps = defaultdict(int), defaultdict(int)
    for (band, _), nums in per_album.items():
        saved[band] += 1
        known = [x for x in nums if x is not None]
        top = max(known) if known else None
        missing = max((top or 0) - len({x for x in known if x >= 1}), 0)
        repeated = len(nums) - len(set(known)) - (len(nums) - len(known))
        if len(nums) != len(known) or repeated > 0 or missing > 0 or (top is not None and top > len(nums)):
            gaps[band] += 1
    got = {r["source_band_id"]: (r["albums"], r["albums_with_gaps"], r["gap_share"])
           for r in jobs.album_track_gaps_by_band(spark, data_dir(folder)).collect()}
    assert got.keys() == saved.keys()
    for band, n in saved.items():
        assert got[band][:2] == (n, gaps[band])
        assert got[band][2] == pytest.approx(gaps[band] / n)
