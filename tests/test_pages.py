"""HTML page parsers and the extraction jobs on made-up pages and responses."""

from __future__ import annotations

import datetime as dt

import pytest

from riffhouse.functions import pages
from riffhouse.operators import crawl, extract
from riffhouse.sources.tables import RESPONSES

# Made-up discography page: header row, an album with entities and nested
# tags, one with an empty review, then a row without a link that ends the page.
DISCOGRAPHY = """<table class="display discog"><thead><tr><th>Name</th><th>Type</th><th>Year</th><th>Reviews</th></tr></thead>
<tbody>
<tr><td><a href="https://x.example/albums/A/Sk%C3%B6d_%26_Mire/11" class="album">Sköd &amp; Mire</a></td>
<td class="album">Full-length</td><td class="album"><b>2012</b></td><td> <a href="r">10 (57%)</a> </td></tr>
<tr><td><a href="https://x.example/albums/A/Demo/12">Demo</a></td><td>Demo</td><td>N/A</td><td>  </td></tr>
<tr><td>no link here</td><td>EP</td><td>2001</td><td></td></tr>
<tr><td><a href="https://x.example/albums/A/Late/13">Late</a></td><td>EP</td><td>2002</td><td></td></tr>
</tbody></table>"""

# Made-up album page: two track rows, a lyrics row and a total row inside the table.
ALBUM = """<div><h1>Morgh</h1></div>
<table class="display table_lyrics"><tbody>
<tr class="even"><td><a name="1"> </a>1.</td><td class="wrapWords"> The Ember
and Ash </td><td>04:18</td><td>&nbsp;</td></tr>
<tr class="displayNone"><td colspan="4">lyrics</td></tr>
<tr class="odd"><td>1.2</td><td>Umbra &amp; Dusk</td><td></td><td></td></tr>
<tr><td></td><td></td><td><strong>15:27</strong></td><td></td></tr>
</tbody></table>"""


def test_discography_rows_stop_at_first_row_without_link():
    rows, error = pages.discography_albums(DISCOGRAPHY)
    assert error is None
    assert rows == [
        ("https://x.example/albums/A/Sk%C3%B6d_%26_Mire/11", "Sköd & Mire", "Full-length", "2012", "10 (57%)"),
        ("https://x.example/albums/A/Demo/12", "Demo", "Demo", "N/A", None),
    ]


def test_short_discography_row_rejects_the_page():
    page = DISCOGRAPHY.replace("<td>Demo</td><td>N/A</td><td>  </td>", "<td>Demo</td>")
    rows, error = pages.discography_albums(page)
    assert rows == [] and error == "short row"


def test_album_track_cells_and_cleaning():
    found, rows = pages.album_track_cells(ALBUM)
    assert found
    assert rows == [("1.", "The Ember\nand Ash", "04:18"), ("1.2", "Umbra & Dusk", "")]
    assert pages.clean_track_number("1.") == "1"
    assert pages.clean_track_number("1.2") == "12"
    assert pages.clean_track_number(".") == "."


def test_album_page_without_exact_table_class():
    assert pages.album_track_cells(ALBUM.replace('class="display table_lyrics"', 'class="display table_lyrics x"')) == (
        False,
        [],
    )


def _responses(spark, rows):
    t0 = dt.datetime(2026, 3, 2, 1, 0, 0)
    return spark.createDataFrame([(k, u, a, s, b, t0 + dt.timedelta(minutes=i)) for i, (k, u, a, s, b) in enumerate(rows)], RESPONSES)


def test_album_extraction_takes_latest_attempt_and_repeats_per_band(spark):
    base = "https://x.example/albums/"
    # Made-up attempts: a 520 then an ok page; a late-landing lower attempt;
    # a page without the table; a copy landed twice.
    responses = _responses(
        spark,
        [
            ("album", base + "1", 1, 520, "busy"),
            ("album", base + "2", 2, 200, ALBUM),
            ("album", base + "2", 1, 200, ALBUM.replace("Umbra", "Old")),
            ("album", base + "1", 2, 200, ALBUM),
            ("album", base + "3", 1, 404, "<html>gone</html>"),
            ("album", base + "2", 2, 200, ALBUM),
            ("album", base + "4", 1, None, None),
        ],
    )
    triage = {(r["url"]): (r["attempts"], r["status"], r["outcome"], r["wait_s"]) for r in crawl.response_triage(responses).collect()}
    assert triage == {
        base + "1": (2, 200, "ok", None),
        base + "2": (2, 200, "ok", None),
        base + "3": (1, 404, "ok", None),
        base + "4": (1, None, "failed", None),
    }
    albums = spark.createDataFrame(
        [(7, "A", 1, "X", "Split", "2001", None, base + "1"), (8, "B", 1, "X", "Split", "2001", None, base + "1"),
         (7, "A", 2, "Y", "EP", "2002", None, base + "2"), (7, "A", 2, "Y", "EP", "2002", None, base + "2"),
         (9, "C", 3, None, "EP", None, None, base + "3"), (9, "C", 4, "Z", "EP", None, None, base + "4")],
        "source_band_id long, band_name string, source_album_id long, album_name string, album_type string, "
        "year string, review string, album_url string",
    )
    pages_df = extract.latest_album_pages(responses)
    tracks = sorted(tuple(r) for r in extract.extract_tracks(pages_df, albums).collect())
    one = [("The Ember and Ash", "1", "04:18"), ("Umbra & Dusk", "12", None)]
    expected = sorted(
        [(7, "A", 1, "X", base + "1", *t) for t in one]
        + [(8, "B", 1, "X", base + "1", *t) for t in one]
        + [(7, "A", 2, "Y", base + "2", *t) for t in one]
    )
    assert tracks == expected
    none_saved = spark.createDataFrame([], "source_band_id long, band_name string, source_album_id long, album_name string, "
                                           "album_url string, track_name string, track_number string, track_length string")
    failures = spark.createDataFrame([], "source_band_id long, band_name string, album_id long, album_name string, album_url string")
    failed = sorted(tuple(r) for r in extract.failed_albums(failures, albums, none_saved, pages_df).collect())
    assert failed == [(9, "C", 3, None, base + "3"), (9, "C", 4, "Z", base + "4")]


def test_listing_items_and_rejects(spark):
    url = "https://x.example/browse/ajax-letter/l/A/json?sEcho=1&iDisplayStart=0&iDisplayLength=500"
    body = (
        '{"iTotalRecords": "3", "aaData": ['
        "[\"<a href='https://x.example/bands/A%26B/5'>A&amp;B</a>\", \"Chile\", \"Doom Metal\", \"<span class=\\\"active\\\">Active</span>\"],"
        "[\"<a href=\\\"https://x.example/bands/C/6\\\">C</a>\", \"\", \"\", \"<span class=\\\"x\\\">Split-up</span>\"],"
        "[\"<a href='https://x.example/bands/D/x7'>D</a>\", \"N/A\", \"Rock\", \"<span class=\\\"x\\\">On hold</span>\"]]}"
    )
    responses = _responses(spark, [("listing", url, 1, 503, None), ("listing", url, 2, 200, body)])
    latest = extract.latest_listing_pages(responses)
    bands = [tuple(r) for r in extract.crawl_band_listing(latest).collect()]
    assert bands == [(5, "A&amp;B", "Doom Metal", "Chile", "Active", "https://x.example/bands/A%26B/5")]
    reasons = sorted(r["reason"] for r in extract.band_listing_rejects(latest).collect())
    assert reasons == ["band id is not an integer", "link does not match"]
    totals = crawl.bucket_totals(extract.listing_totals_pages(latest))
    plan = crawl.listing_page_plan(spark, totals, "https://x.example")
    assert plan.where("letter = 'A'").select("offset").collect()[0][0] == 0
    assert plan.count() == 28
    bad = _responses(spark, [("listing", url, 1, 200, "{not json")])
    assert [r["reason"] for r in extract.band_listing_rejects(extract.latest_listing_pages(bad)).collect()] == ["body is not JSON"]


def test_file_jobs_equal_the_queries(spark, scratch_dir):
    from riffhouse.plans import jobs, refresh
    from tests.compare import same_rows
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    bands = refresh.crawl_band_files(spark, folder, f"{scratch_dir}/bands")
    ok, detail = same_rows([tuple(r) for r in bands.collect()], [tuple(r) for r in jobs.crawl_band_listing(spark, folder).collect()])
    assert ok, detail
    albums = refresh.crawl_album_files(spark, folder, f"{scratch_dir}/albums")
    ok, detail = same_rows([tuple(r) for r in albums.collect()], [tuple(r) for r in jobs.extract_discographies(spark, folder).collect()])
    assert ok, detail
    assert spark.read.parquet(f"{scratch_dir}/albums/discography_plan").count() > 0


def _tree(element):
    return element.tag, element.attrs, [c if isinstance(c, str) else _tree(c) for c in element.children]


def test_plain_pages_give_the_same_tree():
    page = '<table class="display x"><TR Class="odd"><td a="1" a="2">1. &amp; &eacute<br/><img src="q" ></td></p><td>x\r\n</table>'
    builder = pages._TreeBuilder()
    builder.feed(page)
    builder.close()
    assert _tree(pages._parse_plain(page)) == _tree(builder.root)
    for other in ("a < b", "<!-- <td> -->", "<td a=1>", "<script>1</script>", '<a href="x&amp;y">', "<b"):
        assert pages._parse_plain(other) is None


def _xml_tree(element):
    children = [element.text] if element.text else []
    for child in element:
        children += [_xml_tree(child)] + ([child.tail] if child.tail else [])
    return element.tag, dict(element.attrib), children


def test_tidy_pages_are_read_as_xml_with_the_same_tree():
    page = 'a > b<table class="display x" id=""><tr\n class="odd"><td>1. &amp;lt; &eacute &#13;&lt;b&gt;<br/>x\r\n</td><td/></tr></table>&nbsp;'
    builder = pages._TreeBuilder()
    builder.feed(page)
    builder.close()
    assert _xml_tree(pages._parse_tidy(page))[1:] == _tree(builder.root)[1:]
    for other in ("<td>", "<td></tr>", "<br>", "<br></br>", "<TD></TD>", "<!-- x -->", "<title>1</title>", '<a href="x&amp;y"></a>',
                  '<a xmlns="x"></a>', "<a b='1'></a>", "a < b", "]]>", "\x01", "</page><page>"):
        assert pages._parse_tidy(other) is None, other
