"""Parsers for landed HTML pages, used inside ``mapInArrow`` tasks.

Spark has no HTML parser or entity decoder, so each page is parsed in the
Python worker with the standard library: most pages are tidy enough for its XML
parser, which is many times faster, and all others go through ``html.parser``.
The helpers here handle one page; Spark distributes the pages and does
everything else (triage, joins, deduplication).

Text of an element is the concatenation of all text inside it, nested tags
included, with character references decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape, unescape
from html.parser import HTMLParser
from xml.etree import ElementTree

import pyarrow as pa

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)


class Element:
    """An element of a page, read like one of ``xml.etree``: ``iter``,
    ``itertext`` and ``get``."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def iter(self, tag: str):
        """Descendant elements with the given tag, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))

    def itertext(self) -> Iterator[str]:
        """The texts inside this element, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: v for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, {k: v for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# A plain tag with double-quoted attributes without references, an end tag, or text.
_PLAIN = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r\f]+[a-zA-Z][a-zA-Z0-9-]*="[^"&]*")*)[ \t\n\r\f]*(/?)>|</([a-zA-Z][a-zA-Z0-9]*)>|([^<]+)')
_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9-]*)="([^"]*)"')
# Elements whose content is not markup.
_RAW_ELEMENTS = "script|style|title|textarea|iframe|xmp|noembed|noframes|noscript|plaintext|svg|math"
_RAW = re.compile(f"<(?:{_RAW_ELEMENTS})", re.IGNORECASE)


def _parse_plain(html: str) -> Element | None:
    """The tree of a page of plain tags and text only, else None.

    Gives the same tree as the general parser in a fraction of its time.
    """
    if _RAW.search(html):
        return None
    builder, at = _TreeBuilder(), 0
    for token in _PLAIN.finditer(html):
        if token.start() != at:
            return None
        at = token.end()
        tag, attributes, closed, end, text = token.groups()
        if text is not None:
            builder.handle_data(unescape(text) if "&" in text else text)
        elif end is not None:
            builder.handle_endtag(end.lower())
        else:
            attrs = [(k.lower(), v) for k, v in _ATTRIBUTE.findall(attributes)] if attributes else []
            (builder.handle_startendtag if closed else builder.handle_starttag)(tag.lower(), attrs)
    return builder.root if at == len(html) else None


# Lower-case tags with double-quoted attributes, and text between them. Left out is
# what XML reads differently: raw content, end tags of void elements, namespaces.
_TIDY = re.compile(
    rf'[^<]*(?:<(?:/(?!(?:{"|".join(sorted(VOID_ELEMENTS))})>)[a-z][a-z0-9]*'
    rf'|(?!{_RAW_ELEMENTS})[a-z][a-z0-9]*(?:[ \n]+(?!xmlns)[a-z][a-z0-9-]*="[^"&<\t\n\r]*")*[ \n]*/?)>[^<]*)*\Z'
)


def _parse_tidy(html: str) -> ElementTree.Element | None:
    """The tree of a page whose plain tags are all closed in order, else None.

    Such a page is XML once its character references are decoded, and has the
    same tree as HTML.
    """
    if not _TIDY.match(html):
        return None
    if "&" in html:
        html = re.sub("&[^<]*", lambda text: escape(unescape(text[0]), quote=False), html)
    try:
        return ElementTree.fromstring("<page>" + html.replace("\r", "&#13;") + "</page>")
    except (ElementTree.ParseError, ValueError):
        return None


def parse_html(html: str) -> Element | ElementTree.Element:
    tidy = _parse_tidy(html)
    if tidy is not None:
        return tidy
    plain = _parse_plain(html)
    if plain is not None:
        return plain
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _text(element: Element | ElementTree.Element) -> str:
    return "".join(element.itertext())


def _none_if_empty(s: str | None) -> str | None:
    return s if s else None


def discography_albums(html: str):
    """Album rows of a discography page.

    Every table row after the document's first one is an album until the
    first row whose first cell has no link. Returns ``(rows, error)`` where a
    row is ``(album_url, album_name, album_type, year_text, review)``; a row
    with fewer than four cells before the end rejects the whole page.
    """
    rows = []
    for tr in list(parse_html(html).iter("tr"))[1:]:
        cells = list(tr.iter("td"))
        if not cells:
            return [], "row without cells"
        link = next(cells[0].iter("a"), None)
        if link is None:
            break
        if len(cells) < 4:
            return [], "short row"
        href = link.get("href")
        if href is None:
            return [], "link without href"
        rows.append(
            (
                href,
                _none_if_empty(_text(link)),
                _none_if_empty(_text(cells[1])),
                _none_if_empty(_text(cells[2])),
                _none_if_empty(_text(cells[3]).strip()),
            )
        )
    return rows, None


def album_track_cells(html: str):
    """Track rows of an album page.

    Returns ``(found, rows)``: ``found`` is whether the page has a table whose
    class is exactly ``display table_lyrics``; rows are the stripped texts of
    the first three cells of each row classed ``even`` or ``odd`` (a missing
    cell gives an empty text). Other rows, such as lyrics and totals, are
    skipped.
    """
    table = None
    for candidate in parse_html(html).iter("table"):
        if candidate.get("class") == "display table_lyrics":
            table = candidate
            break
    if table is None:
        return False, []
    rows = []
    for tr in table.iter("tr"):
        if not {"even", "odd"} & set((tr.get("class") or "").split()):
            continue
        cells = [_text(td).strip() for td in tr.iter("td")][:3]
        cells += [""] * (3 - len(cells))
        rows.append((cells[0], cells[1], cells[2]))
    return True, rows


_NUMBER_DOT = re.compile(r"(.+)\.")


def clean_track_number(text: str | None) -> str | None:
    """Drop the last dot that follows at least one character: ``1.`` is ``1``
    and ``1.2`` is ``12``."""
    if text is None:
        return None
    return _NUMBER_DOT.sub(r"\1", text) or None


def _parsed(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The columns that name the fetch, with what its page holds."""
    head = ["kind", "url", "attempt", "status"]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in head), *columns.values()], names=[*head, *columns])


def _rows_type(*fields: str) -> pa.DataType:
    return pa.list_(pa.struct([(f, pa.string()) for f in fields]))


def parse_discography_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["album_url", "album_name", "album_type", "year_text", "review"]
    for batch in batches:
        albums, errors = [], []
        for status, body in zip(batch.column("status").to_pylist(), batch.column("body").to_pylist()):
            rows, error = (None, None) if status is None or body is None else discography_albums(body)
            albums.append(None if rows is None or error else [dict(zip(fields, row)) for row in rows])
            errors.append(error)
        yield _parsed(batch, albums=pa.array(albums, _rows_type(*fields)), error=pa.array(errors, pa.string()))


def parse_album_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, tracks, errors = [], [], []
        for status, body in zip(batch.column("status").to_pylist(), batch.column("body").to_pylist()):
            if status is None or body is None:
                found.append(None)
                tracks.append(None)
                errors.append(None)
                continue
            has_table, rows = album_track_cells(body)
            found.append(has_table)
            errors.append(None if has_table else "no track table")
            tracks.append(
                [
                    {
                        "track_number": clean_track_number(_none_if_empty(num)),
                        "track_name": _none_if_empty(name.replace("\n", " ")),
                        "track_length": _none_if_empty(length),
                    }
                    for num, name, length in rows
                ]
            )
        yield _parsed(
            batch,
            found=pa.array(found, pa.bool_()),
            tracks=pa.array(tracks, _rows_type("track_number", "track_name", "track_length")),
            error=pa.array(errors, pa.string()),
        )
