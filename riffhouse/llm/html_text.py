"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element leaves one line. A line weighs as
much as it has text outside links; lines of menus, notices and other marked
surroundings weigh nothing. Summed over windows of ``WINDOW`` lines, the weights
surge where the main text begins and dive where it ends, and all lines between
these points stay except the marked ones. Headings right before the surge and
paragraphs right after the dive belong to the text.

Tags and class names only help to weigh. A form or a class name such as
``has-sidebar`` marks nothing where it holds the page's heading and most of its
text, and ``article`` and ``main`` elements decide only where they hold most of it.

Defined results: NULL and broken pages give what text they have or an empty
string, repeated rows give equal texts, an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from riffhouse.llm.batches import map_texts

WINDOW = 3
#: Characters in a window that make a surge, or this share of the fullest window if that is less.
SURGE, SURGE_SHARE = 120, 0.3
TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-z][a-z0-9-]*+))", re.I)
TAG_END = re.compile(r"""((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""")
#: Elements whose content is no text of the page. Without an end tag, scripts and styles go on to the end of the page.
UNREAD = {name: re.compile(rf"</{name}\b[^>]*>?", re.I) for name in ("script", "style", "template", "noscript", "textarea", "iframe", "svg", "title")}
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: These end where the next one starts.
SINGLE = frozenset("p li option tr td th dt dd".split())
#: Elements around an article, wherever they stand.
SURROUNDINGS = frozenset("nav aside footer menu dialog select button head".split())
#: Words in class, id or role that mark surroundings.
NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|complementary|contentinfo|search)(?:$|[\s_-])""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")


class Line(NamedTuple):
    """A block's text. ``plain`` characters lie outside links; ``marks`` are the
    numbers of the elements around it that may be surroundings."""

    text: str
    plain: int
    element: str
    marks: tuple[int, ...]
    inside: bool


def tags(page: str) -> Iterator[tuple[int, int, str, str, bool]]:
    """(start, end, name, attributes, whether it closes) of everything that is no text.

    A tag may hold ``>`` in quotes. Once quotes don't match, tags end at the
    first ``>``, so that no page is read more than twice.
    """
    at, quoted, missing = 0, True, set()
    while tag := TAG.search(page, at):
        name, closes = (tag[2] or "").lower(), bool(tag[1])
        if tag[0] == "<!--":
            end = page.find("-->", tag.end())
            at = end + 3 if end >= 0 else len(page)
            yield tag.start(), at, "", "", False
            continue
        rest = TAG_END.match(page, tag.end()) if quoted else None
        quoted = rest is not None
        end = rest.end() if rest else page.find(">", tag.end()) + 1
        if not end:
            return
        attributes = page[tag.end() : end - 1]
        if name in UNREAD and not closes and not attributes.endswith("/"):
            close = None if name in missing else UNREAD[name].search(page, end)
            if close:
                end = close.end()
            elif name in ("script", "style"):
                end = len(page)
            else:
                missing.add(name)
            name = ""
        at = end
        yield tag.start(), end, name if name not in UNREAD else "", attributes, closes


def _surrounds(name: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element belongs to the surroundings for certain, and whether
    it may; a page's own header does, an article's heading does not."""
    certain, possible = name in SURROUNDINGS or name == "header" and not inside, name == "form"
    if name not in ("html", "body", "article", "main"):
        for key, value in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'").lower()
            possible |= key in ("class", "id", "role") and bool(NAMES.search(value))
            certain |= key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and bool(re.search(r"display\s*:\s*none", value))
    return certain, possible


def lines(page: str) -> tuple[list[Line], set[int], set[int]]:
    """The page's lines, the numbers of elements that are surroundings for
    certain, and of those that hold a first-level heading."""
    out: list[Line] = []
    parts: list[str] = []
    stack: list[tuple[str, tuple[int, ...], bool]] = [("", (), False)]
    certain, headed, links, marks, linked, at = set(), set(), 0, 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            block = next((name for name, *_ in reversed(stack) if name in BLOCKS), "")
            out.append(Line(text, max(0, len(text) - linked), block, *stack[-1][1:]))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if links else 0

    for start, end, name, attributes, closes in tags(page):
        read(page[at:start])
        at = end
        if name == "br":
            parts.append(" ")
        if not name or name in VOID and name != "hr":
            continue
        if name == "a":
            links = 0 if closes else 1
        if name in BLOCKS:
            close()
        if closes:
            depth = next((i for i in range(len(stack) - 1, max(0, len(stack) - 100), -1) if stack[i][0] == name), 0)
            if depth:
                if stack[depth - 1][1:] != stack[-1][1:]:
                    close()
                del stack[depth:]
        elif name != "hr":
            if name in SINGLE and stack[-1][0] == name:
                stack.pop()
            around, inside = stack[-1][1:]
            sure, may = _surrounds(name, attributes, inside)
            if sure or may:
                close()
                marks += 1
                around = (*around, marks) if len(around) < 100 else around
                certain |= {marks} if sure else set()
            if name in ("h1", "article", "main"):
                headed.update(around)
            stack.append((name, around, inside or name in ("article", "main")))
    read(page[at:])
    close()
    return out, certain, headed


def weights(found: list[Line], certain: set[int], headed: set[int]) -> list[int | None]:
    """What each line weighs; None for lines of the surroundings."""
    held: dict[int, int] = {}
    for line in found:
        for mark in line.marks:
            held[mark] = held.get(mark, 0) + line.plain
    total = sum(line.plain for line in found)
    # What holds the page's heading and most of its text is no surrounding.
    whole = {m for m, plain in held.items() if m not in certain and 2 * plain > total and (m in headed or 10 * plain > 9 * total)}
    free = [whole.issuperset(line.marks) for line in found]
    inside = sum(line.plain for line, f in zip(found, free, strict=True) if f and line.inside)
    article = 2 * inside > sum(line.plain for line, f in zip(found, free, strict=True) if f)
    return [(line.plain + article * SURGE if line.inside or not article else None) if f else None for line, f in zip(found, free, strict=True)]


def main_text(page: str) -> str:
    """The lines between surge and dive, without marked ones."""
    found, *marks = lines(page)
    rows = [(line, weight) for line, weight in zip(found, weights(found, *marks), strict=True) if weight is not None]
    sums = [sum(weight for _, weight in rows[i : i + WINDOW]) for i in range(len(rows))]
    least = min(SURGE, SURGE_SHARE * max(sums, default=0))
    # In a window that surges, the text begins with the first line that has a share of it.
    heavy = [i for i, (_, weight) in enumerate(rows) if WINDOW * weight >= least and max(sums[max(0, i - WINDOW + 1) : i + 1]) >= least]
    if not heavy:
        return "\n".join(line.text for line, _ in rows)
    first, last = heavy[0], heavy[-1]
    while first and rows[first - 1][0].element in HEADINGS:
        first -= 1
    while last + 1 < len(rows) and rows[last + 1][0].element == "p" and rows[last + 1][1] and rows[last + 1][0].text[0] != "©":
        last += 1
    return "\n".join(line.text for line, _ in rows[first : last + 1])


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` without html, plus its main ``text`` and n_chars."""

    def run(texts: list[str]) -> list[tuple]:
        found = [main_text(t) for t in texts]
        return [(t, len(t)) for t in found]

    return map_texts(pages, "html", "text string, n_chars long", run)
