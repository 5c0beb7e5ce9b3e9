"""Main text of made-up pages: what stays, what goes, and broken markup."""

from __future__ import annotations

import time

import pytest

from riffhouse.llm import html_text
from tests.llm.conftest import prose

STORY = [f"{prose(i, 30).capitalize()}." for i in range(4)]
BODY = "<h1>A short title</h1>" + "".join(f"<p>{p}</p>" for p in STORY) + "<p>The end.</p>"
TEXT = "\n".join(["A short title", *STORY, "The end."])


@pytest.mark.parametrize("page", [
    f"<html><head><title>x</title></head><body><nav><a href=a>Home</a></nav><article>{BODY}</article><footer>Imprint</footer>",
    f"<div class='has-sidebar'><div class=content>{BODY}</div><div class=sidebar><p>{STORY[0]}</p></div></div>",
    f"<body><form action='/'>{BODY}<input name=q></form>",
    f"<div class='job-search-advice'>{BODY}</div>",
    f"<div title='what was hidden'>{BODY}</div>",
    f"<svg/><div><a href=/>Home</a> | <a href=/b>About</a></div><div>Log in</div><div>{BODY}</div><div>Terms</div><div>© 2024 Example Ltd</div>",
    f"<ul><li><a href=/>Home</a><li><a href=/b>About us and the company</a></ul>{BODY}<p>© 2024 Example Ltd, all rights reserved</p>",
    f"<main>{BODY}</main><section id=comments><h2>Comments</h2>{''.join(f'<p>{p}</p>' for p in STORY * 3)}</section>",
    f"<div>{BODY.replace('<p>The end', '<div class=ad>Buy this now, it is cheap and good for you</div><p>The end')}</div>",
    f"<article><p>Another story</p></article><div>{BODY}</div>",
    f"<script>var a = '<p>no</p>';</script><!-- <p>no</p> --><div data-x='a > b'>{BODY}</div><style>p {{}}",
])
def test_only_the_article_stays(page):
    assert html_text.main_text(page) == TEXT


def test_short_and_broken_pages():
    assert html_text.main_text("") == html_text.main_text("<p></p><br>") == ""
    assert html_text.main_text("Just a &lt;word&gt; &amp; more\n text") == "Just a <word> & more text"
    assert html_text.main_text("<p>One<p>Two <b>and <i>three</b> four") == "One\nTwo and three four"
    assert html_text.main_text("<title>Unclosed<p>Text of the page") == "Unclosed\nText of the page"
    assert html_text.main_text("1 < 2 <b") == "1 < 2 <b"


@pytest.mark.parametrize("piece", ["<b ", '<a "', "<a '>", "<div>", "<svg>", "<!--", "</p>", "<p class=x", '"> " <a ', "<div class=ad>", "&amp"])
def test_broken_tags_take_time_in_proportion(piece):
    start = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 4
