"""Tests for main content extraction from HTML. All pages in this file are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import write_corpus
from tests.support import (
    LARGE_DATA_CONF,
    collect_sorted_rows,
    sample_shop_path,
    settings,
)
from tillhouse.llm import jobs
from tillhouse.llm.html_blocks import Page

BOILERPLATE_PAGE_TEMPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style><script>"</p><article>"</script></head>
<body class="sidebar-left"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home<li>More</ul></nav>
<div id="cookieNotice">We use cookies</div><div class="wrap has-sidebar">{opening}
<h1>Title</h1><p>One <b>bo</b>ld
   line<br>more<div class="ad-slot">Buy</div><p hidden>Hidden<p><a href="/x">A link</a>
<ul><li>First<li>Second</ul><form><label>Mail</label></form><h2 id="cookies">Cookies</h2>
<section class="comments"><article><p>A very long reader's comment, longer than all the rest of it</article></section>
{closing}<aside>Elsewhere</aside></div><footer>Imprint</footer></body></html>"""


def alone(markup: str) -> str:
    page = Page(markup)
    return page.text(page.best_path())


@pytest.mark.parametrize(
    "opening", ["<article>", "<main>", "<div class=x7>", "<SECTION class='post'>"]
)
def test_removes_boilerplate_around_article(opening):
    page = BOILERPLATE_PAGE_TEMPLATE.format(
        opening=opening, closing=f"</{re.search('[a-zA-Z]+', opening)[0]}>"
    )
    assert alone(page).split("\n\n") == [
        "Title",
        "One bold line more",
        "A link",
        "First",
        "Second",
        "Cookies",
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F642; &eacute&nbsp; x", "<p> &amp; é🙂 é x"),
        ("<p>a<!-- <p>b --> c<p title='x>y'>d<p class=\"cut", "a c\n\nd"),
        ("<p><b>a<p>b</b>c</i></div><p>d<script>never closed", "a\n\nbc\n\nd"),
        (
            "<article><header><h1>T</h1></header><div><p>a</div>b<article>reply</article></article>",
            "T\n\na\n\nb",
        ),
        ("<div><a href=/>Home</a> | <a href=/a>About</a></div><p>Text", "Text"),
        ("<form><nav>n</nav><main><p>Text</main></form>", "Text"),
        ("<p>a <svg/> b <path d='' /> c", "a b c"),
        ("<div>Site</div><div><p>The story</div><div>Legal</div>", "The story"),
        (
            "<div class=c1>Site</div><div class=c2>The story</div><div class=c2>goes on</div>",
            "The story\n\ngoes on",
        ),
        (
            "<title>T | Site</title><div><h1>Site</h1></div><div><h1>T</h1><div>The story",
            "T\n\nThe story",
        ),
        pytest.param(
            f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�", id="long references"
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep nesting"),
        pytest.param("<p>a" + "<a b='" * 20_000, "a", id="unclosed tags"),
    ],
)
def test_extracts_text_from_edge_case_markup(markup, text):
    assert alone(markup) == text


@pytest.mark.parametrize("scale", [{}, LARGE_DATA_CONF], ids=["small", "huge"])
def test_host_level_content_path_overrides_page_level_heuristic(spark, tmp_path, scale):
    def make_page(number: int, article: str, comment: str) -> str:
        return f"<div class='n{number} k'><div class=a><p>{article}</div></div><div class=b><p>{comment}</div>"

    outlier_page = make_page(99, "Brief.", "Chatter that goes on and on.")
    long_text = "word " * 300_000 + "end"
    pages = [
        (
            i,
            f"https://News.example.com/{i}",
            make_page(i, f"The whole of story {i}.", "Nice."),
        )
        for i in range(60)
    ]
    pages += [
        (60, "http://me@news.example.com:80/?a", outlier_page),
        (61, "http://other.example.com", outlier_page),
    ]
    pages += [
        (62, None, outlier_page),
        (63, pages[0][1], f"<article>{long_text}"),
        (64, "not a url", None),
        pages[0],
    ]
    pages += [
        (None, pages[0][1], ""),
        (65, pages[0][1], make_page(7, "", "Only chatter.")),
    ]
    expected = {
        60: "Brief.",
        61: "Chatter that goes on and on.",
        62: "Chatter that goes on and on.",
        63: long_text,
    }
    expected |= {
        64: "",
        65: "",
        None: "",
        **{i: f"The whole of story {i}." for i in range(60)},
    }
    with settings(spark, scale):
        result = collect_sorted_rows(
            jobs.page_texts(spark, write_corpus(tmp_path, pages=pages))
        )
    assert len(result) == len(pages) and set(result) == {
        (i, url, expected[i], len(expected[i])) for i, url, _ in pages
    }


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for page in pq.read_table(
        f"{sample_shop_path('sf0.01')}/pages.parquet"
    ).to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append((page["page_id"], "\n\n".join(filter(None, blocks))))
    assert collect_sorted_rows(
        jobs.page_texts(spark, sample_shop_path("sf0.01")), "page_id", "text"
    ) == sorted(expected)
