"""Test main-text extraction on hand-written HTML pages. All sites and content are synthetic."""

import html
import re

import pytest

from gapsight.llm import queries
from gapsight.llm.html_blocks import Page
from gapsight.llm.html_extraction import extract_main_text
from gapsight.operators import lookup
from tests.llm.support import make_pages_df
from tests.support import collect_sorted

BOILERPLATE_HTML = """
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies on this very fine site.</div>
<aside>Elsewhere on the site</aside><div id="sidebar2">More things to read</div>
<form><label>Search</label><input></form><footer>Imprint and small print</footer>
"""


def own_text(source):
    page = Page.of(source)
    return page.text_at(page.best().path) if page.best() else ""


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            f"{BOILERPLATE_HTML}<article><h1>Title</h1><p>One\n two<p>End</article>",
            "Title One two End",
        ),
        (
            f"{BOILERPLATE_HTML}<div class='post-7'><p>Only <b>bo</b>ld<br>text</div>",
            "Only bold text",
        ),
        (
            "<article>&amp;amp; &lt;p&gt; &#233;&#x41;&nbsp; 1 < 2</article>",
            "&amp; <p> éA 1 < 2",
        ),
        (
            "<article>a<script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->b</article>",
            "ab",
        ),
        (
            "<article><header><h1>T</h1></header>x<div class=ad>Buy</div>y</article>",
            "T x y",
        ),
        (
            "<article>x<section id='comments'><article>A reply</article></section></article>",
            "x",
        ),
        ("<article><p title='a>b'>x<span hidden>y</span></i></p></div>z", "x z"),
        (
            "<main><h1>T</h1><div><div class='post-body'>Long text</div></div></main>",
            "T Long text",
        ),
        (
            "<main><div class='post'>The whole post</div><div>Unnamed</div></main>",
            "The whole post",
        ),
        ("<div class='has-sidebar'><main>Text</main></div>", "Text"),
        ("<div><a href=a>A menu link</a></div><div>Real words</div>", "Real words"),
        (
            "<table><tr><td><a href=a>Link</a><td class=story>Cell text</table>",
            "Cell text",
        ),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd"),
        ("<title>Name</title>Bare text", "Bare text"),
        ("<nav>Only a menu</nav>", ""),
    ],
    ids=lambda value: value[-20:],
)
def test_extracts_main_text_from_page(source, text):
    assert own_text(source) == text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            f"<form id=page>{BOILERPLATE_HTML}<main>Text<form>Reply</form></main></form>",
            "Text",
        ),
        (
            f"<div class=content-sidebar-wrap>{BOILERPLATE_HTML}<article><h1>T</h1>x</article>",
            "T x",
        ),
        (
            "<article class='comments-open'><h1>T</h1>x<p class=comment>No</p></article>",
            "T x",
        ),
        (
            "<div class=post><div class=post-header><h1>T</h1></div><p>Text</div>",
            "T Text",
        ),
        (
            "<div class=related><article><h1>A long teaser</h1></article></div><article>x",
            "x",
        ),
        (
            "<div class=promo><article><h1>A long teaser</h1></article></div><div class=post>x",
            "x",
        ),
        (
            "<aside><article><h1>A long teaser</h1></article></aside><div>Words</div>",
            "Words",
        ),
        ("<div hidden><main>An earlier view</main></div><div>Shown</div>", "Shown"),
        ("<div id=comments><article>A reply under no article</article></div>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_distinguishes_article_wrapper_from_boilerplate(source, text):
    assert own_text(source) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<b><i></b>", '<p a="', "<!--", "</b>"]
)
def test_handles_long_malformed_markup(unit):
    assert own_text("<article>text</article>" + unit * 30_000) == "text"


@pytest.mark.parametrize("broadcast_rows", [1_000, -1])
def test_host_consensus_overrides_page_level_selection(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)

    def make_html(page_id, article_text):
        return f"<div class='c{page_id} x'>{article_text}</div><div class='extra'>Ten words or so</div>"

    article_text = "A story that is clearly longer than the rest"
    rows = [
        (page_id, f"https://a.example/{page_id}", make_html(page_id, article_text))
        for page_id in range(9)
    ]
    rows += [
        (10, "http://user@A.example:80/short", make_html(10, "Brief")),
        (11, "https://a.example/blank", make_html(11, "")),
        (12, "https://b.example/short", make_html(12, "Brief")),
        (13, "https://a.example/other", "<main>Other template</main>"),
    ]
    actual = collect_sorted(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text", "by_consensus"
    )
    assert actual[8:] == [
        (8, article_text, True),
        (10, "Brief", True),
        (11, "", True),
        (12, "Ten words or so", True),
        (13, "Other template", False),
    ]


def test_returns_one_row_per_edge_case_input(spark):
    long_html = "<article>" + "<p>wörd 😀" * 50_000
    rows = [
        (1, "x", None),
        (2, "", ""),
        (3, None, "<p>a"),
        (3, None, "<p>a"),
        (None, "//h", long_html),
    ]
    assert collect_sorted(
        extract_main_text(make_pages_df(spark, rows)),
        "page_id",
        "url",
        "text",
        "n_chars",
    ) == [
        (1, "x", "", 0),
        (2, "", "", 0),
        (3, None, "a", 1),
        (3, None, "a", 1),
        (None, "//h", " ".join(["wörd 😀"] * 50_000), 349_999),
    ]
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    actual = collect_sorted(
        queries.html_main_text(spark, sample_dir), "page_id", "text"
    )
    assert actual == [
        (page_id, extract_article_text(source)) for page_id, source in pages
    ]
