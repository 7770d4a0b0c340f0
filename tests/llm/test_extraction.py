"""Tests for main-text extraction on the sample pages and synthetic layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stargauge.llm import queries
from stargauge.llm.extraction import (
    extract_article_text,
    composite_density,
    extract_main_text,
)
from stargauge.llm.tables import SCHEMAS
from tests.llm.layouts import Layout
from tests.llm.rows import (
    sort_rows,
    generate_text,
    read_parquet_rows,
    table,
    collect_sorted_rows,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 25)
THIRD = generate_text(3, 90)
NOISE = generate_text(4, 22)
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
STORY = f"<h1>Title</h1>{BODY}"
EXPECTED = f"Title {FIRST} Short. {SECOND} {THIRD}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><a href='/u'>reader</a><p>{generate_text(seed, 150)}</p></div>"
    for seed in range(10, 16)
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main><article>{STORY}</article>"
    f"<section id=comments><article>{COMMENTS}</article></section></main><aside>{NOISE}</aside><footer>{NOISE}</footer>",
    "class names": f"<div class='cookieBar'>{NOISE}</div><div class='page has-sidebar'><div class=post>{STORY}</div>"
    f"<div id=sidebar><p>{NOISE}</p></div></div><div class='comment-list'>{COMMENTS}</div>",
    "no hints": f"<div>{LINKS}</div><div>{NOISE}</div><div><div>{STORY}</div><div><p>{NOISE}</p>{LINKS}</div></div>"
    f"<div><p>{NOISE}</p></div>",
    "no hints and one class": f"<div class=row>{LINKS}</div><div class=row>{STORY}</div><div class=row>{NOISE}</div>",
    "unnamed remarks": f"<div>{LINKS}</div><div>{STORY}</div><div><h3>6 Comments</h3>{COMMENTS}</div>",
    "table": f"<table><tr><td colspan=2>{NOISE}<tr><td>{LINKS}<td>{STORY}<tr><td>{NOISE}</table>",
    "inside a form": f"<form><div>{LINKS}</div><div>{STORY}</div><div class=footer>{NOISE}</div></form>",
    "misleading wrapper": f"<div class=content-sidebar-wrap><article>{STORY}</article></div><p>{NOISE}</p>",
    "furniture inside": f"<article><header><h1>Title</h1></header><p>{FIRST}<div class=ad>{NOISE}</div><p>Short."
    f"<form><p>{NOISE}</form><p>{SECOND}</p><div>{LINKS}</div><p hidden>{NOISE}<p>{THIRD}</article>",
    "sections": f"<article><h1>Title</h1><section><p>{FIRST}<p>Short.</section><section><p>{SECOND}<p>{THIRD}",
    "title beside the text": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div><div>{NOISE}</div>",
    "split in two": f"<div>{LINKS}</div><div class=text><h1>Title</h1><p>{FIRST}<p>Short.</div><div>{LINKS}</div>"
    f"<div class=text><p>{SECOND}<p>{THIRD}</div>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{FIRST}<br><br>Short.<br>{SECOND}<hr>{THIRD}</div><div>{NOISE}",
    "unlike parts": f"<div>{LINKS}</div><div><h1>Title</h1><div class=lead>{FIRST}</div><h2>Short.</h2>"
    f"<div><p>{SECOND}<p>{THIRD}</div></div><div>{NOISE}</div>",
    "named wrapper": f"<div class=content-sidebar-wrap><div>{STORY}</div><div class=sidebar>{NOISE}</div></div>{NOISE}",
    "bare": STORY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_article_text(page) == EXPECTED


@pytest.mark.parametrize(
    ("style", "share"), [("tags", 1), ("names", 1), ("codes", 0.98), ("none", 0.98)]
)
def test_exact_match_rate_on_random_layouts(style, share):
    pages = [Layout(seed, style) for seed in range(1000, 1300)]
    assert sum(
        extract_article_text(page.html) == page.article for page in pages
    ) >= share * len(pages)


@pytest.mark.parametrize("title", ["Cats &amp; dogs | Site", "Site: Cats &amp;\n dogs"])
def test_title_tag_distinguishes_headline_from_site_name(title):
    post = f"<div><div><h2>Cats &amp; <i>dogs</i></h2></div><p>{SECOND}</p></div>"
    page = f"<title>{title}</title><div><h1>Site</h1><p>{NOISE}</p></div>{LINKS}{post}<div>{COMMENTS}</div>"
    assert extract_article_text(page) == f"Cats & dogs {SECOND}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#x21; &eacute;&nbsp;&copy", "a &lt; b! é ©"),
        (
            "<p>un<b>break</b>able <a href='/x?a>b'>link</a>\n\t text<P>next",
            "unbreakable link text next",
        ),
        (
            "<p>1 < 2<!-- <p>no --> and<script>x='</p><p>no'</script> 3 > 2</p>",
            "1 < 2 and 3 > 2",
        ),
        ("<p><b>left open<br><p>second</b></i></div>", "left open second"),
        ("<p>cut off <a href='", "cut off"),
        ("plain text", "plain text"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>end</footer>",
            "",
        ),
    ],
)
def test_markup_edge_cases(markup, text):
    assert extract_article_text(markup) == text


def test_links_reduce_composite_density():
    assert (
        composite_density(400, 4, 0, 0, 0.2)
        > composite_density(400, 4, 100, 2, 0.2)
        > 0
    )
    assert composite_density(400, 4, 400, 4, 0.2) == 0


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& x",
                "<p>",
                "</p>",
                "<a href=x>",
                "</a>",
                "<div>",
                "<li>",
                "<!--",
                "<td>",
            ]
        )
    )
)
def test_whitespace_is_normalised_for_malformed_html(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, larger_data):
    expected = []
    for page_id, url, page_html in read_parquet_rows(
        larger_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, larger_data)) == sort_rows(
        expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<p>🙂</p>")] * 2,
        (3, "u", "<div>" * 30_000 + long_text),
    ]
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(None, "u", "🙂", 1)] * 2,
        (3, "u", long_text, len(long_text)),
    ]
    assert collect_sorted_rows(
        extract_main_text(table(spark, rows, SCHEMAS["pages"]))
    ) == sort_rows(expected)
    assert extract_main_text(table(spark, [], SCHEMAS["pages"])).count() == 0
