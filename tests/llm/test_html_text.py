import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    html_to_main_text,
    otsu_threshold_mask,
)
from flightlens.storage.formats import create_small_table
from tests.llm.corpora import by_id, generate_random_text

FIRST = generate_random_text(60, 1)
SECOND = generate_random_text(50, 2)
OTHER = generate_random_text(12, 3)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
)
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\nPart\n{SECOND}\nEnd."
MENU_HTML = "<ul>" + '<li><a href="/a">Section</a>' * 6 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside><footer>{OTHER}",
        f"<div>{MENU_HTML}</div><div>{OTHER}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>{OTHER}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table><p>{OTHER}",
        f'<main>{ARTICLE_HTML}<form>{OTHER}</form><section id="userComments"><p>{generate_random_text(500, 4)}</section></main>',
        f'<div class="has-sidebar"><div class="cookie-notice">{OTHER}</div><div>{ARTICLE_HTML}</div></div>',
        f"<article>{ARTICLE_HTML}</article><div><p>{generate_random_text(200, 5)}<p>{generate_random_text(150, 6)}</div>",
        f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
        f'<title>{OTHER}</title><script>a = "</p>"</script><div>{ARTICLE_HTML}<p hidden>{OTHER}<style>p{{}}</style></div>',
        "<div>"
        + ARTICLE_HTML.replace(
            "<h2>", f'<div class="ad">{OTHER}</div><!-- {OTHER} -->{MENU_HTML}<h2>'
        )
        + "</div>",
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1></header><div>")
        + "</div></article>",
        f'<form><div id="menu">{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class="footer">{OTHER}</div></form>',
        f'<div class="page sidebar-left"><div class="sidebar">{OTHER}</div><div>{ARTICLE_HTML}</div></div>',
        f'<article class="post tag-social category-ads">{ARTICLE_HTML}</article><div class="comments">{OTHER}</div>',
        f'<div class="banner"><h1>Site</h1><p>{generate_random_text(200, 7)}</div><div>{ARTICLE_HTML}</div>',
        "<div>" + ARTICLE_HTML.replace("<h2>", '<h2 id="related-work">') + "</div>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert html_to_main_text(page) == ARTICLE_TEXT


def test_decodes_entities_and_normalizes_whitespace():
    assert (
        html_to_main_text(
            "<p> a &amp;\n\t b<b>c</b> <a href=x>&#233;</a>&lt;p&gt; </p><p>d<br>e"
        )
        == "a & bc é<p>\nd\ne"
    )


def test_preserves_comments_in_highlighted_code():
    code_block = '<pre><code>x = 1 <span class="comment"># one</span></code></pre>'
    assert (
        html_to_main_text(f"<article>{ARTICLE_HTML}{code_block}</article>")
        == f"{ARTICLE_TEXT}\nx = 1 # one"
    )


def test_form_only_page_returns_empty_text():
    assert html_to_main_text(f"<form><h1>Sign in</h1><p>{OTHER}<input></form>") == ""


def test_gaussian_smoothing_and_otsu_threshold():
    assert gaussian_smooth(np.full(3, 2.0), 1) == pytest.approx([2, 2, 2])
    assert otsu_threshold_mask(np.array([0, 9, 1, 8, 2.0])).tolist() == [
        False,
        True,
        False,
        True,
        False,
    ]


HTML_TAGS = ["<p>", "</p>", "<div>", "</div>", "<a href>", "</a>", "<nav>", "<b/>"]
HTML_TAGS += ["<![x", "<!--", "-->", "<", "&#", "text "]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_TAGS), max_size=25).map("".join))
def test_malformed_html_produces_trimmed_lines(page):
    assert all(
        line == " ".join(line.split()) != ""
        for line in html_to_main_text(page).splitlines()
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + FIRST
    long_html = f"<p>{FIRST}</p>" * 5000
    rows = [
        (1, None, None, 0),
        (2, "u", "", 0),
        (None, "u", nested_html, 0),
        (4, "u", long_html, 0),
        (5, "u", MENU_HTML, 0),
    ]
    pages = create_small_table(
        spark, rows * 2, "page_id bigint, url string, html string, text int"
    )
    result = extract_main_text(pages)
    texts = {page_id: row.text for page_id, row in by_id(result, "page_id").items()}
    assert texts == {1: "", 2: "", None: FIRST, 4: "\n".join([FIRST] * 5000), 5: ""}
    assert result.count() == 10 and extract_main_text(pages.limit(0)).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    rows = by_id(queries.page_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"])[1]
        )
        expected_text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert rows[page["page_id"]] == (
            page["page_id"],
            page["url"],
            expected_text,
            len(expected_text),
        )
