"""Tests for article extraction from synthetic pages with semantic, non-semantic and malformed HTML."""

import re
from collections import Counter
from html import unescape

import pytest

from barhouse.llm import queries
from barhouse.llm.extraction import main_text, with_main_text
from tests.llm.corpora import (
    collect_row_counts,
    read_sample_rows,
    with_conflicting_columns,
)

ONE, TWO, THREE = (
    f"Paragraph {i} runs on, with commas, clauses, and some length to it."
    for i in range(3)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nShort.\n{TWO}"
BOILERPLATE_HTML = (
    "<p>"
    + "Someone else writes, at great length, about this, that, and more. " * 9
    + "</p>"
)
LINKS_HTML = "".join(
    f'<li><a href="/{i}">A link with a long, long, long label</a>' for i in range(12)
)

PAGES_WITH_BOILERPLATE = {
    "semantic tags": f"<header>{BOILERPLATE_HTML}</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}",
    "class names": f'<div id="cookie-bar">{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div><div class="userComments">{BOILERPLATE_HTML * 9}',
    "no marks": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
    "table layout": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "wrapping form": f'<body class="sidebar"><form><div class="has-sidebar"><main>{ARTICLE_HTML}</main></div></form>',
    "comments as articles": f'<main><article>{ARTICLE_HTML}</article><section id="comments"><article>{BOILERPLATE_HTML * 5}',
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{f'<div><div>{BOILERPLATE_HTML}</div></div>' * 6}</div>",
    "furniture inside": f'<article>{ARTICLE_HTML}<div class="ad">Buy</div><form>Name</form><ul>{LINKS_HTML}</ul></article>',
    "inline furniture": f'<article>{ARTICLE_HTML}<span class="share">Share</span><ins class="advert">Buy</ins></article>',
    "own header": f"<article><header><h1>Title</h1><p>By A</p></header><div><p>{ONE}<p>Short.<p>{TWO}</div>",
    "qualifying names": f'<div class="with-header"><div class="post tag-cookies">{ARTICLE_HTML.replace("h1", "h2")}',
    "header by name": f'<div id=post><div id="post-header"><h1>Title</h1>By A</div><p>{ONE}<p>Short.<p>{TWO}',
    "headline outside": f"<div><h1>Title</h1><div><p>{ONE}<p>Short.<p>{TWO}</div><div>Imprint</div></div>",
    "code and hidden": f'<title>T</title><script>a="<p>"</script><style>p{{}}</style>{ARTICLE_HTML}<p hidden>x<!-- <p>y -->',
    "cut off": f'<![if IE]><![odd]><div>{ARTICLE_HTML}<a href="/x',
    "cut off in a comment": f"<div>{ARTICLE_HTML}<!-- <p>never closed</p>",
    "deep nesting": "<div><span>" * 20_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", PAGES_WITH_BOILERPLATE)
def test_removes_boilerplate(layout):
    assert main_text(PAGES_WITH_BOILERPLATE[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; b&#x21;\n\t&lt;i&gt; c<b>d</b>e <a href=x>f</a></p>",
            "a &amp; b! <i> cde f",
        ),
        ("<p><b>one<br><p>two<br>three<br> <br>four", "one\ntwo three\nfour"),
        (
            "<article>a<ul><li>b<li>c</ul>d<blockquote>e</blockquote><pre> f\n g</pre></article>",
            "a\nb\nc\nd\ne\nf g",
        ),
        (
            f"<div><div><p>{ONE}<p>{TWO}</div><div>Ad</div><div><p>{THREE}</div></div>",
            f"{ONE}\n{TWO}\n{THREE}",
        ),
        (
            f"<main><section><p>{ONE}<p>{TWO}</section><section><h2>End</h2></section>",
            f"{ONE}\n{TWO}\nEnd",
        ),
        (f"<p>a&#{'7' * 5000};b&#xD800;", "a\ufffdb\ufffd"),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (
            f"<nav>Home</nav><ul>{LINKS_HTML}</ul><footer>{BOILERPLATE_HTML}</footer>",
            "",
        ),
    ],
)
def test_handles_block_elements_and_character_references(html, text):
    assert main_text(html) == text


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    expected = Counter()
    for page_id, url, html in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(queries.page_texts(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    text_by_html = {
        None: "",
        "": "",
        ARTICLE_HTML: ARTICLE_TEXT,
        f"<p>{ONE}" * 20_000: "\n".join([ONE] * 20_000),
    }
    rows = [(None, html, 1) for html in text_by_html] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text int")
    )
    assert collect_row_counts(with_main_text(pages_df), "html", "text") == Counter(
        [*text_by_html.items()] * 2
    )
    assert with_main_text(pages_df.limit(0)).isEmpty()
