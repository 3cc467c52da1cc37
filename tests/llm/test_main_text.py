"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import queries
from tillwise.llm.main_text import (
    extract_main_text,
    line_block_sums,
    main_text,
    find_candidate_spans,
)
from tillwise.operators.columns import create_local_dataframe

FIRST, SECOND, ASIDE = (
    " ".join(generate_prose(Random(seed), 60).split()) for seed in range(3)
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 30 + "</ul>"
HTML_FRAGMENTS = [*"<>/='\"& x", "<p", "</p>", "<!--", "<script", "<article>", "<a>"]


def test_candidate_spans_follow_rise_and_drop_in_text_density():
    sums = line_block_sums([4, 0, 0, 0, 9, 90, 0, 50, 0, 0, 0, 7], window=2)
    assert sums == [4, 0, 0, 9, 99, 90, 50, 50, 0, 0, 7, 7]
    assert list(find_candidate_spans(sums)) == [slice(0, 1), slice(3, 8), slice(10, 12)]


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><header>{ASIDE}</header><nav>{MENU}</nav><article>{BODY}</article>"
        f"<aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
        f"<div>{MENU}</div><div>Buy now</div><div><div>{BODY}</div></div><div>&copy; Us</div>",
        f"<table><tr><td>{MENU}<td>{BODY}</table><div><div>All rights reserved</div></div>",
        f"<div class='cookie-notice'>{ASIDE}</div><div class='post has-sidebar'>{BODY}</div>"
        f"<div id=comments><article>{ASIDE} {ASIDE} {ASIDE}</article></div>",
        f"<article>{BODY}<form><p>{ASIDE}</form><div class=comments>{ASIDE}</div></article>",
        f"<article>{BODY}</article><div><p>{ASIDE}</div><article>A teaser</article>",
        f"<div class=a>Sale!</div><div class=b>{BODY}</div><div class=c>{ASIDE[:200]}</div>",
        f"<div>{BODY.replace('<p>', '<div><div><ins class=ad>Sale!</ins></div></div><p>')}</div>",
        f"<div class=a>{BODY.replace('</h1>', '</h1></div><div class=b>')}</div>",
        f"<form><div class=sidebar-left>{ASIDE}<main>{BODY}</main></div></form>",
        f"<form><nav>{MENU}</nav><article>{BODY}</article><div>{ASIDE}</div></form>",
        f"<div class=sidebar-left>{ASIDE}<article>{BODY}</article></div><div>&copy; Us</div>",
        f"<article class='post comments-open'>{BODY}<div class=comments><article>{ASIDE}</article>"
        f"</div></article><div id=replies><article>{ASIDE} {ASIDE} {ASIDE}</article></div>",
        f"<div><div class=post-header>{BODY.replace('</h1>', '</h1>By someone</div>')}</div>",
        f"<div><p>{ASIDE}</div><main>{BODY}</main><div><p>{ASIDE}</div>",
        f"<script>'</p><p>{ASIDE}'</script><!-- <p>{ASIDE} --><style>p{{}}</style>{BODY}"
        f"<p hidden>{ASIDE}<div style='display: none'>{ASIDE}</div><svg/><noscript>x</noscript>",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "furniture",
    [
        f"<div id=comments><article>{ASIDE}</article></div>",
        f"<aside><article>{BODY}</article></aside>",
        f"<div hidden><article>{BODY}</article></div>",
        f"<form><h1>Sign up</h1><p>{ASIDE}</form>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(furniture):
    assert main_text(furniture) == ""


def test_prefers_short_article_over_long_teaser():
    page = (
        f"<article>Brief.</article><div class=related><article>{BODY}</article></div>"
    )
    assert main_text(page) == "Brief."


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#x1F600; &quo", "a &amp; <b> 😀 &quo"),
        (
            "<p> one\n\t<b>tw</b>o <a title='>'>three</a> <p>1 < 2",
            "one two three\n1 < 2",
        ),
        ("<p><b>open<br><P>next</i></p></p>", "open\nnext"),
        (
            "a<div><div><div></div></div></div><div class=ad>x</div><p><a href=x>b</a>",
            "a\nb",
        ),
        ("<header><h1>Title</h1>By someone</header><ul><li>a<li>b</ul>", "Title\na\nb"),
        ("x&#" + "9" * 5000 + ";<a href='cut off", "x\ufffd"),
    ],
)
def test_blocks_are_decoded_trimmed_and_never_dropped(inner, expected):
    assert main_text(f"<article>{inner}") == expected


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<b x='", "<div>", "</i>", "<script>", "<", "&"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert main_text(f"<article><p>{FIRST}</p>" + piece * 100_000).startswith(FIRST)


def test_handles_null_empty_long_and_duplicate_pages(spark):
    long_page = f"<p>{FIRST}" * 5000
    cases = [
        (None, ""),
        ("", ""),
        (MENU, ""),
        ("bare", "bare"),
        (BODY, ARTICLE),
        (BODY, ARTICLE),
    ]
    cases.append((long_page, "\n".join([FIRST] * 5000)))
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, [case[:1] for case in cases], "html string"),
        "text",
    )
    assert_same_rows(extract_main_text(pages_df).select("html", "text"), cases)
    assert preserves_conflicting_columns(extract_main_text(pages_df))
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_element_from_each_page(spark, sample_data):
    expected = []
    for page_id, url, page in rows(queries.read_table(spark, sample_data, "pages")):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_data), expected)
