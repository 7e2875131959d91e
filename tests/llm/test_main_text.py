"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askmill.llm import jobs
from askmill.llm.html_blocks import extract_blocks
from askmill.llm.main_text import BlockThresholds, extract_main_text, select_main_blocks
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_rows, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FIRST = generate_prose(1, 80)
SECOND = generate_prose(2, 80)
OTHER = generate_prose(3, 80)
MEDIUM = "It was one of the days " * 4 + "again."
KEYWORDS = "cheap flights hotels " * 20
LINKS = '<p><a href="/">Home</a> | <a href=/more>More</a></p>'


def extract_main_texts(page):
    return [
        block.text
        for block in select_main_blocks(extract_blocks(page), BlockThresholds())
    ]


def to_html_paragraphs(*texts):
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "blocks, kept",
    [
        ([LINKS, FIRST, KEYWORDS, f"© {OTHER}"], [FIRST]),
        (
            ["Hello", FIRST, "Short.", "Too.", SECOND, "Share this", LINKS],
            [FIRST, "Short.", "Too.", SECOND],
        ),
        (
            [LINKS, MEDIUM, LINKS, FIRST, "Short.", MEDIUM, LINKS],
            [FIRST, "Short.", MEDIUM],
        ),
        ([LINKS, "<h1>Title</h1>", FIRST, "<h2>Related</h2>", LINKS], ["Title", FIRST]),
        ([f'<p><a href="x">{OTHER}</a></p>', "Alone"], []),
    ],
    ids=["first pass", "short blocks", "likely blocks", "headings", "nothing"],
)
def test_blocks_without_semantic_markup_are_classified_by_content_then_context(
    blocks, kept
):
    assert extract_main_texts(to_html_paragraphs(*blocks)) == kept


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id=cookie-bar><p>{OTHER}</div>
        <article class="post tag-social"><header><h1><a href="#">Title</a></h1></header><p>Short.
        <div class='ad slot'><div>{OTHER}</div>{OTHER}</div><p>{FIRST} <button>Like</button><ul><li>One<li>Two</ul>
        <p hidden>{OTHER}<p>{KEYWORDS}<h2>Related</h2>{LINKS}<form><p>{OTHER}</form></article>
        <section id="comments"><article><p>{OTHER}</p></article></section>
        <div>{OTHER}</div><aside>{OTHER}</aside><footer>{OTHER}"""
    assert extract_main_texts(page) == [
        "Title",
        "Short.",
        FIRST,
        "One",
        "Two",
        KEYWORDS.strip(),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><article>{}</article>{}</main>",
        "<div role=main>{}</div>{}",
        "<div><div class=x1>{}</div>{}</div>",
    ],
    ids=["article in main", "main alone", "unmarked"],
)
def test_keeps_all_paragraphs_in_title_section_and_drops_outside_prose(layout):
    article = to_html_paragraphs("<h1>Title</h1>", "Short.", FIRST, KEYWORDS, "End.")
    page = LINKS + layout.format(article, f"<div><p>{MEDIUM}</p></div>")
    assert extract_main_texts(page) == [
        "Title",
        "Short.",
        FIRST,
        KEYWORDS.strip(),
        "End.",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><article>{}</article>{}</form>",
        "<form><div class=content-sidebar-wrap><article>{}</article>{}",
        "<article class='post comments-open'>{}</article>{}",
    ],
    ids=["form", "two unclosed frames", "article named after its comments"],
)
def test_page_wrapper_is_not_treated_as_boilerplate(layout):
    article = to_html_paragraphs(
        "<h1>Title</h1>", FIRST, f"<form><p>{MEDIUM}</p></form>", SECOND
    )
    page = LINKS + layout.format(
        article, f"<div class=sidebar><h1>More</h1><p>{OTHER}</p></div>"
    )
    assert extract_main_texts(page) == ["Title", FIRST, SECOND]


def test_long_comment_section_with_heading_is_not_treated_as_page_wrapper():
    comments = f"<section class=comments><h1>Comments</h1><article>{to_html_paragraphs(SECOND, OTHER)}</article></section>"
    assert extract_main_texts(
        f"<article><h1>Title</h1><p>{MEDIUM}</article>{comments}"
    ) == ["Title", MEDIUM]


def test_keeps_body_when_title_and_lead_are_in_separate_div():
    assert extract_main_texts(
        f"<div><h1>Title</h1><p>Lead.</div><div><p>{FIRST}</div>"
    ) == ["Title", "Lead.", FIRST]


@pytest.mark.parametrize(
    "markup, kept",
    [
        ("<P>a&amp;b &lt;p&gt; &#233;&#x41;&copy &amp;amp;</P>", ["a&b <p> éA© &amp;"]),
        (
            "<p> un<b>bro</b>ken \n\t&nbsp;line<br>on<br> <br>next",
            ["unbroken line on", "next"],
        ),
        ('<p>a<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->b', ["ab"]),
        (
            '<p title="1 > 0">1 < 2<svg/></i></span></p><![CDATA[x]]><a name=x>end',
            ["1 < 2", "end"],
        ),
        ("<p>cut<!-- never closed <p>no", ["cut"]),
        ('<p>cut<a href="never', ["cut"]),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    ],
    ids=[
        "references",
        "white space",
        "hidden text",
        "stray signs",
        "open comment",
        "open tag",
        "huge numbers",
    ],
)
def test_parses_markup_leniently(markup, kept):
    assert extract_main_texts(f"<article>{markup}") == kept


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > / = " & # p a li br nav main href <!-- <p> </p> <article> x'.split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_blocks_with_normalised_whitespace(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_main_texts("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a href='", "<script ", "<!--", "<b></p>", "<", "<form><h1>x"]
)
def test_pathological_markup_takes_linear_time(piece):
    start = time.process_time()
    extract_main_texts(piece * 100_000)
    assert time.process_time() - start < 10


def test_extracts_text_from_edge_case_rows(spark):
    long_text = generate_prose(4, 100_000)
    duplicate_row = (3, "u", "<main>Same</main>")
    rows = [
        (1, None, None),
        (2, "u", ""),
        duplicate_row,
        duplicate_row,
        (None, "u", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    ).select("page_id", "url", "text")
    assert_rows(
        result_df,
        [
            (1, None, ""),
            (2, "u", ""),
            (3, "u", "Same"),
            (3, "u", "Same"),
            (None, "u", long_text),
        ],
    )
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()


def test_page_texts_job_extracts_exact_article_text_from_sample(spark, sample_folder):
    expected = []
    for page in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, sample_folder), expected)
