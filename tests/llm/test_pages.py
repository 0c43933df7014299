"""Tests for main-text extraction on synthetic websites."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwright.llm import queries
from reelwright.llm.pages import selection
from reelwright.llm.pages.differencing import extract_main_text
from reelwright.llm.pages.lines import parse_lines
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_rows, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"
KEYS = st.lists(st.integers(0, 4), max_size=14)
HTML_FRAGMENTS = [*"<>/='\"&#! a", "<p>", "</p>", "<article>", "<main>", "<h1>", "<div"]


def extract_single_page(html: str) -> str:
    return " ".join(
        line.text for line in selection.select_article_lines(parse_lines(html), ())
    )


def extract_page_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


@given(KEYS, KEYS, st.sampled_from([4, 1000]))
def test_alignment_is_a_longest_common_subsequence(left, right, max_cells):
    lcs_lengths = [0] * (len(right) + 1)
    for left_key in left:
        prev_row = list(lcs_lengths)
        for j, right_key in enumerate(right):
            lcs_lengths[j + 1] = (
                prev_row[j] + 1
                if left_key == right_key
                else max(prev_row[j + 1], lcs_lengths[j])
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(selection, "_MAX_CELLS", max_cells)
        indices = selection.longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_lengths[-1]
    assert all(left[i] in remaining for i in indices)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "plain &amp; simple &#x41;&#66;&eacute;&nbsp;&lt;p&gt;",
            "plain & simple ABé <p>",
        ),
        ("<P>in<B>line</B>\n  kept<BR>apart<p>unclosed", "inline kept apart unclosed"),
        (
            '<script>let a = "</p>";</script><style>p{}</style><!-- <p>no</p> -->yes',
            "yes",
        ),
        ('<p title="a > b">1 < 2</p></div></span><p>on', "1 < 2 on"),
        (
            "<nav>menu</nav><div class='top ad'>buy</div><p>text<form><label>mail</label></form>",
            "text",
        ),
        (
            "<div class='page has-sidebar'><p>text <span hidden>no</span></p><aside>no</aside>",
            "text",
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header><p>text</article>x",
            "Title text",
        ),
        (
            "<article><p>the long story<div id=comments><p>first!</div></article><article>teaser",
            "the long story",
        ),
        (
            "<div>hello</div><div><h1>Title</h1><div><p>the story</div></div><div>bye</div>",
            "Title the story",
        ),
        (
            "<div><a href=/a>one</a> <a href=/b>two</a></div><div>see <a href=/c>this</a></div>",
            "see this",
        ),
        ("<p>cut off<script>never closed", "cut off"),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_text_using_markup_only(html, text):
    assert extract_single_page(html) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_single_page("".join(fragments))
    assert text == " ".join(text.split())


def test_differencing_removes_boilerplate_without_semantic_markup(spark):
    def make_page(section: str, number: int) -> tuple[str, str]:
        html = f"<p>Welcome to {section}<p>Story {number} begins<p>It ends at {number}<p>Goodbye"
        return f"https://example.org/{section}/{number}", html

    pages = [make_page(("news", "sport")[number % 2], number) for number in range(8)]
    other_site_page = "https://example.net/news/2", make_page("news", 9)[1]
    *texts, other_site_text = extract_page_texts(spark, [*pages, other_site_page])
    assert texts == [
        f"Story {number} begins It ends at {number}" for number in range(8)
    ]
    assert other_site_text == "Welcome to news Story 9 begins It ends at 9 Goodbye"


def test_preserves_text_of_duplicate_pages_and_shared_quotes(spark):
    def make_page(path: str, body: str) -> tuple[str, str]:
        return f"http://example.org/{path}", f"<div>Home</div>{body}<div>Imprint</div>"

    quote_template = (
        "<article><p>A saying<p>Opinion {} on it<div>Share this</div></article>"
    )
    pages = [
        make_page("a/1", "<div>First story</div>"),
        make_page("a/2", "<div>Second story</div>"),
        make_page("a/2/?from=feed", "<div>Second story</div>"),
        make_page("a/3", "<div>Second story</div>"),
        make_page("a/4", "<div>Third story</div>"),
        *(
            make_page(f"b/{number}", quote_template.format(number))
            for number in range(3)
        ),
    ]
    stories = ["First story", *["Second story"] * 3, "Third story"]
    assert extract_page_texts(spark, pages) == stories + [
        f"A saying Opinion {n} on it" for n in range(3)
    ]


def test_article_element_is_kept_when_all_neighbors_duplicate_it():
    lines = parse_lines("<div>Today: 3</div><article><p>The very same story</article>")
    assert [line.text for line in selection.select_article_lines(lines, {1})] == [
        "The very same story"
    ]


def test_extraction_handles_edge_cases(spark):
    def make_paragraphs(prefix: str) -> list[str]:
        return [f"{prefix}{number}" for number in range(30_000)]

    template = "".join(f"<div>item {number}</div>" for number in range(9000))
    rows = [
        (1, None, "<p>no address é👩"),
        (1, None, "<p>no address é👩"),
        (2, "", None),
        (3, "not a\nurl", ""),
        (None, "http://example.org/", "<p>no id"),
        (4, "//example.org/a", template + "<p>".join(make_paragraphs("a"))),
        (5, "//example.org/b", template + "<p>".join(make_paragraphs("b"))),
    ]
    result = sorted(
        collect_rows(
            extract_main_text(
                with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
            )
        )
    )
    expected_texts = [
        "no address é👩",
        "",
        "",
        " ".join(make_paragraphs("a")),
        " ".join(make_paragraphs("b")),
    ]
    assert [row[2:4] for row in result] == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_page_texts(spark, []) == []


def test_extracts_articles_from_sample(spark, sample):
    def extract_article_text(html: str) -> str:
        content = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", content)).split())

    pages = collect_rows(
        run_sql("SELECT page_id, url, html FROM pages ORDER BY 1", sample)
    )
    result = sorted(collect_rows(queries.page_texts(spark, sample)))
    assert [row[:3] for row in result] == [
        (page_id, url, extract_article_text(html)) for page_id, url, html in pages
    ]
