"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text, results, read_sample_rows
from tests.support import assert_rows_equal, get_executed_plan, sample_dir
from tillbook.llm import jobs
from tillbook.llm.html_text import extract_main_text, main_text

A, B, C = (random_text(seed, 40) for seed in "abc")
BOILERPLATE_TEXT = random_text("noise", 12)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
ARTICLE_BLOCKS = ["Title", A, "Yes.", B]

PAGES = {
    "tags that say what they hold": (
        f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>"
        f"<aside>{C}</aside><form>{BOILERPLATE_TEXT}</form><footer>{BOILERPLATE_TEXT}</footer>",
        ARTICLE_BLOCKS,
    ),
    "nothing but density to go by": (
        f"<div>{LINKS}</div><div>{BOILERPLATE_TEXT}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS}</div></div>"
        f"<div>{BOILERPLATE_TEXT}</div>",
        ARTICLE_BLOCKS,
    ),
    "comments longer than the article": (
        f"<div>{ARTICLE_HTML}</div><div id='userComments'>{f'<article><p>{C}</p></article>' * 9}</div>",
        ARTICLE_BLOCKS,
    ),
    "unnamed notices and long unnamed comments": (
        f"<p>{C}</p>{LINKS}<div>{ARTICLE_HTML}</div><div>{f'<div><p>{C}</p></div>' * 5}</div>",
        ARTICLE_BLOCKS,
    ),
    "a site name that is no title": (
        f"<div><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></div><div>{f'<p>{A}' * 5}</div>",
        [A] * 5,
    ),
    "adverts and link lists inside": (
        f"<article>{ARTICLE_HTML}<div class='ad wide'>{BOILERPLATE_TEXT}</div><p hidden>{C}</p>{LINKS}</article>",
        ARTICLE_BLOCKS,
    ),
    "an article in several boxes": (
        f"{LINKS}<div><h1>Title</h1><div class=part>{f'<p>{A}' * 4}<p>Yes.</div><div>{BOILERPLATE_TEXT}</div>"
        f"<div class=part><p>{B}</div></div>",
        ["Title", A, A, A, A, "Yes.", B],
    ),
    "a page inside a form": (
        f"<form><div class='has-sidebar'>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_TEXT}</div></form>",
        ARTICLE_BLOCKS,
    ),
    "a layout table": (
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>{BOILERPLATE_TEXT}</table>",
        ARTICLE_BLOCKS,
    ),
    "lists, tables and phrases": (
        f"<article><header><h1>Title</h1></header><p>{A} <a href='x>y'>li<i>nk</i></a>.<ul><li>one"
        "<li>two</ul><table><tr><td>1<td>2</table><pre>x  <span class=comment># y</span></pre>",
        ["Title", f"{A} link.", "one", "two", "1", "2", "x # y"],
    ),
    "one paragraph that outweighs the rest": (
        f"{LINKS}<div><p><b>{A} {B}<br><p>Yes.</div>",
        [f"{A} {B}", "Yes."],
    ),
    "scripts, remarks and references": (
        "<title>x</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->"
        "<P> a &lt; b\n\t&amp;amp; c<br>d < &#233;&#x41;&#00000000066;</P>",
        ["a < b &amp; c d < éAB"],
    ),
    "no markup": ("just  text", ["just text"]),
    "no article": (f"<nav>{LINKS}</nav><footer>{BOILERPLATE_TEXT}</footer>", []),
}


@pytest.mark.parametrize(("page", "blocks"), PAGES.values(), ids=PAGES)
def test_extracts_only_article_text(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<a ", '<a x="', "<!--", "&#9", "<![", "9"]
)
def test_pathological_markup_does_not_hang_or_overflow_stack(piece):
    assert main_text(f"<article><h1>kept</h1>&#{piece * 30_000}").startswith("kept")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.from_regex(
            "</?(p|a|b|li|td|tr|div|h1|nav|article)/?>|[x<> ]", fullmatch=True
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_extracts_text_for_each_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        *[(4, f"<p>{A}")] * 2,
        (5, f"<p>{A}" * 9_000),
    ]
    pages_df = documents(spark, rows).withColumnRenamed("text", "html")
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (4, A),
        (4, A),
        (5, "\n\n".join([A] * 9_000)),
    ]
    assert_rows_equal(results(extract_main_text(pages_df), "doc_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_job_extracts_sample_articles_without_shuffle(spark):
    def make_expected_row(page_id, url, page):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    actual = jobs.page_texts(spark, sample_dir("sf0.001"))
    assert_rows_equal(
        actual,
        [
            make_expected_row(*row)
            for row in read_sample_rows("pages", "page_id", "url", "html")
        ],
    )
    assert "Exchange" not in get_executed_plan(actual)
