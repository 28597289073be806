"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm import queries
from moodline.llm.html_text import extract_main_text, main_text
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, data_folder
from tests.llm.corpora import table

A = "The harbour opened in spring, after years of delay, and the first ships came within days."
B = "Traders followed, with carts, tents and scales, and soon a market stood on the quay."
C = "Some say the old town lost by it, though few, if any, would now want it closed."
BODY = f"<p>{A}</p><p>{B}</p>"
LINKS = "".join(
    f'<li><a href="/{i}">Another story, number {i}, to read</a>' for i in range(9)
)

PAGES = {
    "plain containers": (
        f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}<p>Ok.</p></div><div>© 2020</div>",
        ["Title", A, B, "Ok."],
    ),
    "furniture by tag": (
        f"<header><h1>Site</h1></header><nav>{C}</nav><main>{BODY}<aside><p>{C}</aside>"
        f"<form><p>{C}<input><button>Go</button></form></main><footer><p>{C}</footer>",
        [A, B],
    ),
    "furniture by class": (
        f'<div class="cookie-bar">{C}</div><div class="post has-sidebar"><p>{A}'
        f'<div class="adSlot">{C}</div><p>{B}</div><div id="sidebar"><p>{C}</div>',
        [A, B],
    ),
    "comments longer than the article": (
        f'<article><p>{A}</article><section id="comments">{f"<article><p>{C}</article>" * 20}',
        [A],
    ),
    "unmarked text beside a marked article": (
        f"<article><h1>Title</h1><p>{A}</article><div>{f'<p>{C}' * 20}</div>",
        ["Title", A],
    ),
    "an article in sibling parts": (
        f"<h1>Title</h1><div><div>{BODY}</div></div><div><ul>{LINKS}</ul></div><div><p>{C}</div>",
        ["Title", A, B, C],
    ),
    "unequal sections": (
        f"<article><header><h1><a href=/>Title</a></h1><p>By Ada</p></header>"
        f"<section>{BODY * 3}</section><section><h2>End</h2><p>Ok.</section></article>",
        ["Title", A, B, A, B, A, B, "End", "Ok."],
    ),
    "a layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}</table>",
        [A, B],
    ),
    "lists, quotes and tables": (
        f"<div><p>{A}<ul><li>one<li>two<ul><li>deep</ul></ul><blockquote>{B}</blockquote>"
        "<table><tr><th>x<td>1</table><pre> a\n  b </pre></div>",
        [A, "one", "two", "deep", B, "x", "1", "a b"],
    ),
    "a form around everything": (
        f"<form><nav>{C}</nav><main>{BODY}</main></form>",
        [A, B],
    ),
    "a wrapper named after its sidebar": (
        f'<div class="layout-sidebar"><div><h1>Title</h1>{BODY}</div><aside>{C}</aside></div>',
        ["Title", A, B],
    ),
    "paragraphs written as containers": (
        f'<div class="entry"><div>{A} {B}</div><div>Ok.</div></div><div>© 2020</div>',
        [f"{A} {B}", "Ok."],
    ),
    "inline markup and references": (
        "<P>fi<B>sh</B> &amp;\n\t<a href='a>b'>chips</a>&nbsp;&#8364;5 &lt;p&gt; &am</P>",
        ["fish & chips €5 <p> &am"],
    ),
    "scripts and hidden text": (
        f'<title>a<p>b</title><script>x="</p><p>{C}"</script><style>p{{}}</style><!-- <p>{C} -->'
        f'<p>{A}<span hidden>no</span><p style="display: none">{C}<p>{B}<svg><text>no</svg>',
        [A, B],
    ),
    "misnested tags": (
        f"<div><b><p>{A}</b> More.</p></i></span><p><b>{B}<br></div>",
        [f"{A} More.", B],
    ),
    "a cut-off tag": (f'{BODY}<a href="/x', [A, B]),
    "a cut-off comment": (f"{BODY}<!-- a > b", [A, B]),
    "odd declarations": (f"<![bogus]><?xml?><p>&#{'9' * 5000};", ["\ufffd"]),
    "no markup": ("just text", ["just text"]),
    "only furniture": (f"<nav>{C}</nav><article></article><div class=ad>{C}</div>", []),
    "only links": (f"<ul>{LINKS}</ul>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    page, expected_blocks = PAGES[name]
    assert main_text(page) == "\n".join(expected_blocks)


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><span>" * 20_000 + A + "</b>" * 20_000) == A
    assert main_text(f"<p>{A}" * 20_000) == "\n".join([A] * 20_000)


TAGS = "p div b a li td table article main header nav h1 svg script br hr span body".split()
PIECES = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&x ",
    "<!--",
    "<p hidden>",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(PIECES), max_size=40))
def test_malformed_html_yields_non_empty_trimmed_blocks(fragments):
    blocks = main_text("".join(fragments)).splitlines()
    assert all(block and block == block.strip() for block in blocks)


def test_preserves_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None, None, "x"),
        (None, "u", "", "x"),
        (2, "u", BODY, "x"),
        (2, "u", BODY, "x"),
    ]
    pages_df = create_local_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )
    texts_df = extract_main_text(pages_df, keep=["page_id", "url", "text"])
    assert_rows(
        texts_df, [(1, None, ""), (None, "u", ""), *[(2, "u", f"{A}\n{B}")] * 2]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_blocks_from_sample_pages(spark):
    folder, expected = data_folder("sf0.1"), []
    for page in table(folder, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(f).split()) for f in fragments if f.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, folder), expected)
