"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import re
import time
from html import escape, unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.html_blocks import parse_blocks
from reelmart.llm.html_text import extract_main_text
from reelmart.llm.jobs import page_texts, read_table
from reelmart.operators.rows import create_literal_df
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import (
    generate_unique_words,
    generate_prose,
    with_clashing_columns,
    words,
)

FIRST, SECOND, CHATTER = (
    " ".join(words(generate_prose(seed, 70))) for seed in range(3)
)
SHORT_PARAGRAPH = "It is a brief note on the state of the harbour, and that is all there is to say for now."
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"

PAGES = {
    "marked": (
        f"""<html><head><title>Tab</title><script>var p = "</p>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{LINKS}</nav><div id="cookie_notice">{CHATTER}</div>
        <main><article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}<div class="ad">{CHATTER}</div>
        <p hidden>Unseen<p>One<br>line, <b>bo</b>ld&nbsp;&#x1F3AC;<br><br>and &lt;another&gt;.<!-- <p>no</p> -->
        <form><p>{CHATTER}</form><h2>More</h2>{LINKS}<section class="comments"><article>{CHATTER}</article></section>
        </article><div>{CHATTER}</div></main><aside>{CHATTER}</aside><footer>{CHATTER}</footer>""",
        f"Fish & chips\n{FIRST}\nOne line, bold \U0001f3ac\nand <another>.",
    ),
    "unmarked": (
        f"""<div>Welcome</div><div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>Next</h2>
        <p>{SECOND} <a href="x" title="a > b">Source</a></p><p>The end.</p></div><div>Print this</div>
        <div>{generate_unique_words("keyword", 40)}</div><div>{SHORT_PARAGRAPH}</div><div>© Example</div>""",
        f"Title\n{FIRST}\nShort.\nNext\n{SECOND} Source\nThe end.",
    ),
    "nameless comments": (
        f"""<div class=x1><h1>Title</h1><p>{FIRST}<p>{generate_unique_words("figure", 20)}<h2>Last</h2><p>Few words.</div>
        <div class=x2><div><b>Ann</b><p>{CHATTER}</div></div>""",
        f"Title\n{FIRST}\n{generate_unique_words('figure', 20)}\nLast\nFew words.",
    ),
    "misnamed wrapper": (
        f"""<div class=banner><h1>Site</h1></div><div class=content-sidebar-wrap><article><h1>Title</h1><p>{FIRST}
        <div class=ad>{CHATTER}</div></article><div class=sidebar>{CHATTER}</div></div>""",
        f"Title\n{FIRST}",
    ),
    "misnamed article": (
        f"""{LINKS}<article class="post category-social"><h1>Title</h1><p>{FIRST}</p></article>
        <div id=comments><p>{CHATTER}<p>{SECOND}</div>""",
        f"Title\n{FIRST}",
    ),
    "titled advert": (
        f"<div class=sponsored><h1>Buy</h1><p>{CHATTER}</div><article>{SHORT_PARAGRAPH}</article>",
        SHORT_PARAGRAPH,
    ),
    "only comments": (f"<div id=comments><h2>Replies</h2><p>{CHATTER}</div>", ""),
    "title apart": (
        f"<div><h1>Title</h1></div><div><p>{FIRST}</div>",
        f"Title\n{FIRST}",
    ),
    "teasers": (
        f"<div><p>{FIRST}<p>{SECOND}</div><article><a href=x>Other story</a></article>",
        f"{FIRST}\n{SECOND}",
    ),
    "in a form": (
        f"<FORM><label>Search</label><DIV CLASS='post-body'>{FIRST}</DIV>Send</FORM>",
        FIRST,
    ),
    "brief": (f"{LINKS}<p>{SHORT_PARAGRAPH}</p>{LINKS}", SHORT_PARAGRAPH),
    "unlisted language": (
        "<article><p>猫が寝ている</p><p>犬も</p></article>",
        "猫が寝ている\n犬も",
    ),
    "very long": (
        "<article>" + "<div><p>Line</p>" * 20_000,
        "\n".join(["Line"] * 20_000),
    ),
    "only a menu": (LINKS, ""),
    "empty": ("", ""),
    None: (None, ""),
}


def test_extracts_only_main_text_without_shuffle(spark):
    rows = [(name, html, "stale") for name, (html, _) in PAGES.items()] * 2
    pages = with_clashing_columns(
        create_literal_df(spark, rows, "url string, html string, text string")
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == pages.columns and "Exchange" not in physical_plan(
        extracted
    )
    assert_same_rows(
        extracted.select("url", "text"),
        [(name, text) for name, (_, text) in PAGES.items()] * 2,
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_text_from_stored_pages(spark, medium_data):
    expected = []
    for page in read_table(spark, medium_data, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, medium_data), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(),
    st.lists(
        st.sampled_from(
            [*"<>/!-=\"' &#;x9", "<p>", "</div>", "<a ", "<script", "<!--", "<td>"]
        )
    ),
)
def test_escaped_text_round_trips_with_any_trailing_markup(text, fragments):
    blocks = parse_blocks(f"<p>start {escape(text)}</p>{''.join(fragments)}")
    assert blocks[0][0] == " ".join(["start", *text.split()])


@pytest.mark.parametrize(
    "debris",
    ["<", "<a ", "<a b='", "<!--", "<script>", "</b>", "<i>", "&#9", "<p a =  "],
)
def test_parses_malformed_markup_in_linear_time(debris):
    start = time.process_time()
    parse_blocks(debris * 100_000 + "&#" + "9" * 10_000)
    assert time.process_time() - start < 10
