"""Tests for extracting visible text from HTML. The malformed markup is synthetic test data."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staygauge.core.frames import create_local_df
from staygauge.llm import queries
from staygauge.llm.html_text import extract_text, render
from staygauge.llm.tables import load
from tests.llm.corpus import assert_no_shuffle, collect_sorted

LAYOUT_CASES = {
    "a <b>bold</b>ly\n  go<br>on<br><br>far": "a boldly go\non\n\nfar",
    "<h1>Title</h1><p>one<p>two</p><div>x</div><div>y</div>": "Title\n\none\n\ntwo\n\nx\ny",
    "<p><b>open<br><p>next</b> one</p>tail</p>end": "open\n\nnext one\n\ntail\n\nend",
    "<ul><li>a<ul><li>b<br>c<li>d</ul><li></li><li>e</ul>f": "* a\n  * b\n    c\n  * d\n* e\n\nf",
    "<ol start=9><li>a<li>b<li value='1'>c</ol>": "9. a\n10. b\n1. c",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "x<pre>\n a  b\n\n  <i>c</i>\n</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "<span style='display:block'>a</span><div style=display:inline>b</div>c": "a\nbc",
    "1 < 2 &amp;&nbsp;3 &gt; &#x32; &copy <a title='>'>x</a>": "1 < 2 & 3 > 2 © x",
    "<table><caption>T<tr><th>name<th>n<tr><td>ab<td>1<br>2<tr><td>漢字語<td>3</table>": (
        "T\nname    n\nab      1\n        2\n漢字語  3"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide<tr><td><td>e<td>f</table>": (
        "a  b  c\n   wide\n   e  f"
    ),
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table><td>e</table>": "a  b  c  e\n   d",
}
HIDDEN_CONTENT_CASES = [
    "<!DOCTYPE html><head><title>no</title><style>p{}</style><meta a=b><body>yes",
    '<script>if (a<b) "</p><!--"</SCRIPT >yes<!-- <p>no</p> -->',
    "<div hidden><div>no</div>no</div><template><p>no</template>yes",
    "<p style='color: red; DISPLAY : none'>no<p>yes",
    "<ul><li hidden>no<li hidden>no</ul><input hidden>yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
    "<svg><text>no</text></svg><svg/><dialog>no</dialog>yes<a href='cut off",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_preserves_block_list_and_table_layout(html):
    assert render(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_only_visible_text_is_emitted(html):
    assert render(html) == "yes"


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<b>x",
        "<td colspan=999999999>x",
        "<tr><td>x",
        "x&#9999999999;",
    ],
)
def test_preserves_text_in_large_and_deeply_nested_pages(unit):
    text = render("<table>" + unit * 20_000)
    assert text.count("x") == 20_000 and len(text) < 1_000_000


def test_preserves_text_in_deeply_nested_tables():
    text = render("<table><tr><td>x<br>x<td>" * 5_000)
    assert text.count("x") == 10_000 and len(text) < 1_000_000


TAGS = "p div b a ul ol li table tbody tr td th caption h1 h2 pre dl dd br blockquote".split()


@given(
    st.lists(
        st.sampled_from(
            ["x", " ", *(f"<{prefix}{tag}>" for tag in TAGS for prefix in "/ ")]
        )
    )
)
def test_preserves_text_in_arbitrary_malformed_html(parts):
    html = "".join(parts).replace("< ", "<")
    assert render(html).count("x") == parts.count("x")


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "b")]
    result = extract_text(create_local_df(spark, rows, "doc_id bigint, html string"))
    assert collect_sorted(result, "text") == ["", "", "a", "a", "b"]
    assert_no_shuffle(result)


def test_report_contains_all_visible_words_in_order(spark, small_dir):
    texts = dict(
        queries.page_texts(spark, small_dir).select("page_id", "text").collect()
    )
    for page in load(spark, small_dir, "pages").collect():
        stripped = re.sub(
            r"(?s)<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*>", " ", page.html
        )
        assert texts[page.page_id].replace("*", "").split() == (
            unescape(stripped).replace("*", "").split()
        )


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        (".tab { display: none }", False),
        ("h1, P.tab.on { color: red; VISIBILITY: hidden }", False),
        (
            "@import 'a'; /* } */ #one { display: none } .tab.on { display: block }",
            False,
        ),
        ("@media print { b { color: red } } p { display: none", False),
        (".tab.on { display: block } .tab { display: none }", True),
        (".tab { display: none } .on { display: block }", True),
        (".tab.off, div.tab, .TAB, #two { display: none }", True),
        (
            "nav .tab, .tab:empty, .tab::after, p[lang], :is(a, .tab, b) { display: none }",
            True,
        ),
        ("@media print { .tab { display: none } }", True),
        (
            ".tab { display: none } @media (min-width: 40em) { .on { display: flex } }",
            True,
        ),
        (".tab { display: none } main > .tab:first-child { display: block }", True),
        ("}} { display: none } /* .tab { display: none }", True),
    ],
)
def test_stylesheet_hides_text_only_when_unambiguous(sheet, shown):
    page = f"<style>{sheet}</style><p id=one class='tab on'>text"
    assert render(page) == ("text" if shown else "")


def test_stylesheet_layout_respects_inline_styles_and_media_attribute():
    stylesheet = "<style>span { display: block } i { display: none } tt { white-space: pre }</style>"
    body = "<span>a</span><span>b</span><i style='display: inline'>c</i><i>d</i><tt> e  f</tt>"
    assert render(stylesheet + body) == "a\nb\nc e  f"
    assert render("<style media=print>p { display: none }</style><p>text") == "text"
