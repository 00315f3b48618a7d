"""Tests for HTML-to-text extraction on synthetic pages."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecall.llm import jobs
from duecall.llm.html_text import extract_text, render
from duecall.session import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, get_final_plan

RENDERING_CASES = {
    "<h1>Title</h1><p>one  \n two<p>three": "Title\n\none two\n\nthree",
    "<div>a</div><div><div>b</div></div>c": "a\nb\nc",
    "un<b>break</b>able <i> and </i> spaced": "unbreakable and spaced",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "<p>x</p><pre>\n  keep   this\n    too\n</pre>": "x\n\n  keep   this\n    too",
    "fish &amp; chips&nbsp;&#8364;5 &lt;b&gt; a < b": "fish & chips €5 <b> a < b",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>": (
        "* a\n* b\n  9. c\n  10. d\n      e\n* f"
    ),
    "<ol><li hidden>x<li>a<li value=7>b<li>c</ol>": "1. a\n7. b\n8. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  meaning\nnext\n\n  said"
    ),
    "<head><title>t</title><style>p{}</style><script>x='</p><p>'</script><p>body": "body",
    "<p hidden>gone<p>here<!-- <p>not --><div style='color:red; DISPLAY: none'>no</div>": "here",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<details><summary>s</summary>x</details><details open>y</details><dialog>z</dialog>": "s\ny",
    "<template><div>x</template>a<input type=hidden value=k><input value='b c'>": "a b c",
    "<svg><title/><path d='M0 0'/></svg>after": "after",
    "<a title='a > b' href=x>link</a><b><p>one</b> two</p>": "link\n\none two",
    "</div></span></td>stray</body></html> tail <unfinished": "stray tail",
    "<table><tr><th>Name<th>Qty<tr><td>Blueberry<td align=right>7<tr><td><td>12</table>": (
        "Name       Qty\nBlueberry    7\n           12"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<td>e</table>": (
        "a  b  c\n   wide cell  e"
    ),
    "<table><caption>cap</caption><tfoot><tr><td>end</tfoot><tr><td>一二<td>x<br>y</table>": (
        "cap\n一二  x\n      y\nend"
    ),
    "<table><tr><td>a<table><tr><td>b<td>c</table><td>d</tr>loose</table>": (
        "loose\na     d\n\nb  c"
    ),
}


@pytest.mark.parametrize(("html", "text"), RENDERING_CASES.items())
def test_renders_expected_layout(html, text):
    assert render(html) == text


STYLED_HTML = "<div id=top class='box wide'>a <p class=note>b <i class=note>c</i></p></div><i>d</i>"
# Maps each stylesheet to the words in STYLED_HTML that remain visible.
CSS_VISIBILITY_CASES = {
    ".note { display: none }": "a d",
    "I.note, #nothing { DISPLAY: None }": "a b d",
    ".Note, .box.narrow, #top > i { display: none }": "a b c d",
    "#top i { opacity: 0 }": "a b d",
    "html body>i { display: none }": "a b c",
    ".wide.box > * > * { display: none }": "a b d",
    "div { visibility: hidden } p i { visibility: visible }": "c d",
    "p { display: none } p { display: block }": "a b c d",
    ".note { display: none } div p { display: block }": "a d",
    "p { display: none !important } #top .note { display: block }": "a d",
    "@import 'x.css'; /* i { display: none } */ p { content: '}'; display: none }": "a d",
    "@media print { p { display: none } } @media screen { i { display: none } }": "a b",
    "@media (max-width: 30em) { @media all { p { display: none } } }": "a b c d",
    "p::before, p:hover, p + i, p[x], :not(a, p, b), > p, p > { display: none }": "a b c d",
    "a { p { display: none } } } body { display: none } i { display: none": "a b c d",
}


@pytest.mark.parametrize(("sheet", "words"), CSS_VISIBILITY_CASES.items())
def test_applies_css_cascade(sheet, words):
    assert render(f"{STYLED_HTML}<style>{sheet}</style>").split() == words.split()


def test_inline_styles_override_all_but_important_rules():
    page = "<style>#a{display:none}#b{display:none!important}</style>"
    assert (
        render(f"{page}<p id=a style='display:block'>a<p id=b style='display:block'>b")
        == "a"
    )


def test_ignores_inactive_stylesheets():
    sheet = "p{display:none}</style>"
    assert (
        render(f"<style media=print>{sheet}<template><style>{sheet}</template><p>a")
        == "a"
    )


def test_inline_block_list_items_are_space_separated():
    assert (
        render("<style>li{display:inline-block}</style><ul><li>a</li><li>b</li></ul>")
        == "a b"
    )


def test_long_selector_on_deep_tree_avoids_backtracking():
    assert (
        render(f"<style>{'div ' * 80}p{{display:none}}</style>{'<div>' * 150}a<p>b")
        == "a"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"{}();,>*.#'\"/ ", "/*", "@media ", "b", "display:none"])
    )
)
def test_tolerates_malformed_css(css_tokens):
    assert render(f"<style>{''.join(css_tokens)}</style>a <b>b</b>") in ("a", "a b")


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_text(opening):
    page = "".join(f"{opening}w{i} " for i in range(1200))
    assert sorted(re.findall(r"w\d+", render(page))) == sorted(
        f"w{n}" for n in range(1200)
    )


def test_one_long_cell_does_not_pad_every_row():
    page = f"<table><tr><td>{'x' * 50_000}<td>a" + "<tr><td>y<td>b" * 1000
    assert len(render(page)) < 200_000


def test_handles_out_of_range_numbers():
    assert render(f"<ol start={'9' * 5000}><li>&#{'1' * 5000};") == "999999999. �"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "/"]),
            st.sampled_from(
                "p div li ol ul table tr td tbody caption b a pre h1 br dd".split()
            ),
        )
    )
)
def test_malformed_html_renders_each_word_once(tags):
    page = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render(page))) == sorted(
        f"w{n}" for n in range(len(tags))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<p>c " * 600_000),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, html string")
    )
    long_text = "\n\n".join("c" * 600_000)
    expected = [(1, None), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, long_text)]
    assert to_multiset(extract_text(pages_df)) == to_multiset(expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_job_strips_markup_without_shuffle(spark, small_source):
    result_df = jobs.page_texts(spark, small_source)
    assert "Exchange" not in get_final_plan(result_df)
    for row in result_df.collect():
        assert row.text and not re.search(r"</p>|margin:|track\(", row.text)
