"""Tests for HTML-to-text rendering. All pages are synthetic, and many are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailcast.llm.html_text import extract_text, render
from retailcast.llm.queries import page_texts
from tests.llm.corpus import add_conflicting_columns

SPACING_CASES = {
    "<h1>A</h1><p>b <i>c</i>d\n e</p><div>f</div><div><div>g</div></div>": "A\n\nb cd e\n\nf\ng",
    "a<br>b<br/><br> c</br>d": "a\nb\n\nc\nd",
    "a<pre>\n x  <b>y</b>\n\n\tz\n</pre>b": "a\n\n x  y\n\n\tz\n\nb",
    "1 < 2 &amp;&lt;p&gt; &copy &#x41;&nbsp;&nbsp;z": "1 < 2 &<p> © A  z",
    "<a title='x > y' href=/it's>link</a><!-- <p>note --><?php ?><!doctype html>!": "link!",
    "<blockquote>a<p>b</blockquote>c": "  a\n\n  b\n\nc",
}
IMPLIED_TAG_CASES = {
    "<head><title>T</title><meta charset=utf-8>a<p>b<p>c<div>d</div>": "a\n\nb\n\nc\n\nd",
    "<ul><li>a<li>b<ul><li>c<li>d</ul><li>e<br>f</ul>": "* a\n* b\n  * c\n  * d\n* e\n  f",
    "<ol start=9><li>a<li>b<br>c<li hidden>x<li value=3>d<li>e": "9. a\n10. b\n    c\n3. d\n4. e",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<b><p>a</b>b</p>c</span></p>d": "ab\n\nc\n\nd",
    "<p hidden>gone<p>shown": "shown",
}
VISIBILITY_CASES = {
    "a<script>if (1<2) write('</p>x')</SCRIPT><style>p{}</style>b": "ab",
    "<div style='color:red; DISPLAY : none'><p>x</p><div>y</div>z</div>a": "a",
    "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i><i>y</i></div>": "a",
    "<template><p>x</template><noscript>y</noscript><svg/>a<svg><g/><text>z</text></svg>b": "ab",
    "<details><summary>a</summary>x<p>y</details><details open>b</details><dialog>z": "a\nb",
    "<nav>a</nav><aside class=hidden aria-hidden=true>b</aside><footer>c": "a\nb\nc",
}
STYLESHEET_CASES = {
    "<style>.ad, #Pop {DISPLAY: none}</style><p class='big ad'>x<p id=Pop>y<p id=pop>a": "a",
    "<style>@import 'b';.a{display:none}/*.b{display:none}*/</style><p class=a>x<p class=b>b": "b",
    "<style>.a{display:none}.on{display:block}</style><p class='a on'>a<p class=a>x": "a",
    "<style>.a{display:none}@media screen{p.a{display:block}}</style><p class=a>a": "a",
    "<style>.a{display:none}</style><p class=a style=display:block>a": "a",
    "<style>@media print{.a{display:none}} nav .b{display:none}</style><p class='a b'>a": "a",
    "<style media=print>.a{display:none}</style><p class=a>a": "a",
    "<template><style>.a{display:none}</style></template><p class=a>a": "a",
    "<style>}} #{display:none} .a{display:none</style><p>a<p class=a>x": "a",
}
TABLE_CASES = {
    "<table><caption>C<th>Item<th>N<tr><td>Tea<td>12<tr><td>Biscuits<td>3</table>": (
        "C\nItem      N\nTea       12\nBiscuits  3"
    ),
    "<table><tr><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>d<tr><td>e<td>f": (
        "wide cell  c\na  b       d\n   e       f"
    ),
    "<table><td>日本<td>x<tr><td>abc<br>de<td>y": "日本  x\nabc   y\nde",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f": "a  b   c  f\n   dd  e",
    "a <table> stray <tr><td>b<td hidden>x<td>c</table>": "a stray\n\nb  c",
}
VISIBLE_TAGS = (
    "p div b a ul ol li dl dd table tbody tr td caption pre h1 br select option".split()
)


@pytest.mark.parametrize(
    "page, text",
    (
        SPACING_CASES
        | IMPLIED_TAG_CASES
        | VISIBILITY_CASES
        | STYLESHEET_CASES
        | TABLE_CASES
    ).items(),
)
def test_renders_expected_text(page, text):
    assert render(page)["text"] == text


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_renders_each_word_once_for_any_tag_order(tags):
    page = "".join(f"<{slash}{tag}> w{n}w " for n, (slash, tag) in enumerate(tags))
    text = render(page)["text"]
    assert all(text.count(f"w{n}w") == 1 for n in range(len(tags)))


@pytest.mark.parametrize(
    "unit", ["<div>x", "<ul><li>x", "<table><td>x", "<b>x<p>", "<td>x", "x</i>"]
)
def test_preserves_text_in_deeply_nested_and_long_pages(unit):
    assert render(unit * 5000 + "<script>x</script>")["text"].count("x") == 5000


@pytest.mark.parametrize("tail", ["<a href='", "<!--", "<script>", "<a b=", "<!"])
def test_unterminated_markup_consumes_rest_of_page(tail):
    assert render("text" + tail * 100_000)["text"] == "text"


@pytest.mark.parametrize("unit", ["{", "/*", ".a", "; ", ".b{display:none}"])
def test_long_malformed_stylesheets_do_not_hide_unrelated_text(unit):
    assert render(f"<style>{unit * 100_000}</style><p class=a>text")["text"] == "text"


def test_extract_text_renders_every_row_and_preserves_columns(spark):
    titled_page = (3, "<title> A &amp;\nB </title>&#" + "9" * 5000)
    pages = spark.createDataFrame(
        [(1, None), (None, ""), titled_page, titled_page], ["page_id", "html"]
    )
    result = extract_text(add_conflicting_columns(pages, "page", "text")).select(
        "page", "title", "text"
    )
    assert (
        result.collect() == [("mine", None, "")] * 2 + [("mine", "A & B", "\ufffd")] * 2
    )


def test_page_texts_strips_markup_and_preserves_visible_content(spark, sample_dir):
    for row in page_texts(spark, sample_dir).collect():
        assert row.text.startswith("* ") and row.title in row.text and "©" in row.text
        assert "track(" not in row.text and "margin:0" not in row.text
