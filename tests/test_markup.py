"""Tests for HTML tree construction and selectors on single pages. The malformed markup is synthetic."""

import time
import timeit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.functions import markup
from airledger.functions.markup import Element, parse_page
from airledger.functions.selectors import Field, select_values


def outline(node: Element | str) -> str:
    if isinstance(node, str):
        return node
    return f"{node.tag.name or '#'}({'|'.join(map(outline, node.children))})"


def value(html: str, *path: str, attribute: str | None = None) -> str | None:
    return select_values(html, {"value": Field(path, attribute)}, None, {})["value"]


@pytest.mark.parametrize(
    ("html", "body"),
    [
        ("<p>a<p>b<div>c</div>", "p(a)|p(b)|div(c)"),
        ("<ul><li><p>a<li>b<ul><li>c</ul>d</ul>", "ul(li(p(a))|li(b|ul(li(c))|d))"),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dl(dt(a)|dd(b)|dt(c))"),
        ("<H1>a<h2>b</H1>c", "h1(a)|h2(b)|c"),
        ("a<br>b<img/>c<div/>d", "a|br()|b|img()|c|div(d)"),
        ("<svg><path/>a</svg>", "svg(path()|a)"),
        ("a < b <3 </span>c</>d", "a < b <3 cd"),
        ("a<!-- <p> -->b<!-->c<?x?>d", "a|#()|b|#()|c|#()|d"),
        ("a</p>b", "a|p()|b"),
        ("<span><div>a</span>b</div>c", "span(div(ab)|c)"),
        ("<p><b>a<p>b</b>c", "p(b(a))|p(b(b)|c)"),
        ("<b>1<i>2</b>3</i>4", "b(1|i(2))|i(3)|4"),
        ("<b>1<p>2</b>3</p>", "b(1)|p(b(2)|3)"),
        ("<a>1<a>2", "a(1)|a(2)"),
        ("<li><a>1<li>2", "li(a(1))|li(a(2))"),
        (
            "<table><td><b>1<td>2<tr><th>3</table>4",
            "table(tbody(tr(td(b(1))|td(2))|tr(th(3))))|4",
        ),
        ("<table>a<tbody><tr><i>b</i><td>c</table>", "a|i(b)|table(tbody(tr(td(c))))"),
        ("a<td>b", "ab"),
        ("<select><option>a<option>b</select>", "select(option(a)|option(b))"),
        ("a<script>'</p>&amp;'</SCRIPT >b", "a|script('</p>&amp;')|b"),
        ("a<textarea><b>&amp;</textarea>", "a|textarea(<b>&)"),
        ("<p>a\r\nb</body></html>c", "p(a\nbc)"),
        ('a<span class="cut>off', "a"),
        ("a<!-- cut off", "a|#()"),
        ("<svg><title/></svg><p>a", "svg(title())|p(a)"),
        ("<svg><style/><path/></svg><p>a", "svg(style()|path())|p(a)"),
        ("<svg><script><g/></svg>a<math/>b", "svg(script(g()))|a|math()|b"),
        ("<svg><title><i>a</i></title><a></svg>b", "svg(title(i(a))|a())|b"),
        (
            "<svg><foreignObject><style><p></style></svg>a",
            "svg(foreignobject(style(<p>)))|a",
        ),
        ("<svg><g><div/>a", "svg(g())|div(a)"),
        ("<svg>a<![CDATA[<b>&amp;]]></svg><![CDATA[c]]>", "svg(a<b>&amp;)|#()"),
        (
            "<table><td>1</tr><table><td>2</table>",
            "table(tbody(tr(td(1))))|table(tbody(tr(td(2))))",
        ),
        ("<table><td><table><td>1", "table(tbody(tr(td(table(tbody(tr(td(1))))))))"),
        ("a&#1;b&#x7F&#xFFFE;&#38;lt;&#0;&#150;", "a\x01b\x7f\ufffe&lt;\ufffd–"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless numbers"
        ),
        ("<form>a<form>b</form>c<form>d", "form(ab)|c|form(d)"),
        (
            "<p>a<plaintext><li>&amp;</plaintext>",
            "p(a)|plaintext(<li>&amp;</plaintext>)",
        ),
    ],
)
def test_unclosed_and_misnested_elements_follow_html5_rules(html, body):
    assert outline(parse_page(html)) == f"html(body({body}))"


def test_body_content_implicitly_closes_head():
    assert (
        outline(parse_page("<head><title>t</title><p>a"))
        == "html(head(title(t))|body(p(a)))"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<A HREF=/x/ href=y>", "/x/"),
        ("<a title='a > b' href = ' x '>", " x "),
        ('<a href="?a=1&amp;b=2&copy=3&#65;&notit;">', "?a=1&b=2&copy=3A&notit;"),
        ("<a href>", ""),
        ("<a data-href=x>", None),
    ],
)
def test_attribute_parsing(html, expected):
    assert value(html, "A", attribute="HREF") == expected


def test_class_selector_matches_whole_tokens_case_sensitively():
    html = "<i class='ad-box'>1</i><i class=AD>2</i><i class='x\xa0ad'>3</i><i class='x\tad'>4</i>"
    assert value(html, ".ad") == "4"


def test_text_nodes_are_trimmed_and_joined():
    assert (
        value("<p>&nbsp;a  b <b> </b><b>c</b><!-- -->d\x1f\u3000", "p")
        == "a  b c d\x1f"
    )


def test_selector_step_can_match_context_node_and_does_not_backtrack():
    assert value("<span class=t>a<span>b", ".t", "span") == "a b"
    assert value("<article></article><article><h1>late", "article", "h1") is None


def test_parser_scales_to_deep_nesting_and_many_unclosed_formatting_tags():
    assert value("<span>" * 20_000 + "deep", "span") == "deep"
    assert len(outline(parse_page("<p><b>x" * 2000))) < 40_000


@pytest.mark.parametrize("length", [1, 500])
@pytest.mark.parametrize("n_remembered", [0, 20_000])
def test_text_is_independent_of_tag_length_and_cache_size(
    monkeypatch, length, n_remembered
):
    monkeypatch.setattr(markup, "_KNOWN_TAGS", {})
    monkeypatch.setattr(markup, "_MAX_KNOWN_TAGS", n_remembered)
    bold_tags = f"<b id=1 title={'x' * length}><B title='{'x' * length}' id=1>"
    assert (
        value(f"<p>{bold_tags * 2}<p class=track>in</b></b></b>out", ".track", "b")
        == "in"
    )


def test_distinct_unclosed_formatting_has_similar_per_element_cost_to_plain_tags():
    def measure_parse_time(html):
        return timeit.timeit(
            lambda: parse_page(html), timer=time.process_time, number=1
        )

    unclosed_html = "".join(f"<p><font id={n}>x" for n in range(1000))
    assert measure_parse_time(unclosed_html) < 3 * measure_parse_time(
        "<i></i>" * (1000 * 1001 // 2)
    )


TAG_NAMES = "a b i p li ul div span table tr td svg script title head body html h1 select option button"
MARKUP = st.sampled_from(
    [fmt.format(name) for name in TAG_NAMES.split() for fmt in ("<{}>", "</{}>")]
)


@settings(max_examples=500)
@given(
    st.lists(MARKUP | st.sampled_from(["§", " ", "<!---->"]), max_size=40).map("".join)
)
def test_parsing_never_drops_or_duplicates_text(html):
    assert value(html).count("§") == html.count("§")
