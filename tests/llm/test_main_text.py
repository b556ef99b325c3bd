"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlens.llm.main_text import fit_block_classifier, with_main_text
from claimlens.llm.min_cut import solve_min_cut
from claimlens.llm.page_graph import PRIOR_WEIGHTS, PageGraph
from claimlens.sources.inputs import records_to_dataframe
from tests.by_hand import values
from tests.llm.texts import prose

PRIOR = np.array(list(PRIOR_WEIGHTS.values()))
A, B, NOISE = (" ".join(prose(seed, 40).split()) for seed in "abc")
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
HTML_FRAGMENTS = (
    '<p> </p> <b> </b> <div> </div> <li> <header> <h1> <a = " > x &# <!--'.split()
)

EXPECTED = {
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><h1>Title</h1><p>{A}"
    f"<div class='ad-slot'>{NOISE}</div><p>Short.<ul><li>item</ul></article>"
    f"<section id=comments><article><p>{NOISE * 5}</article></section></main>"
    f"<aside>{NOISE}</aside><div class=cookieNotice>{NOISE}</div><form>{NOISE}</form>"
    f"<footer>{NOISE}</footer>": f"Title {A} Short. item",
    f"<div>{NAV_LINKS_HTML}</div><div><h2>Title</h2><p>{A}</p><div>Yes</div><p>{B}</p></div>"
    f"<div><a href=/a>Terms</a> | <a href=/b>Privacy</a></div>": f"Title {A} Yes {B}",
    f"<form><div class='page has-sidebar'><h1>T</h1><p>{A}</div><nav>x</nav></form>": f"T {A}",
    f"<article><header><h1>T</h1><p>By someone</header><p>{A}</p>{NAV_LINKS_HTML}</article>": f"T {A}",
    f"<article><p>{A}<p><a href=x>One link</a><p>{B}</article>": f"{A} One link {B}",
    "<title>t</title><ARTICLE><p title='a>b'>un<b>bro</b>ken&nbsp; &amp;lt;\n&#x1F600;<br>1 < 2"
    "<script>'</p><p>x'</script><!-- <p>y -->"
    "<span hidden>z</span><style>p{}": "unbroken &lt; 😀 1 < 2",
    f"<div class=content-with-sidebar><p>{A}<div class=sidebar><p>{NOISE}</div></div>": A,
    # Content wrappers that resemble boilerplate, and boilerplate that resembles a content wrapper.
    f"<div class=right-sidebar><article><h2>T</h2><p>{A}</article><aside>{NOISE}": f"T {A}",
    f"<article class='post comments-open'><h2>T</h2><p>{A}</article><footer>{NOISE}": f"T {A}",
    f"<form><div class=content><h2>T</h2><p>{A}</div><footer>x</footer></form>": f"T {A}",
    f"<article><p>Brief.</article><div class=sidebar><article><p>{NOISE}": "Brief.",
    f"<div id=comments><article><p>{NOISE}</article></div>": "",
    # Headings that belong to the main content.
    f"<main><header><h1>T</h1></header><p>{A}</main>": f"T {A}",
    f"<article><header><div><h2>T</h2></div><nav><h3>Menu</h3></nav></header><p>{A}"
    f"<section><header><h3>Part</h3></header><p>{B}": f"T {A} Part {B}",
    f"<article><p>{A}<h2 id=related-work>Related work</h2><p>{B}": f"{A} Related work {B}",
    # Boilerplate sections identified only by their heading.
    f"<article><p>{A}<section><h3>2 Comments</h3><p>{NOISE}</section><p>{B}": f"{A} {B}",
    f"<article><div><p>{A}<h2>Comments</h2><p>{B}</div>": f"{A} Comments {B}",
    f"<article><p>{A}<h2>3 Comments</h2><p>{NOISE}<div><p>{NOISE}</div></article>": A,
    f"<article><p>{A}<h2>Comments (1)</h2><p>{NOISE}<h2>Update</h2><p>{B}": f"{A} Update {B}",
    f"<article><h1>T</h1><p>By Kim</p><h4>3 comments</h4><p>{A}": f"T By Kim {A}",
    f"<article><p>{A}</article><section class=comments><h1>Talk</h1><p>{NOISE * 9}": A,
    f"<main><search>Find</search><div role=search>Go</div><p>{A}<p class=disclaimer>{NOISE}": A,
    # Multiple <article> elements: drop teasers and comments, but keep the main content.
    f"<main><article><h1>T</h1><p>{A}</article>{f'<article><h3>More</h3><p>{NOISE}</article>' * 3}"
    "</main>": f"T {A}",
    f"<article><h1>T</h1><p>{A}<section>{f'<article><p>{NOISE}</article>' * 3}": f"T {A}",
    f"<article><h1>T</h1><p>By Kim</p><article><p>{A}</article></article>": f"T By Kim {A}",
    f"<article><h2>1</h2><p>{A}</article><article><h2>2</h2><p>{B}</article>": f"1 {A} 2 {B}",
    # Content that is visible or hidden when rendered in a browser.
    f"<article><pre>x <span class=comment># one</span></pre><p>{A}": f"x # one {A}",
    "<article><p>un<span hidden>x</span>broken<video>No player.</video><i aria-hidden=true>*</i>"
    "<script src=/a/b/>var x;</script><svg/> end": "unbroken end",
    f"<table><tr><td><a href=a>Home</a><br><a href=b>News</a><td>{A}<br><br>{B}."
    f"<tr><td>Since 2001</table>": f"{A} {B}.",
    f"<nav>{NAV_LINKS_HTML}</nav>": "",
    A: A,
    "": "",
}

# Layouts with little or no semantic markup to identify the article.
UNSEEN_LAYOUTS = {
    "opaque_classes": "<div class=a1>{links}</div><div class=b2>{aside}</div>"
    "<div class=c3>{title}{paragraphs}</div><div class=d4>{links}</div><div>{footer}</div>",
    "comments": "<div>{links}</div><div>{title}{paragraphs}</div>"
    "<div><h3>Comments</h3><div><b>Kim</b><p>{aside}</div></div><div>{footer}</div>",
    "table": "<table><tr><td>{links}<td>{title}{paragraphs}<td>{aside}<tr><td>{footer}</table>",
    "boxes": "<nav>{links}</nav><div>{title}{boxes}</div><footer>{footer}</footer>",
    "line_breaks": "<div>{links}</div><div>{title}{lines}</div><div>{footer}</div>",
    "flat": "<nav>{links}</nav>{title}{paragraphs}<footer>{footer}</footer>",
}


def pages(spark, html_pages):
    schema = {"page_id": "bigint", "html": "string", "text": "string"}
    rows = (
        {"page_id": page_id, "html": html} for page_id, html in enumerate(html_pages)
    )
    return records_to_dataframe(spark, rows, schema)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(node_scores, edges):
    def cost(labels):
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(np.compress(labels, node_scores)), sum(labels)

    assert cost(solve_min_cut(node_scores, edges)) == min(
        map(cost, product((False, True), repeat=7))
    )


@pytest.mark.parametrize("number", range(len(EXPECTED)))
def test_separates_content_from_boilerplate(number):
    html, expected = list(EXPECTED.items())[number]
    assert PageGraph(html).main_text(PRIOR) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = PageGraph("".join(fragments)).main_text(PRIOR)
    assert text == " ".join(text.split())


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert (
        PageGraph("<article>" + "<p>word." * 20_000).main_text(PRIOR).count("word")
        == 20_000
    )
    assert PageGraph("<article>" + "<div><b>" * 20_000 + A).main_text(PRIOR) == A
    assert PageGraph(f"<article>&#{'9' * 5_000};").main_text(PRIOR) == "\ufffd"


def test_classifier_trained_on_semantic_markup_generalizes_to_plain_divs(spark):
    def make_page(seed, content_tag="article", boilerplate_tag="footer"):
        lines = [" ".join(line.split()) for line in prose(seed).split("\n") if line]
        body = "".join(f"<p>{line}</p>" for line in lines)
        boilerplate = (
            f"<{boilerplate_tag}>{NAV_LINKS_HTML}{prose(-seed, 12)}</{boilerplate_tag}>"
        )
        return (
            f"{boilerplate}<{content_tag}>{body}</{content_tag}>{boilerplate}",
            " ".join(lines),
        )

    train_df = pages(spark, [make_page(seed)[0] for seed in range(1, 30)])
    weights = fit_block_classifier(train_df, n_pages=20)
    assert not np.allclose(weights, PRIOR)
    for html, expected in (make_page(seed, "div", "div") for seed in range(30, 60)):
        assert PageGraph(html).main_text(weights) == expected


@pytest.fixture(scope="module")
def crawl_weights(spark, small_dir):
    return fit_block_classifier(spark.read.parquet(f"{small_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS)
def test_exact_match_rate_on_unseen_layouts_is_at_least_90_percent(
    crawl_weights, layout
):
    rng = random.Random(1)

    def make_text(n_words):
        return " ".join(prose(rng.random(), n_words).split())

    def random_page_extracts_exactly():
        title = make_text(6)
        body = [
            make_text(rng.choice([3, 12, 40, 90]))
            for _ in range(rng.choice([1, 2, 5, 12]))
        ]
        html = UNSEEN_LAYOUTS[layout].format(
            title=f"<h1>{title}</h1>",
            paragraphs="".join(f"<p>{text}</p>" for text in body),
            boxes="".join(f"<div>{text}</div>" for text in body),
            lines="<br><br>".join(body),
            links=NAV_LINKS_HTML,
            aside=make_text(14),
            footer=make_text(12),
        )
        return PageGraph(html).main_text(crawl_weights) == " ".join([title, *body])

    assert sum(random_page_extracts_exactly() for _ in range(200)) >= 180


def test_handles_null_html_and_duplicate_rows(spark):
    pages_df = pages(spark, [*EXPECTED, None])
    actual = values(
        with_main_text(pages_df.union(pages_df).coalesce(2)), "page_id", "text"
    )
    assert actual == sorted(2 * list(enumerate([*EXPECTED.values(), ""])))
