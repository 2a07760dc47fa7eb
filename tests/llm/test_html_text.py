"""Tests for main content extraction on hand-written HTML pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from templatelens.llm import jobs
from templatelens.llm.html_text import extract_main_text, main_text, compute_densities
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_prose

ONE, TWO, THREE = (" ".join(generate_prose(n, 60).split()) for n in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
BLOCKS = ["Title", ONE, "Yes.", TWO]
COOKIE_BANNER = "<div><p>We use cookies to improve your visit. By staying you agree to that.</p></div>"
FOOTER = (
    "<div><p>© 2024 Someone. All rights reserved.</p><p>Made in Somewhere.</p></div>"
)
REPLY = f"<article><p>{THREE}</p><p>{THREE}</p><p>{THREE}</p></article>"
MARKUP = ["<p>", "</p>", "<a href>", "<li>", "<svg", "<![", "<article>", "&#9999999999"]

PAGES = {
    "density alone": (
        f"<div><ul>{LINKS}</ul></div><div>Buy our things</div><div>{STORY}</div>"
        f'<div>© Someone <a href="/">Imprint</a></div>',
        BLOCKS,
    ),
    "a table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>Legal</table>",
        BLOCKS,
    ),
    "content in two places": (
        f"<div><div>{STORY}</div></div><ul>{LINKS}</ul><div><p>{THREE}</p><p>{ONE}</p></div>",
        [*BLOCKS, THREE, ONE],
    ),
    "a title outside the text": (
        f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{ONE}</p><p>Yes.</p><p>{TWO}</p></div></div>",
        BLOCKS,
    ),
    "declared furniture": (
        f"<header><h1>Site</h1></header><div id='cookieNotice'><p>{THREE}</div><main><article>"
        f"{STORY}<div class='ad-slot'>{THREE}</div><form>Subscribe<button>Go</button></form>"
        f"<ul>{LINKS}</ul></article><section class=comments>{f'<article><p>{THREE}</article>' * 9}"
        f"</section></main><aside><p>{THREE}</aside><footer>{THREE}</footer>",
        BLOCKS,
    ),
    "wrappers that look like furniture": (
        f"<body class='has-sidebar'><form><div class='nav-wrap'><article>{STORY}</article></form>",
        BLOCKS,
    ),
    "a topic that looks like furniture": (
        f"<div class='post tag-social'>{STORY}</div>",
        BLOCKS,
    ),
    "thin parts of an article": (
        f"<article><header><h1>Title</h1></header><section><p>{ONE}<p>{TWO}</section><section>"
        "<h2>More</h2><ul><li>a<li>b</ul><p><a href='/x'>Source</a></section></article>",
        ["Title", ONE, TWO, "More", "a", "b", "Source"],
    ),
    "an article element around only a part of the story": (
        f"<main><h1>Title</h1><p>{TWO}</p><article>{f'<p>{ONE}</p>' * 20}</article>"
        f"<section><p>{THREE}</p></section></main>",
        ["Title", TWO, *[ONE] * 20, THREE],
    ),
    "an article element around the whole story": (
        f"<article>{STORY}</article><div><p>All rights reserved by Someone.</p></div>",
        BLOCKS,
    ),
    "inline markup and references": (
        "<p> a<b>b</b>\n <i>c</i>&nbsp;&amp;lt; &#x1F600;<br>d<script>'</p>'</script>e"
        "<span hidden>x</span><!-- <p>x -->f<p><b>open<p>1 < 2",
        ["ab c &lt; 😀 def", "open", "1 < 2"],
    ),
    "text between blocks": (f"<div>{ONE}<p>{TWO}</p>end</div>", [ONE, TWO, "end"]),
    "broken markup": (
        f"<![if x]><P TITLE='a>b'>a&#{'9' * 5000};<!--><svg/>b<p>c<button>"
        + "<a " * 100_000,
        ["a\ufffdb", "c"],
    ),
    "a layout class around the story": (
        f"<div class='content-sidebar-wrap'><div>{STORY}</div><div class=sidebar>{THREE}",
        BLOCKS,
    ),
    "a layout class and no title": (
        f"<div class='layout sidebar-right'><article><h2>Title</h2><p>{ONE}</div>{FOOTER}",
        ["Title", ONE],
    ),
    "sections whose topics sound like furniture": (
        f"<article>{STORY}<section id=social-impact><h2>Impact</h2><p>Small.</section>"
        f"<section id=related><p>{THREE}<p>{ONE}</section><div class=ad><p>Buy!</div></article>",
        [*BLOCKS, "Impact", "Small.", THREE, ONE],
    ),
    "the story's own header": (
        "<header><h1>Site</h1><p>Slogan</header><main><header class=entry-header><h1>Title</h1>"
        f"<p>Lead.</header><div><p>{ONE}<p>{TWO}</div></main>",
        ["Title", "Lead.", ONE, TWO],
    ),
    "a list of comments": (
        f"<div>{STORY}<ol class=commentlist>{f'<li><p>{THREE}' * 9}</ol></div>",
        BLOCKS,
    ),
    "replies beside the story": (
        f"<main><article>{STORY}</article>{REPLY * 3}</main>",
        BLOCKS,
    ),
    "replies within the story": (
        f"<article>{STORY}<section>{REPLY * 3}</section>",
        BLOCKS,
    ),
    "undeclared notices": (
        f"{COOKIE_BANNER}<ul>{LINKS}</ul><div>{STORY}</div>{FOOTER}",
        BLOCKS,
    ),
    "undeclared notices in a wrapper": (
        f"<div>{COOKIE_BANNER}<div>{STORY}</div>{FOOTER}</div>",
        BLOCKS,
    ),
    "a paragraph of citations": (
        f"<div>{STORY}<p>{'<a href=/x>Some source</a> ' * 3}</div>",
        [*BLOCKS, "Some source Some source Some source"],
    ),
    "bare text far below its title": (
        f"<div><h1>Title</h1><p>By me</div><div>{ONE} {TWO} {THREE}</div>{FOOTER}",
        ["Title", "By me", f"{ONE} {TWO} {THREE}"],
    ),
    "plain text": ("just words", ["just words"]),
    "one letter": ("<p>x", ["x"]),
    "no article": (f"<title>T</title><nav>{LINKS}</nav><footer>{ONE}</footer>", []),
    "only links": (f"<ul>{LINKS}</ul>", []),
    "very deep": ("<div>" * 20_000 + STORY + "</span></section>" * 20_000, BLOCKS),
    "very long": ("<article>" + f"<p>{ONE}" * 5000, [ONE] * 5000),
}

SHORT_PARTS = {
    "a section": (f"<section>{f'<p>{TWO}</p>' * 3}</section>", [TWO] * 3),
    "bare text": (f"<div>{TWO}</div>", [TWO]),
    "a list": (f"<ul><li>{TWO}<li>{THREE}</ul>", [TWO, THREE]),
    "nested parts": (
        f"<section><h2>More</h2><div><p>{TWO} {THREE}<p>{THREE} {TWO}</div><div>x</div></section>",
        ["More", f"{TWO} {THREE}", f"{THREE} {TWO}", "x"],
    ),
    "an embedded article": (f"<article><p>{TWO}</p></article>", [TWO]),
}


@pytest.mark.parametrize("case", PAGES)
def test_main_text(case):
    page, blocks = PAGES[case]
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize("n_paragraphs", [20, 500])
@pytest.mark.parametrize("part", SHORT_PARTS)
def test_keeps_short_sections_next_to_long_section(part, n_paragraphs):
    short_html, blocks = SHORT_PARTS[part]
    article = f"<h1>Title</h1>{short_html}<section>{f'<p>{ONE}</p>' * n_paragraphs}</section>{short_html}"
    expected = ["Title", *blocks, *[ONE] * n_paragraphs, *blocks]
    with_boilerplate = (
        f"<ul>{LINKS}</ul><div>Buy our things</div><div>{article}<ul>{LINKS}</ul></div>"
    )
    for page in (article, f"<div>{article}</div>", with_boilerplate):
        assert main_text(page).split("\n\n") == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*"<>/&;#\"'=![]-? \0x", *MARKUP])))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_returns_one_row_per_input_row(spark):
    rows = [
        (1, "u", STORY, "x"),
        (1, "u", STORY, "x"),
        (None, None, None, None),
        (2, "v", "", "x"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    text = "\n\n".join(BLOCKS)
    expected = [(1, "u", text), (1, "u", text), (None, None, ""), (2, "v", "")]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def build_expected_row(page):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        jobs.page_texts(spark, sample.path),
        map(build_expected_row, sample.rows("pages")),
    )


def test_extracts_same_text_without_semantic_tags_or_classes(sample):
    for page in sample.rows("pages"):
        div_html, n_tags = re.subn(
            "(</?)(?:article|nav|footer)>", r"\1div>", page["html"]
        )
        stripped_html = re.sub(' class="[^"]*"', "", div_html)
        assert n_tags and main_text(stripped_html) == main_text(page["html"]) != ""


TREES = st.recursive(
    st.tuples(st.integers(1, 300), st.integers(0, 40)),
    lambda children: st.lists(children, min_size=1, max_size=4),
    max_leaves=12,
)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TREES, min_size=1, max_size=4))
def test_densities_match_formula_and_densest_subtree_is_kept(body):
    """Check generated trees, where a (plain chars, link chars) tuple is a <p> and a list is a <div>."""

    def render_html(tree):
        if isinstance(tree, list):
            return f"<div>{''.join(map(render_html, tree))}</div>"
        return f"<p>{'x' * tree[0]}{f'<a href>{"y" * tree[1]}</a>' * bool(tree[1])}</p>"

    def walk(tree):
        return (
            [tree, *(n for child in tree for n in walk(child))]
            if type(tree) is list
            else [tree]
        )

    def compute_counts(tree):
        leaves = [node for node in walk(tree) if type(node) is tuple]
        links = sum(link_chars > 0 for _, link_chars in leaves)
        return (
            sum(map(sum, leaves)),
            sum(n for _, n in leaves),
            len(walk(tree)) - 1 + links,
            links,
        )

    def compute_density(tree):
        (chars, link_chars, tags, links), page_counts = compute_counts(
            tree
        ), compute_counts(body)
        base = (
            chars / (chars - link_chars) * link_chars
            + max(page_counts[1], 1) / page_counts[0] * chars
            + math.e
        )
        inverse_link_ratio = chars / max(link_chars, 1) * max(tags, 1) / max(links, 1)
        return (
            chars
            / max(tags, 1)
            * math.log(inverse_link_ratio)
            / max(math.log(math.log(base)), 1)
        )

    page = "".join(map(render_html, body))
    sums = [
        sum(map(compute_density, tree)) if type(tree) is list else 0
        for tree in walk(body)
    ]
    elements = [node for node in compute_densities(page) if node.tag]
    assert [node.density for node in elements] == pytest.approx(
        list(map(compute_density, walk(body)))
    )
    assert [node.density_sum for node in elements] == pytest.approx(sums)
    densest = (
        tree
        for tree, total in zip(walk(body), sums)
        if total == pytest.approx(max(sums))
    )
    texts = (
        ["x" * n[0] + "y" * n[1] for n in walk(subtree) if type(n) is tuple]
        for subtree in densest
    )
    assert any("\n\n".join(blocks) in main_text(page) for blocks in texts)
