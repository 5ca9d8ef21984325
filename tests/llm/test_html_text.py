"""Tests for main-text extraction from HTML. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkhouse.llm.html_text import composite_density, extract_main_text, main_text
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import generate_text, add_conflicting_columns

ONE, TWO, THREE, NOISE = (generate_text(Random(seed), 45) for seed in range(4))
PARAGRAPHS = f"<h1>Title</h1><p>{ONE}<p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"Title\n\n{ONE}\n\n{TWO}\n\n{THREE}"
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))


def test_links_and_tags_lower_text_density():
    assert composite_density(100, 4, 20, 2, 0.5) == pytest.approx(
        25 * math.log(10, math.log(25 + 50 + math.e))
    )
    assert (
        composite_density(100, 1, 0, 0, 0.5) > composite_density(100, 9, 0, 0, 0.5) > 0
    )
    assert (
        composite_density(100, 3, 100, 3, 0.5)
        == composite_density(0, 3, 0, 0, 0.5)
        == 0
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div>Buy now</div><div><div>{PARAGRAPHS}</div><div>{LINKS}</div></div><div>©",
        f"<table><tr><td><ul>{LINKS}</ul><td>{PARAGRAPHS}<tr><td>Imprint</table>",
        f"<header>{NOISE}</header><main>{PARAGRAPHS}<aside>{NOISE}</aside><form>{NOISE}</form></main><footer>{NOISE}",
        f'<div id="cookieNotice">{NOISE}</div><div>{PARAGRAPHS}</div><div class="comments">{f"<p>{NOISE}" * 9}</div>',
        f'<form><div class="sidebar-layout"><div>{PARAGRAPHS}</div><div class="sidebar">{NOISE}</div></div></form>',
        f"<article><header><h1>Title</h1></header><section><p>{ONE}<p>{TWO}</section><ul>{LINKS}</ul>{THREE}</article>",
        f'<div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div role="banner">{NOISE}</div><div><p>{THREE}</div></div>',
        f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{ONE}<p>{TWO}<p>{THREE}</div></div><div>Imprint</div>",
        f"<title>Site</title><script>a = '</p>{NOISE}'</script>{PARAGRAPHS}<p hidden>{NOISE}</p><!-- {NOISE} -->",
        f"<div><h1>Title</h2>{ONE}<br> <br>{TWO}<hr>{THREE}",
        f"<article>{PARAGRAPHS}</article><div>{f'<p>{NOISE}</p>' * 9}</div>",
        f'<div class="post tag-cookies"><div class="entry-header"><h2>Title</h2></div><p>{ONE}<p>{TWO}<p>{THREE}',
    ],
    ids="unnamed table semantic named wrapped sections split outer_title unseen breaks long_thread blog".split(),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"<div><div>{PARAGRAPHS}</div><div><h3>Comments</h3>{f'<div><p>{NOISE}</div>' * 200}</div></div>",
        f"<article>{PARAGRAPHS}<section>\n<h2><b>3</b> Kommentare</h2><article>{NOISE}</article></section></article>",
        f'<article>{PARAGRAPHS}<section aria-label="Comments">{NOISE}</section><p itemprop="comment">{NOISE}</article>',
        f'<main>{PARAGRAPHS}<ins class="adsbygoogle">Buy now</ins><div id="disqus_thread">{NOISE}</div></main>',
        f"<div><p>{NOISE}</p><button>OK</button></div><div>{PARAGRAPHS}</div>",
        f'<h1><a href="/">Site</a></h1><ul>{LINKS}</ul><div>{PARAGRAPHS.replace("h1", "h2")}</div>',
        f"<h1>Site</h1><ul>{LINKS}</ul><div>{PARAGRAPHS}</div>",
    ],
    ids="headed_thread nested_thread labelled embedded notice_above_title linked_site_name two_titles".split(),
)
def test_removes_boilerplate_without_an_obvious_class_name(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize("names", ["comments-open", "post sponsored"])
def test_keeps_article_with_boilerplate_like_class_name(names):
    assert (
        main_text(
            f'<div class="{names}">{PARAGRAPHS}</div><div id="comments">{f"<p>{NOISE}" * 9}'
        )
        == ARTICLE
    )


def test_keeps_lead_paragraph_and_short_sections_next_to_long_body():
    body = f"<p>{TWO}</p>" * 12
    expected_blocks = ["Title", ONE, *[TWO] * 12]
    page_with_lead = f"<p>Welcome</p><div><h1>Title</h1><p>{ONE}</p><ul>{LINKS}</ul><div>{body}</div></div><p>Imprint"
    page_with_sections = f"<main><h1>Title</h1><section>{ONE}</section><section>{body}</section><section>End</section></main>"
    assert main_text(page_with_lead).split("\n\n") == expected_blocks
    assert main_text(page_with_sections).split("\n\n") == [*expected_blocks, "End"]


def test_keeps_article_sections_that_mention_comments():
    page = f"<article>{PARAGRAPHS}<div><h2>Comments on tea</h2>Good.</div><div>So:<h2>Comments</h2>None.</div>"
    assert (
        main_text(page)
        == f"{ARTICLE}\n\nComments on tea\n\nGood.\n\nSo:\n\nComments\n\nNone."
    )


def test_normalizes_inline_markup_entities_and_whitespace():
    page = '<article><p> Fish&nbsp;&amp;\n <b>ch</b>ips<br>&lt;3 &#x1F600; <a href="/">see</a>.<ul><li>a<li>b</ul>'
    assert main_text(page) == "Fish & chips <3 😀 see.\n\na\n\nb"


def test_prefers_short_article_over_long_boilerplate():
    page = f'<nav>{LINKS}</nav><div class="ad">{NOISE}</div><article><h1>A</h1><p><b>B.<br></article><footer>{NOISE}'
    assert main_text(page) == main_text(page.replace(' class="ad"', "")) == "A\n\nB."
    assert main_text(f"<nav>{LINKS}</nav><footer>{NOISE}</footer>") == ""


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div <![ ]> <!-- <?x &# &#x110000; <a href = ' <td> <li> x".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    main_text("".join(fragments)).encode()


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = f"<p>{ONE}</p>" * 5000
    rows = [
        (None, None),
        (1, ""),
        *[(2, "<p>😀")] * 2,
        (3, nested_html),
        (4, long_html),
        (5, f"<p>&#{'9' * 5000};"),
    ]
    pages = add_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    )
    long_text = "\n\n".join([ONE] * 5000)
    assert collect_tuples(extract_main_text(pages), "page_id text n_chars") == [
        *[(None, "", 0), (1, "", 0), (2, "😀", 1), (2, "😀", 1)],
        *[
            (3, "deep", 4),
            (4, long_text, len(long_text)),
            (5, "\N{REPLACEMENT CHARACTER}", 1),
        ],
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
