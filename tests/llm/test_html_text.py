"""Tests that the line-block extractor keeps a page's main content and removes boilerplate."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    query_example_data,
    get_executed_plan,
    generate_prose,
    table,
)
from tests.support import assert_same_rows, get_example_data_dir
from touchline.llm.html_text import LineBlockExtractor
from touchline.llm.queries import page_texts

main_text = LineBlockExtractor().main_text

BLOCKS = ["A title", generate_prose(1, 60), "Short.", generate_prose(2, 80), "The end."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_prose(i, 4)}</a></li>' for i in range(8))
    + "</ul>"
)
ASIDE = generate_prose("aside", 20)
LAYOUTS = {
    "named elements": f"<header>{ASIDE}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{ASIDE}</aside>",
    "named classes": f'<div class="cookie-notice">{ASIDE}</div><div>{BODY}</div><div id=comments>{ASIDE * 20}</div>',
    "no names at all": f"<div>{LINKS}</div><div>{ASIDE}</div><div>{BODY}</div><div><p>{ASIDE}</p></div><div>©</div>",
    "the header of a post": f"<div><header class=post-header>{BODY.replace('</h1>', '</h1></header>')}</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{ASIDE}</table>",
    "a div per paragraph": f"<div>{LINKS}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "all in a form": f"<form><label>{ASIDE}</label><article>{BODY}</article></form>",
    "a wrapper named after its sidebar": f'<div class="sidebar-wrap"><main>{BODY}</main><div>{ASIDE}</div></div>',
    "an advert inside": "<article>"
    + BODY.replace("<p>Short", f'<div class="ad"><div>{ASIDE}</div></div><p>Short'),
    "a header and comments inside": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<article>{ASIDE}",
    "unclosed paragraphs": f"<article>{BODY.replace('</p>', '')}<p class=promo>{ASIDE}{LINKS}</article>",
    "hidden text": f'<main>{BODY}<p hidden>{ASIDE}</p><p style="display: none">{ASIDE}</p></main>',
    "a div beside a teaser": f"<article><p>{ASIDE}</p></article><div>{BODY}</div>",
    "a div beside a short main": f"<div>{BODY}</div><main>{ASIDE}</main>",
    "a comment after main": f"<main>{BODY}</main><article>{ASIDE}</article>",
    "a teaser within main": "<main>"
    + BODY.replace("<p>Short", f"<article>{ASIDE}</article><p>Short"),
    "an article beside a teaser": f"<article>{BODY}</article><article>{ASIDE}</article>",
    "an article beside a rival": f"<article>{BODY}</article><p>{generate_prose('rival', 150)}</p>",
    "wrappers inside": f"<article>{''.join(f'<div><p>{block}</p></div>' for block in BLOCKS)}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_content(layout):
    page = f"<!DOCTYPE html><html><head><title>{ASIDE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n\n") == BLOCKS


def test_keeps_main_content_next_to_article_element_half_its_size():
    assert (
        main_text(
            f"<div>{BODY}</div><article>{generate_prose('half', 70)}</article>"
        ).split("\n\n")[: len(BLOCKS)]
        == BLOCKS
    )


def test_prefers_content_split_across_divs_over_many_comments():
    paragraphs = [generate_prose(i, 20) for i in range(8)]
    page = (
        "".join(f"<div><p>{block}</p></div>" for block in paragraphs)
        + f"<article>{ASIDE}</article>" * 12
    )
    assert main_text(page).split("\n\n") == paragraphs


def test_link_list_does_not_truncate_article():
    assert main_text(f"<article>{BODY}{LINKS}<p>{ASIDE}</p></article>").endswith(ASIDE)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b&#33;\n\t c&nbsp;d &lt;p&gt;</p>", "a &lt; b! c d <p>"),
        ("<P>un<B>broken</B> 1 < 2<br>next", "unbroken 1 < 2 next"),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes</p><style>no',
            "yes",
        ),
        ("</div></article><p>stray</b></p><p class='cut", "stray"),
        ("no markup", "no markup"),
        pytest.param(
            f"<p>&#{'9' * 5000};",
            "\N{REPLACEMENT CHARACTER}",
            id="an endless reference",
        ),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
        (f"<div><p>{ASIDE}</p></div><div><p>{ASIDE}</p></div>", f"{ASIDE}\n\n{ASIDE}"),
    ],
)
def test_strips_markup_and_decodes_entities(page, expected):
    assert main_text(page) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'&x \n",
                "<p>",
                "</p>",
                "<a ",
                "<article>",
                "</div>",
                "<!--",
                "<script>",
            ]
        )
    )
)
def test_malformed_html_produces_normalized_blocks(parts):
    text = main_text("".join(parts))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_prose(i, 50) for i in range(6000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>😀"),
        (None, "<p>😀"),
        (3, "<div>" * 5000 + "<p>".join(["", *paragraphs])),
    ]
    pages = table(spark, "page_id long, html string", rows).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    texts = ["", "", "😀", "😀", "\n\n".join(paragraphs)]
    expected = [(*row, text, len(text)) for row, text in zip(rows, texts, strict=True)]
    assert_same_rows(LineBlockExtractor().extract(pages), expected)
    assert LineBlockExtractor().extract(pages.limit(0)).collect() == []


def test_query_extracts_article_text_without_shuffle(spark):
    expected = []
    for page_id, url, page in query_example_data("FROM pages", "sf0.01"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    texts = page_texts(spark, get_example_data_dir("sf0.01"))
    assert (
        "Exchange" not in get_executed_plan(texts)
        and get_executed_plan(texts).count("ArrowEvalPython") == 1
    )
    assert_same_rows(texts, expected)
