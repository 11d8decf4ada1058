"""Tests for main-text extraction: HTML parsing, exact inference and accuracy on unseen pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm.dom import parse_page
from epitally.llm.html_content import extract_main_text, fit_content_model
from epitally.llm.tree_model import TreeModel, TreeBatch
from tests.llm.corpora import collect_by_id, generate_text, with_conflicting_columns

MARKUP_FRAGMENTS = "< > </ <p> </p> <li> <td> <div <![ <!-- <svg> <script> <a href = ' & &# x ;".split()


def made_up_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *body = [
        generate_text(seed + n / 10, rng.choice([1, 8, 60]))
        for n in range(2 + seed % 5)
    ]
    comments = "".join(
        f"<div><p>{generate_text(-seed - n / 10, 70)}</p></div>"
        for n in range(seed % 4)
    )
    html = (
        f"<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div><article>"
        f"<h1>{title}</h1><div class=ad>Buy now.</div><p>{'<p>'.join(body)}</article>"
        f"<section id=comments>{comments}</section><footer>All rights reserved.</footer>"
    )
    return html, "\n".join([title, *body])


def make_pages(spark, html_pages: list):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_pages = [*map(made_up_page, range(1, 80)), made_up_page(1), (None, None)]
    return fit_content_model(
        spark.createDataFrame(labelled_pages, "html string, text string")
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</div>f", ["ab c d", "e", "f"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x", ["x"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; &am", ["<p> &amp; é😀 &am"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", [*"abcde"]),
        ("<svg><svg><text>no</text></svg>no</svg><![if x]>yes", ["yes"]),
        (
            "a<span hidden>b<b>c</span>d<input hidden>e<i style='display: none'>f<p>g",
            ["ade", "g"],
        ),
        ("<video src=a>No video for you.</video>a", ["a"]),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_block_inherits_attributes_of_inline_element_wrapping_its_text():
    nodes = parse_page(
        "<p> <span class=ad><b>Buy</b> now</span>!<p>An <span class=ad>ad</span>"
    )
    assert [node.attributes for node in nodes if node.text] == [{"class": "ad"}, {}]


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_arbitrary_input_parses_to_valid_tree(html):
    nodes = parse_page(html)
    assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    model = TreeModel(rng.normal(size=8), rng.normal(size=(2, 2)))
    states = np.array(list(product([0, 1], repeat=8)))
    transitions = 2 * states[:, parents[parents >= 0]] + states[:, parents >= 0]
    probs = np.exp(states @ model.weights + model.edge.ravel()[transitions].sum(axis=1))
    probs /= probs.sum()
    marginals, transition_counts = model.marginals(
        TreeBatch(parents, depths, np.arange(8)[:, None])
    )
    assert marginals == pytest.approx(probs @ states)
    assert transition_counts.ravel() == pytest.approx(
        [probs @ (transitions == k).sum(axis=1) for k in range(4)]
    )


def test_removes_boilerplate_and_keeps_short_paragraphs_on_unseen_pages(spark, model):
    html_pages, expected_texts = zip(*map(made_up_page, range(500, 560)))
    rows_by_id = collect_by_id(
        extract_main_text(make_pages(spark, html_pages), model), "page_id"
    )
    assert tuple(rows_by_id[n].text for n in range(len(html_pages))) == expected_texts


def test_handles_empty_malformed_deeply_nested_and_long_pages(spark, model):
    paragraphs = [generate_text(n, 20) for n in range(10_000)]
    expected = {
        None: "",
        "": "",
        "<script>never closed": "",
        f"<article>{'<div>' * 3000}<p>{paragraphs[0]}": paragraphs[0],
        f"<article><p>{'<p>'.join(paragraphs)}": "\n".join(paragraphs),
        f"<article><p>{paragraphs[0]} &#{'9' * 5000};": f"{paragraphs[0]} �",
    }
    pages_df = with_conflicting_columns(make_pages(spark, [*expected] * 2), "text")
    rows = extract_main_text(pages_df, model).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.html: row.text for row in rows} == expected
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_untrained_model_keeps_all_text(spark):
    untrained_model = fit_content_model(
        spark.createDataFrame([], "html string, text string")
    )
    assert (
        extract_main_text(make_pages(spark, ["<nav>a</nav>b"]), untrained_model)
        .first()
        .text
        == "a\nb"
    )
