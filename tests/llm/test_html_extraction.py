"""Test HTML block parsing, CRF training and decoding, and text extraction on held-out pages."""

import random
import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrisk.llm.crf import ChainCrf
from stayrisk.llm.html_blocks import leaf_blocks
from stayrisk.llm.html_extraction import extract_main_text, train_extractor
from tests.llm.support import documents, make_random_text, read_stored_rows
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_PAGES_SCHEMA = "html string, main_blocks array<string>"


def extract_article_blocks(html):
    """Extract ground-truth blocks from a test page's `<article>` element, without a parser."""
    parts = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    texts = (unescape(part.replace("<b>", "").replace("<br>", " ")) for part in parts)
    return [" ".join(text.split()) for text in texts if text.split()]


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        (html, extract_article_blocks(html))
        for (html,) in read_stored_rows("pages", "html")
    ]
    edge_cases = [(None, []), ("<p>Unlabelled", None), ("", [None])]
    return train_extractor(
        spark.createDataFrame(pages * 2 + edge_cases, LABELLED_PAGES_SCHEMA)
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b>\n\t c<br>d<p>e &amp; &#233;&nbsp;f", ["ab c d", "e & é f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->v",
            ["v"],
        ),
        ("<div>a<div>b</div>c</span></p></div></div>d<hr>e", ["a", "b", "c", "d", "e"]),
        ("<p hidden>a<p style='display: none'>b<p>c<svg><text>d</svg>", ["c"]),
        ("<![odd]><ul><li>a<li>1 < 2</ul>", ["a", "1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;=\"' ?x9", "<p>", "</li>", "<a ", "script", "class"]
        )
    )
)
def test_leaf_blocks_handles_malformed_html(parts):
    assert all(block.text for block in leaf_blocks("".join(parts)))


def test_crf_fit_and_viterbi_match_brute_force():
    rng = random.Random(0)
    chains = [[rng.sample("abcde", 2) for _ in range(n % 6)] for n in range(30)]
    true_labels = [
        [int("a" in item or rng.random() < 0.3) for item in chain] for chain in chains
    ]
    crf = ChainCrf.fit(chains, np.array(sum(true_labels, [])), penalty=0.5, steps=400)

    def score_labellings(chain):
        return {
            labels: sum(crf.transitions[pair] for pair in pairwise(labels))
            + sum(
                crf.weights[crf.features[f], y]
                for item, y in zip(chain, labels)
                for f in item
            )
            for labels in product((0, 1), repeat=len(chain))
        }

    def objective():
        examples = zip(map(score_labellings, chains), map(tuple, true_labels))
        log_likelihood = sum(
            scores[y] - np.logaddexp.reduce([*scores.values()])
            for scores, y in examples
        )
        return log_likelihood - 0.25 * (
            np.square(crf.weights).sum() + np.square(crf.transitions).sum()
        )

    expected_labels = [
        label
        for scores in map(score_labellings, chains)
        for label in max(scores, key=scores.get)
    ]
    assert crf.decode(chains).tolist() == expected_labels
    fitted_objective = objective()
    for params, delta in product((crf.weights, crf.transitions), (-0.02, 0.02)):
        for index in np.ndindex(params.shape):
            params[index] += delta
            assert objective() < fitted_objective
            params[index] -= delta


def test_extracts_main_text_from_held_out_pages(spark, model):
    training_html = {html for (html,) in read_stored_rows("pages", "html")}
    rows = read_stored_rows("pages", "page_id", "url", "html", tables="sf0.01")
    rows = [row for row in rows if row[2] not in training_html]
    expected = [
        (page_id, url, " ".join(extract_article_blocks(html)))
        for page_id, url, html in rows
    ]
    assert len(rows) > 150
    assert_rows_equal(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA), model), expected
    )


def test_handles_edge_case_rows(spark, model):
    paragraphs = [make_random_text(n, 40) + "." for n in range(3000)]
    long_html = (
        "<nav><a>Home</a></nav><article><p>"
        + "<p>".join(paragraphs)
        + "</article><footer>End"
    )
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p> </p>"),
        (3, "u", long_html),
        (3, "u", long_html),
    ]
    expected = [(*row[:2], " ".join(paragraphs) if row[0] == 3 else "") for row in rows]
    assert_rows_equal(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA), model), expected
    )


def test_handles_empty_training_set_and_input(spark):
    untrained_model = train_extractor(spark.createDataFrame([], LABELLED_PAGES_SCHEMA))
    assert (
        extract_main_text(documents(spark, [], PAGES_SCHEMA), untrained_model).count()
        == 0
    )
    single_page_df = documents(spark, [(1, "u", "a")], PAGES_SCHEMA)
    assert_rows_equal(
        extract_main_text(single_page_df, untrained_model), [(1, "u", "")]
    )
