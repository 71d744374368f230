"""Test the prefix-filtered contamination join against a brute-force sliding-window search."""

import hashlib
import re
from collections import defaultdict

import pytest

from stayrisk.llm import jobs
from stayrisk.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal, make_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), contaminated


def contaminated_corpus():
    question = make_random_text("question", 30)
    short_text = "Été comes SOON"
    words = question.split()
    items = [
        (10, question),
        (10, question),
        (9, " ".join(words[5:25])),
        (2, short_text),
        (3, "lonely"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "an item without any id at all"),
        (6, "la " * 15),
    ]
    texts = [
        f"{make_random_text(1, 50)} {question.upper().replace(' ', ', ')} {make_random_text(2, 50)}",
        " ".join(words[:12]),
        " ".join(words[:12] + ["gap"] + words[12:24]),
        " ".join(words[:13]) + " " + make_random_text(3, 247),
        make_random_text(4, 248) + " " + " ".join(words[-13:]),
        "Été comes soon; été comes soon; Été comes",
        "An item_without-any id at all, lonely",
        "la " * 40,
    ]
    return (
        list(enumerate(texts))
        + [(None, question), (0, texts[0])]
        + make_edge_case_rows(),
        items,
    )


def test_finds_and_drops_contamination_with_edge_case_rows(spark):
    rows, items = contaminated_corpus()
    docs_df = documents(spark, rows)
    expected = list(brute_force_contamination(rows, items))
    assert_rows_equal(
        find_contamination(docs_df, make_dataframe(spark, items, ITEMS_SCHEMA)),
        expected,
    )
    clean_df = drop_contaminated(docs_df, make_dataframe(spark, items, ITEMS_SCHEMA))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [r for r, e in zip(rows, expected) if not e[-1]],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_matches_brute_force_with_small_vocabulary(spark):
    rows = [(n, make_random_text(n, n, 3)) for n in range(80)]
    items = [(n, make_random_text(-n, 3 + n % 9, 3)) for n in range(1, 20)]
    config = ContaminationConfig(window=6, shingle=4)
    result_df = find_contamination(
        documents(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA), config
    )
    assert_rows_equal(result_df, brute_force_contamination(rows, items, 6))


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_handles_empty_inputs(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df, brute_force_contamination(rows, items))


def test_contamination_report_matches_brute_force(spark):
    rows = read_stored_rows("documents", "doc_id", "text", tables="sf0.01")
    items = read_stored_rows("benchmark", "item_id", "text", tables="sf0.01")
    expected = []
    for *id_and_counts, item_ids, contaminated in brute_force_contamination(
        rows, items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*id_and_counts, len(item_ids), digest, contaminated))
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.contamination_report(spark, tables_dir("sf0.01")), expected)
