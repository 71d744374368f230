"""Test that fingerprint collision rates match the weighted Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from stayrisk.llm import fingerprints as sampling
from stayrisk.llm.fingerprints import compute_fingerprints, likeness
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    physical_plan,
    make_random_text,
)
from tests.support import collect_by_key, collect_sorted_rows

PAIRS = [
    ("a b", "a a a b"),
    ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
    ("a " * 1000, "a " * 700),
    (make_random_text(1, 400, 60), make_random_text(2, 400, 60)),
    (
        make_random_text(3, 3000),
        make_random_text(3, 1500) + " " + make_random_text(4, 1500),
    ),
    ("Same  WORDS", "words same"),
    ("nothing in", "common here"),
]


def test_collision_rates_match_weighted_jaccard(spark):
    n_samples = 2000
    docs_df = documents(spark, enumerate(text for pair in PAIRS for text in pair))
    rows_by_id = collect_by_key(
        compute_fingerprints(docs_df, samples=n_samples), "doc_id"
    )
    columns = [lit(rows_by_id[doc_id].fingerprint) for doc_id in range(len(rows_by_id))]
    rates = spark.range(1).select(*map(likeness, columns[::2], columns[1::2])).first()
    for pair, rate in zip(PAIRS, rates):
        counts_a, counts_b = (Counter(text.lower().split()) for text in pair)
        jaccard = (counts_a & counts_b).total() / (counts_a | counts_b).total()
        assert rate == pytest.approx(
            jaccard, abs=3.5 * math.sqrt(jaccard * (1 - jaccard) / n_samples)
        )


def test_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs_df = documents(
        spark, [(n, make_random_text(n, 10 * n**2, 900)) for n in range(20)]
    )
    pruned = collect_sorted_rows(compute_fingerprints(docs_df))
    monkeypatch.setattr(sampling, "HORIZON", 1e30)
    assert (
        collect_sorted_rows(compute_fingerprints(docs_df))
        == pruned
        != collect_sorted_rows(compute_fingerprints(docs_df, seed=1))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a row that comes three times over"),
        (2, "one id with two different texts"),
    ]
    rows += make_edge_case_rows()
    result_df = compute_fingerprints(documents(spark, rows))
    fingerprints = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    assert fingerprints.keys() == {doc_id for doc_id, _ in rows}
    assert fingerprints[9001] == fingerprints[9002] == fingerprints[9003] == "0" * 512
    assert (
        fingerprints[9007] == fingerprints[1] and fingerprints[9008] == fingerprints[2]
    )
    assert len(set(fingerprints.values())) == len(fingerprints) - 4
    assert "Python" not in physical_plan(result_df)


def test_handles_empty_input_and_conflicting_key_name(spark):
    assert compute_fingerprints(documents(spark, [])).count() == 0
    by_term_df = compute_fingerprints(
        documents(spark, [(1, "a"), (2, "b")]), ["term"], samples=3
    )
    assert [(row.term, len(row.fingerprint)) for row in by_term_df.collect()] == [
        ("extra", 24)
    ]
