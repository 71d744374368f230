"""Test every code path of the similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrisk.llm import jobs, shingle_sets, tree_join
from stayrisk.llm.components import connected_components
from stayrisk.llm.jaccard_join import (
    SimilarityConfig,
    cluster_with_link_counts,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from stayrisk.llm.rtree import RTree, WeightedSets
from stayrisk.llm.words import build_shingle_sets as hashed_sets
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal, make_dataframe


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(rows, width=5, threshold_pct=75):
    sets = [shingles(text, width) for _, text in rows]
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            union := len(set_a) + len(set_b) - overlap
        ):
            yield a, b, overlap / union


def brute_force_clusters(rows):
    clusters = [{index} for index in range(len(rows))]
    for a, b, _ in brute_force_similar_pairs(rows):
        if clusters[a] is not clusters[b]:
            for index in (merged := clusters[a] | clusters[b]):
                clusters[index] = merged
    for (doc_id, text), members in zip(rows, clusters):
        member_ids = [rows[index][0] for index in members if rows[index][0] is not None]
        yield doc_id, len(shingles(text)), min(member_ids, default=None)


def brute_force_clusters_with_counts(rows):
    n_links = Counter(
        index for a, b, _ in brute_force_similar_pairs(rows) for index in (a, b)
    )
    return [
        (*cluster_row, n_links[index])
        for index, cluster_row in enumerate(brute_force_clusters(rows))
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of", f"new{seed}"])
    return " ".join(words)


def near_duplicate_corpus():
    """Return `(doc_id, text)` rows for testing near-duplicate detection.

    The corpus includes two large groups of texts close to the similarity threshold, a chain of
    overlapping texts, and short texts that share boilerplate.
    """
    boilerplate = make_random_text("notice", 60)
    texts = [
        apply_random_edits(make_random_text("one", 120), n, n % 5) for n in range(90)
    ]
    texts += [
        apply_random_edits(f"{boilerplate} {make_random_text('two', 50)}", n, n % 4)
        for n in range(60)
    ]
    texts += [f"{boilerplate} {make_random_text(n, n)}" for n in range(25)]
    chain_words = make_random_text("chain", 700).split()
    texts += [" ".join(chain_words[10 * n :][:100]) for n in range(50)]
    texts += [make_random_text(n, 3 + n) for n in range(40)] + [
        "Two Words",
        "two\twords",
        "É",
        "é",
    ] * 3
    # These two share 3 of 4 shingles.
    texts += ["a b c d e f g", "a b c d e f g h"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def small_pages(monkeypatch):
    monkeypatch.setattr(tree_join, "PAGE_TOKENS", 12 * tree_join.SET_TOKENS)
    monkeypatch.setattr(shingle_sets, "COMMON_SIGHTINGS", 5)
    monkeypatch.setattr(shingle_sets, "MAX_COMMON", 70)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aAbé\x00 \n", max_size=60), max_size=5), st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = hashed_sets(pa.array(texts, pa.string()), width)
    for a, text_a in enumerate(texts):
        for b, text_b in enumerate(texts):
            expected = len(shingles(text_a, width) & shingles(text_b, width))
            assert np.isin(hashed[a], hashed[b]).sum() == expected


def test_rtree_prunes_candidates_without_false_negatives(monkeypatch):
    rng = random.Random(0)
    sets = [
        {1000 * (n % 30) + t for t in rng.sample(range(48), 40)} for n in range(600)
    ]
    tokens = [
        [{"token": t * 7919 + t // 1000, "weight": 1} for t in members]
        for members in sets
    ]
    weighted_sets = WeightedSets.from_batch(
        pa.record_batch({"size": [40] * 600, "tokens": tokens})
    )
    candidate_counts = []
    original_overlaps = WeightedSets.overlaps
    monkeypatch.setattr(
        WeightedSets,
        "overlaps",
        lambda *args: candidate_counts.append(len(args[2])) or original_overlaps(*args),
    )
    tree = RTree(weighted_sets, np.arange(600), Fraction(3, 4))
    for index, query in enumerate(sets):
        expected = [
            n
            for n, candidate in enumerate(sets)
            if 4 * len(query & candidate) >= 3 * len(query | candidate)
        ]
        assert sorted(tree.similar_to(index, np.ones(600, bool))[0]) == expected
    assert sum(candidate_counts) < 0.1 * 600**2


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1500, n) for n in range(1000, 2000)),
        (7000, 7000),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [(n, 1000) for n in range(1001, 2000)]
    assert_rows_equal(
        connected_components(make_dataframe(spark, edges * 2, "a bigint, b bigint")),
        expected,
    )


def test_clusters_match_brute_force_with_single_page_regions(spark):
    rows = near_duplicate_corpus() + make_edge_case_rows() + [(None, "a b c d e f g")]
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)), brute_force_clusters(rows)
    )


@pytest.mark.usefixtures("small_pages")
def test_clusters_match_brute_force_with_multi_page_regions(spark):
    rows = near_duplicate_corpus()
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)), brute_force_clusters(rows)
    )


@pytest.mark.usefixtures("small_pages", "as_if_huge")
def test_finds_all_pairs_with_custom_width_and_threshold(spark):
    rows = near_duplicate_corpus()
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(3, 0.6)
    )
    set_id_by_doc = {row.doc_id: row.set_id for row in members_df.collect()}
    expected = {
        (*sorted((set_id_by_doc[a], set_id_by_doc[b])), jaccard)
        for a, b, jaccard in brute_force_similar_pairs(rows, 3, 60)
        if jaccard < 1
    }
    assert_rows_equal(
        pairs_df.selectExpr("least(a, b)", "greatest(a, b)", "jaccard"), expected
    )


@pytest.mark.usefixtures("small_pages")
def test_counts_links_across_pages_and_exact_duplicates(spark):
    rows = near_duplicate_corpus()
    rows += rows[:30] + make_edge_case_rows(50)
    assert_rows_equal(
        cluster_with_link_counts(documents(spark, rows)),
        brute_force_clusters_with_counts(rows),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_random_text(0, 200)
    rows = make_edge_case_rows(50) + [
        (None, text),
        (7, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 2, 1)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), {*make_edge_case_rows(50), rows[-1]}
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
    assert cluster_with_link_counts(documents(spark, [])).count() == 0


def test_near_duplicate_job_matches_brute_force(spark):
    expected = brute_force_clusters_with_counts(
        read_stored_rows("documents", "doc_id", "text")
    )
    assert sum(doc_id != component for doc_id, _, component, _ in expected) > 10
    assert_rows_equal(jobs.near_duplicate_classes(spark, tables_dir()), expected)
