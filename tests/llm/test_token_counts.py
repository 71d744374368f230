"""Token counts match a reference that attributes tokens to sections character by character."""

import re
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from stayrisk.llm import jobs
from stayrisk.llm.token_counts import (
    ALLOCATION_RULES,
    SENTENCE_PATTERN,
    count_tokens_by_field,
    count_tokens_by_match,
    count_tokens_by_section,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    reference_encodings,
    read_stored_rows,
    tables_dir,
)
from tests.support import assert_rows_equal


def compute_reference_token_counts(rows, section_name, pattern, rule):
    for (doc_id, text), encoding in zip(
        rows, reference_encodings([text for _, text in rows])
    ):
        sections = [match.span() for match in re.finditer(pattern, text or "")]
        boundaries = [boundary for section in sections for boundary in section]
        token_counts = Counter()
        crossing_counts = Counter()
        for span in encoding.offsets:
            intervals = [bisect_right(boundaries, offset) for offset in range(*span)]
            interval_by_rule = {
                "first": intervals[0],
                "last": intervals[-1],
                "majority": max(intervals, key=intervals.count),
            }
            assigned_section = (
                interval_by_rule[rule] // 2 if interval_by_rule[rule] % 2 else None
            )
            token_counts[assigned_section] += 1
            crossing_counts[assigned_section] += intervals[0] != intervals[-1]
        for index, span in enumerate(sections):
            yield doc_id, index, section_name, *span, token_counts[
                index
            ], crossing_counts[index]
        yield doc_id, None, None, None, None, token_counts[None], crossing_counts[None]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_counts_match_reference_when_sections_split_words(spark, vocabulary, rule):
    rows = make_edge_case_rows(3000) + [(1, "International understanding flourishes.")]
    pattern = "[^aeiou]{1,3}"
    counts_df = count_tokens_by_match(
        documents(spark, rows), vocabulary, "run", pattern, rule
    )
    assert_rows_equal(
        counts_df, compute_reference_token_counts(rows, "run", pattern, rule)
    )


def test_explicit_sections_are_sorted_clipped_and_made_disjoint(spark, vocabulary):
    sections = expr("""IF(doc_id = 2, NULL, array(
        named_struct('name', 'tail', 'start', 5, 'end', 99),
        named_struct('name', 'head', 'start', -4, 'end', 7),
        named_struct('name', 'open', 'start', 2, 'end', NULL), NULL,
        named_struct('name', NULL, 'start', 50, 'end', 3)))""")
    docs_df = documents(spark, [(1, "one two three four"), (2, "one two")])
    assert_rows_equal(
        count_tokens_by_section(docs_df, vocabulary, sections),
        [
            (1, 0, "head", 0, 7, 2, 0),
            (1, 1, "tail", 7, 18, 2, 0),
            (1, 2, None, 18, 18, 0, 0),
            (1, None, None, None, None, 0, 0),
            (2, None, None, None, None, 2, 0),
        ],
    )


def test_fields_are_concatenated_before_encoding(spark, vocabulary):
    schema = "doc_id bigint, text string, rest string"
    docs_df = documents(spark, [(1, "under", "standing"), (2, None, "inter")], schema)
    docs_df = docs_df.withColumnRenamed("rest", "the.rest")
    counts_df = count_tokens_by_field(
        docs_df, vocabulary, ["text", "the.rest"], separator=" "
    )
    assert_rows_equal(
        counts_df.where("section IS NOT NULL").select(
            "doc_id", "name", "n_tokens", "n_crossing"
        ),
        [
            (1, "text", 1, 0),
            (1, "the.rest", 1, 1),
            (2, "text", 0, 0),
            (2, "the.rest", 1, 1),
        ],
    )


def test_accepts_empty_input_and_rejects_unknown_rule(spark, vocabulary):
    docs_df = documents(spark, [])
    assert (
        count_tokens_by_match(docs_df, vocabulary, "sentence", SENTENCE_PATTERN).count()
        == 0
    )
    with pytest.raises(ValueError, match="rule"):
        count_tokens_by_match(
            docs_df, vocabulary, "sentence", SENTENCE_PATTERN, "nearest"
        )


def test_job_counts_tokens_for_every_sentence(spark):
    rows = read_stored_rows("documents", "doc_id", "text")
    expected = compute_reference_token_counts(
        rows, "sentence", SENTENCE_PATTERN, "majority"
    )
    assert_rows_equal(jobs.sentence_token_counts(spark, tables_dir()), expected)
    sentences = re.findall(SENTENCE_PATTERN, "Pi is 3.14. Yes?!  No\nEnd.")
    assert sentences == ["Pi is 3.14. ", "Yes?!  ", "No", "End."]
