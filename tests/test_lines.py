"""Check that log line deduplication is exact and avoids shuffling unique lines."""

import pytest

from stayrisk.operators import key_filter
from stayrisk.operators.lines import clean_lines, deduplicate_lines
from stayrisk.runtime import materialize
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    make_heart_rate_df,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize("words", [1, key_filter.FILTER_WORDS])
def test_removes_any_number_of_duplicates(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    positions = [None, -65, -1, 0, 1, 63, 64, 2**63 - 1]
    repeat_counts = {
        1: (1, 1),
        2: (2, 1),
        3: (1, 2),
        4: (1, 3),
        5: (2, 3),
        6: (4, 1),
        None: (3, 2),
    }
    rows = [
        (record_id, pos, 7.0)
        for record_id, counts in repeat_counts.items()
        for index, pos in enumerate(positions)
        for _ in range(counts[index % 2])
    ]
    rows += [(1, 0, None), (1, None, 8.0)]
    lines_df = make_dataframe(
        spark, rows, "record_id bigint, pos bigint, reading double"
    ).repartition(3)
    assert_rows_equal(deduplicate_lines(lines_df, "reading"), set(rows))


def test_cleaning_shuffles_less_than_two_bytes_per_line(spark):
    lines_df = make_heart_rate_df(spark)
    cleaned_dfs = []
    with_duplicates_df = lines_df.union(lines_df.where("pos % 100 = 0"))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: cleaned_dfs.append(materialize(clean_lines(with_duplicates_df)))
    )
    assert cleaned_dfs[0].count() == lines_df.count()
    assert 0 < shuffle_bytes < 2 * lines_df.count()


def test_bloom_filter_has_few_false_positives_at_ten_bits_per_key(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 1000)
    candidates_df, unmatched_df = key_filter.split_by_bloom_filter(
        spark.range(106_400), spark.range(6400), ["id"]
    )
    assert candidates_df.where("id < 6400").count() == 6400
    assert 106_400 - candidates_df.count() == unmatched_df.count() > 97_000
