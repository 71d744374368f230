"""Test that cohorts, splits and folds have exactly the requested sizes."""

from collections import Counter
from fractions import Fraction

import pytest

from stayrisk.operators.cohorts import select_cohort_members, select_labelled_records
from stayrisk.operators.sampling import (
    sample_debug_records,
    undersample,
    with_folds,
    with_split,
)
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows


def records(spark, labels):
    rows = [(1000 - index, 10 * index, y) for index, y in enumerate(labels)]
    return make_dataframe(spark, rows, "record_id bigint, row_ord bigint, y int")


@pytest.mark.parametrize(
    ("deaths", "survivors", "share", "expected"),
    [
        (5, 5, Fraction(1, 5), {1: 1, -1: 1}),
        (2, 2, Fraction(1, 5), {-1: 1}),
        (3, 2, Fraction(1, 5), {1: 1}),
        (0, 11, Fraction(1, 5), {-1: 3}),
        (31, 70, Fraction(1, 3), {1: 10, -1: 24}),
    ],
)
def test_split_allocates_test_rows_by_largest_remainder(
    spark, deaths, survivors, share, expected
):
    split_df = with_split(records(spark, [1] * deaths + [-1] * survivors), share)
    assert (
        Counter(row.y for row in split_df.where("split = 'test'").collect()) == expected
    )


def test_split_depends_on_seed_not_partitioning(spark):
    df = records(spark, [1, -1, -1] * 40)
    assert collect_sorted_rows(with_split(df.repartition(7))) == collect_sorted_rows(
        with_split(df.coalesce(1))
    )
    assert collect_sorted_rows(with_split(df, seed=4)) != collect_sorted_rows(
        with_split(df)
    )


def test_fold_remainders_are_assigned_round_robin_across_classes(spark):
    folds_df = with_folds(
        records(spark, [1, -1, -1, 1, -1, -1, -1, 1, -1, 1, -1]), folds=3
    )
    folds = [row.fold for row in folds_df.orderBy("row_ord").collect()]
    assert folds == [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2]


def test_undersampling_single_class_returns_no_rows(spark):
    assert undersample(records(spark, [-1] * 5)).isEmpty()


def test_debug_sample_is_drawn_from_first_n_records(spark):
    sampled_rows = sample_debug_records(
        records(spark, [1] * 100), size=10, among_first=30
    ).collect()
    assert len({row.record_id for row in sampled_rows}) == 10
    assert 100 <= max(row.row_ord for row in sampled_rows) < 300


def test_cohort_bounds_accept_row_counts(spark):
    members_df = select_cohort_members(
        records(spark, [1] * 9), ["middle"], {"middle": (2, 4)}
    )
    assert_rows_equal(members_df.select("row_ord", "cohort_pos"), [(20, 0), (30, 1)])


def test_rejects_invalid_arguments(spark):
    df = records(spark, [1, -1])
    with pytest.raises(ValueError, match="Unknown cohort 'debug'"):
        select_cohort_members(df, ["challenge", "debug"])
    with pytest.raises(ValueError, match="Unknown target"):
        select_labelled_records(df, "length_of_stay")
    with pytest.raises(ValueError, match="two folds"):
        with_folds(df, folds=1)
    with pytest.raises(ValueError, match="test share"):
        with_split(df, Fraction(1))
