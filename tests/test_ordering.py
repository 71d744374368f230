"""Test ranks, running totals and quantiles against single-machine reference results."""

import math
import random

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.operators.quantiles import compute_exact_summary
from tests.support import assert_rows_equal, make_dataframe

GROUP_STRATEGY = st.sampled_from(["a", "A", None])
KEY_STRATEGY = st.one_of(
    st.none(), st.floats(allow_nan=False), st.sampled_from([0.0, -0.0, 1.0])
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(GROUP_STRATEGY, KEY_STRATEGY, st.integers(-5, 5)),
        min_size=20,
        max_size=80,
    )
)
@example([])
@example([("a", math.inf, 1), ("a", -math.inf, 2), ("a", None, 4), ("a", None, 8)])
def test_running_totals_include_preceding_and_tied_rows(spark, entries):
    def nulls_first_key(key):
        return (key is not None, key or 0.0)

    rows = [(index, *entry) for index, entry in enumerate(entries)]
    df = make_dataframe(spark, rows, "id int, grp string, key double, amount int")
    totals_df = RangePartitionedRows.of_number(df, col("key"), ["grp"]).running_totals(
        {"sum": col("amount")}
    )
    expected = [
        (
            index,
            sum(
                a
                for g, k, a in entries
                if g == group and nulls_first_key(k) <= nulls_first_key(key)
            ),
            sum(a for g, _, a in entries if g == group),
        )
        for index, group, key, _ in rows
    ]
    assert_rows_equal(totals_df.select("id", "sum", "sum_total"), expected)


def test_keys_that_collide_as_doubles_get_distinct_row_numbers(spark):
    keys = [2**62 + offset for offset in range(3000)]
    df = make_dataframe(spark, [(key,) for key in reversed(keys)], "key bigint")
    numbered_df = RangePartitionedRows.of_number(df, col("key")).numbered("place")
    assert_rows_equal(numbered_df.select("place", "key"), enumerate(keys, 1))


def test_next_and_first_values_cross_range_boundaries(spark):
    df = make_dataframe(
        spark, [(key % 2, key) for key in range(400)], "grp int, key int"
    )
    ranges = RangePartitionedRows.of_number(df, col("key"), ["grp"]).with_next(
        "next", col("key")
    )
    result_df = ranges.running_totals({"place": lit(1)}, firsts={"first": col("key")})
    expected = [(key, key + 2 if key < 398 else None, key % 2) for key in range(400)]
    assert_rows_equal(result_df.select("key", "next", "first"), expected)


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(1)
    groups = {
        "even": [1.0, 2.0, 4.0, 10.0],
        "single": [-3.5],
        "tied": [0.1] * 700 + [rng.random() for _ in range(301)],
        "tailed": [math.exp(rng.gauss(0, 9)) for _ in range(998)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_dataframe(spark, [*rows, ("unknown", None)], "name string, value double")
    summary_df = compute_exact_summary(
        df, ["name"], "value", {"low": 0.25, "mid": 0.5, "top": 1.0}
    )
    expected = [
        (name, len(values), *np.quantile(values, [0.25, 0.5, 1]))
        for name, values in groups.items()
    ]
    expected.append(("unknown", 0, None, None, None))
    assert_rows_equal(
        summary_df.select("name", "n_known", "low", "mid", "top"), expected
    )


def test_cumulative_offsets_are_contiguous_with_tied_keys(spark):
    rows = [(n % 7, n % 3, n % 3 + 1) for n in range(60)]
    df = make_dataframe(spark, rows, "key int, tie int, size int")
    ranges = RangePartitionedRows.of_number(df, col("key"))
    rows.sort()
    expected = [
        (*row, sum(size for *_, size in rows[:index])) for index, row in enumerate(rows)
    ]
    assert_rows_equal(
        ranges.laid_end_to_end("start", col("size"), [col("tie")]), expected
    )
