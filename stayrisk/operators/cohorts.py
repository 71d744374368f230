"""Cohort assignment and target selection. A cohort is a contiguous range of the label list."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from stayrisk.functions.labels import TARGETS, valid_class
from stayrisk.operators.ordering import RangePartitionedRows

TRAINING = "training_full"
HOLDOUT = "challenge"

# An offset into the label list: a record count, or a fraction of the list's length.
Bound = int | Fraction

TRAINING_END = Fraction(5, 6)

# Start (inclusive) and end (exclusive) offsets of each cohort.
COHORTS: Mapping[str, tuple[Bound, Bound]] = {
    "training_subset": (0, Fraction(1, 6)),
    TRAINING: (0, TRAINING_END),
    HOLDOUT: (TRAINING_END, Fraction(1)),
}


def select_cohort_members(
    outcomes: DataFrame,
    names: Sequence[str] = tuple(COHORTS),
    cohorts: Mapping[str, tuple[Bound, Bound]] = COHORTS,
) -> DataFrame:
    """Return one row per requested cohort and member, with `cohort` and zero-based `cohort_pos`."""
    if unknown := [name for name in names if name not in cohorts]:
        raise ValueError(
            f"Unknown cohort {unknown[0]!r}; choose from {', '.join(cohorts)}"
        )

    def build_membership(name: str) -> Column:
        start, end = map(_resolve_bound, cohorts[name])
        row_index = col("place") - 1
        entry = struct(
            lit(name).alias("cohort"), (row_index - start).alias("cohort_pos")
        )
        return when((row_index >= start) & (row_index < end), entry)

    memberships = array_compact(array(*map(build_membership, names)))
    return _with_list_position(outcomes).select(*outcomes.columns, inline(memberships))


def with_cohort(outcomes: DataFrame, training_end: Bound = TRAINING_END) -> DataFrame:
    """Assign each record to either the training or the hold-out `cohort`."""
    is_training = col("place") <= _resolve_bound(training_end)
    cohort = when(is_training, TRAINING).otherwise(HOLDOUT)
    return _with_list_position(outcomes).select(
        *outcomes.columns, cohort.alias("cohort")
    )


def count_holdout_records(outcomes: DataFrame) -> int:
    """Return the number of records in the hold-out cohort."""
    n_records = outcomes.count()
    return n_records - int(n_records * TRAINING_END)


def select_labelled_records(outcomes: DataFrame, target: str) -> DataFrame:
    """Keep records with a valid `target` label, copy it to `y` and drop the target columns."""
    if target not in TARGETS:
        raise ValueError(f"Unknown target {target!r}; choose from {', '.join(TARGETS)}")
    labelled_df = outcomes.where(valid_class(target).isNotNull())
    return labelled_df.withColumn("y", col(target)).drop(*TARGETS)


def explode_targets(df: DataFrame) -> DataFrame:
    """Unpivot the target columns into `target` and `y`, keeping only rows with a valid label."""
    targets = [
        struct(lit(name).alias("target"), col(name).alias("y")) for name in TARGETS
    ]
    exploded_df = df.select("*", inline(array(*targets))).drop(*TARGETS)
    return exploded_df.where(valid_class("y").isNotNull())


def compute_balanced_weights(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count of each class `y` and the weight that gives it half of its group's total."""
    class_counts = records.groupBy(*by, "y").agg(count("*").alias("n_records"))
    group_total = F.sum("n_records").over(Window.partitionBy(*by))
    return class_counts.withColumn("weight", group_total / (2 * col("n_records")))


def _with_list_position(outcomes: DataFrame) -> DataFrame:
    return RangePartitionedRows.of_number(outcomes, col("row_ord")).numbered("place")


def _resolve_bound(bound: Bound) -> Column:
    if isinstance(bound, Fraction):
        return expr(f"place_total * {bound.numerator} DIV {bound.denominator}")
    return lit(bound)
