"""Paired AUROC comparison (DeLong, DeLong and Clarke-Pearson, 1988) without enumerating pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from stayrisk.operators.joins import lookup_join
from stayrisk.operators.metrics import sweep_thresholds
from stayrisk.runtime import materialize

CLASS_COUNT_COLUMNS = ("positives", "negatives")


def compute_auroc_gains(
    class_counts: DataFrame, saved: DataFrame, candidate: DataFrame, by: str
) -> DataFrame:
    """Return `n_cases`, both AUROCs and the gain's standard error for each `by` value in `saved`.

    `class_counts` holds the number of `positives` and `negatives` per `record_id`; `saved` and
    `candidate` hold the `risk_score`. The three metrics are null unless each class has at least
    two cases.
    """
    paired = (
        _compute_placement_values(class_counts, saved, [by], "saved")
        .join(
            _compute_placement_values(class_counts, candidate, [], "candidate"),
            "record_id",
        )
        .join(class_counts, "record_id")
    )

    def weighted_mean(value: Column, count_col: str) -> Column:
        return try_divide(F.sum(col(count_col) * value), F.sum(count_col))

    def variance_of_mean(count_col: str) -> Column:
        gain = col("candidate")[count_col] - col("saved")[count_col]
        variance = greatest(
            weighted_mean(gain * gain, count_col) - weighted_mean(gain, count_col) ** 2,
            lit(0.0),
        )
        return try_divide(variance, F.sum(count_col) - 1)

    metrics = {
        "saved_auroc": weighted_mean(col("saved.positives"), "positives"),
        "candidate_auroc": weighted_mean(col("candidate.positives"), "positives"),
        "gain_se": sqrt(sum(map(variance_of_mean, CLASS_COUNT_COLUMNS))),
    }
    has_enough_cases = least(*map(F.sum, CLASS_COUNT_COLUMNS)) >= 2
    return paired.groupBy(by).agg(
        sum(map(F.sum, CLASS_COUNT_COLUMNS)).alias("n_cases"),
        *(when(has_enough_cases, value).alias(name) for name, value in metrics.items()),
    )


def _compute_placement_values(
    class_counts: DataFrame, scores: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return each record's DeLong placement values for both classes in `output_col`.

    A placement value is the fraction of a case's positive-negative pairs that are concordant.
    """
    score_keys = [*by, "risk_score"]
    scored = materialize(
        scores.select("record_id", *score_keys).join(class_counts, "record_id")
    )
    score_counts = materialize(
        scored.groupBy(*score_keys).agg(
            *(F.sum(c).alias(c) for c in CLASS_COUNT_COLUMNS)
        )
    )
    placement = struct(
        expr("1 - try_divide(fp - negatives / 2, fp_total)").alias("positives"),
        expr("try_divide(tp - positives / 2, tp_total)").alias("negatives"),
    )
    score_placements = materialize(
        sweep_thresholds(score_counts, by).select(
            *score_keys, placement.alias(output_col)
        )
    )
    return lookup_join(scored, score_placements, score_keys).select(
        *by, "record_id", output_col
    )
