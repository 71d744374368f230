"""Exact classification metrics for any number of groups in one job.

Cases are rows with a true class `y`, a `risk_score` and, for the threshold metrics, a predicted
`label`. Groups, such as scorers or folds, may be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    zeroifnull,
)

from stayrisk.functions.labels import is_positive
from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.runtime import materialize

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
THRESHOLD_METRICS = ("accuracy", "precision", "f1_score", "sensitivity", "specificity")
RANKING_METRICS = ("auroc", "average_precision")
METRICS = THRESHOLD_METRICS + RANKING_METRICS

# Results equal to this many decimals count as ties; further digits depend on summation order.
TIE_DECIMALS = 12


def validate_metric(metric: str) -> None:
    """Raise ValueError if `metric` is not one of `METRICS`."""
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")


def confusion_cell_conditions() -> dict[str, Column]:
    """Return the condition for each confusion matrix cell. Only label 1 predicts a death."""
    actual_positive = is_positive("y")
    predicted_positive = is_positive("label")
    return {
        "tn": ~actual_positive & ~predicted_positive,
        "fp": ~actual_positive & predicted_positive,
        "fn": actual_positive & ~predicted_positive,
        "tp": actual_positive & predicted_positive,
    }


def confusion_matrix(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` for each group."""
    counts = (
        count_if(condition).alias(cell)
        for cell, condition in confusion_cell_conditions().items()
    )
    return cases.groupBy(*by).agg(*counts)


def with_threshold_metrics(confusion: DataFrame) -> DataFrame:
    """Add the five threshold metrics to a confusion matrix. Undefined metrics are set to 0."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return confusion.withColumns(
        {
            "accuracy": _safe_divide(tp + tn, tn + fp + fn + tp),
            "precision": _safe_divide(tp, tp + fp),
            "f1_score": _safe_divide(2 * tp, 2 * tp + fp + fn),
            "sensitivity": _safe_divide(tp, tp + fn),
            "specificity": _safe_divide(tn, tn + fp),
        }
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregates that count the `positives` and `negatives` among cases."""
    actual_positive = is_positive("y")
    return [
        count_if(actual_positive).alias("positives"),
        count_if(~actual_positive).alias("negatives"),
    ]


def count_classes_by_score(
    cases: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Count both classes per group and distinct score, which also removes skew from tied scores."""
    return materialize(
        cases.groupBy(*by, "risk_score").agg(
            *class_count_aggregates(), *extra_aggregates
        )
    )


def order_by_score_desc(
    score_counts: DataFrame, by: Sequence[str]
) -> RangePartitionedRows:
    """Order the output of `count_classes_by_score` by descending score."""
    return RangePartitionedRows.of_number(score_counts, -col("risk_score"), by)


def cumulative_count_columns() -> dict[str, Column]:
    """Return the columns to accumulate into `tp` and `fp`, the cases at or above a threshold."""
    return {"tp": col("positives"), "fp": col("negatives")}


def sweep_thresholds(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `tp`, `fp` and their totals, thresholding at each score from `count_classes_by_score`."""
    return order_by_score_desc(score_counts, by).running_totals(
        cumulative_count_columns()
    )


def concordant_pairs() -> Column:
    """Count the pairs where a positive outranks a negative at this score. Ties count as half."""
    return col("negatives") * (col("tp") - col("positives") / 2)


def ranking_aggregates() -> list[Column]:
    """Return aggregates over a threshold sweep: class counts, `auroc` and `average_precision`."""
    n_positive = zeroifnull(F.sum("positives"))
    n_negative = zeroifnull(F.sum("negatives"))
    n_pairs = n_positive.cast("double") * n_negative
    precision = try_divide(col("tp"), col("tp") + col("fp"))
    return [
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(F.sum(concordant_pairs()), n_pairs).alias("auroc"),
        _safe_divide(F.sum(col("positives") * precision), n_positive).alias(
            "average_precision"
        ),
    ]


def ranking_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-group class counts, `auroc` (null if a class is absent) and `average_precision`."""
    return (
        sweep_thresholds(count_classes_by_score(cases, by), by)
        .groupBy(*by)
        .agg(*ranking_aggregates())
    )


def evaluate(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-group `n_cases`, class counts, confusion matrix and all metrics in one scan."""
    cell_conditions = confusion_cell_conditions()
    counts = (
        count_if(condition).alias(f"own_{cell}")
        for cell, condition in cell_conditions.items()
    )
    totals = (zeroifnull(F.sum(f"own_{cell}")).alias(cell) for cell in cell_conditions)
    thresholds = sweep_thresholds(count_classes_by_score(cases, by, *counts), by)
    summary = with_threshold_metrics(
        thresholds.groupBy(*by).agg(*ranking_aggregates(), *totals)
    )
    return summary.withColumn("n_cases", col("n_positive") + col("n_negative"))


def unpivot_metrics(wide_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the output of `evaluate` to one `metric_value` row per group and `metric`."""
    return wide_metrics.unpivot(list(by), list(METRICS), "metric", "metric_value")


def build_metric_report(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all metrics for each group as rows of `metric` and `metric_value`."""
    return unpivot_metrics(evaluate(cases, by), by)


def summarise_folds(report: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    """Compute the unweighted mean, min and max of a per-fold metric report, ignoring nulls."""
    statistics = {"mean": avg, "min": F.min, "max": F.max}
    return report.groupBy(*by, "metric").agg(
        *(
            F.round(aggregate("metric_value"), TIE_DECIMALS).alias(f"{prefix}_{name}")
            for name, aggregate in statistics.items()
        ),
        count("metric_value").cast("int").alias("n_folds"),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
