"""ROC curves, alert thresholds and decile summaries for risk scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from stayrisk.operators.metrics import (
    cumulative_count_columns,
    order_by_score_desc,
    count_classes_by_score,
    sweep_thresholds,
    with_threshold_metrics,
)

TARGET_SENSITIVITIES = (50, 80, 90, 95)


def roc_points(
    predictions: DataFrame, by: Sequence[str] = (), thin: bool = True
) -> DataFrame:
    """Return the exact ROC curve for each group, numbered from point 0 at the origin.

    `thin` drops intermediate points whose (fp, tp) increment equals that of the next point.
    """
    step = struct("negatives", "positives")
    score_counts = order_by_score_desc(
        count_classes_by_score(predictions, by), by
    ).with_next("next_step", step)
    is_corner = ~step.eqNullSafe(col("next_step")) if thin else lit(True)
    cumulative_counts = score_counts.running_totals(
        {**cumulative_count_columns(), "corners": is_corner},
        firsts={"opens_with_corner": is_corner},
    )
    is_first = (col("tp") == col("positives")) & (col("fp") == col("negatives"))
    point = struct(
        (col("corners") + (~col("opens_with_corner")).cast("long")).alias("point_no"),
        col("risk_score").alias("threshold"),
        "fp",
        "tp",
    )
    origin = expr(
        "named_struct('point_no', 0L, 'threshold', DOUBLE(NULL), 'fp', 0L, 'tp', 0L)"
    )
    points = cumulative_counts.where(is_first | is_corner).select(
        *by,
        "fp_total",
        "tp_total",
        inline(when(is_first, array(origin, point)).otherwise(array(point))),
    )
    rates = {"fpr": try_divide("fp", "fp_total"), "tpr": try_divide("tp", "tp_total")}
    return points.withColumns(rates).drop("fp_total", "tp_total")


def operating_points(
    predictions: DataFrame,
    by: Sequence[str] = (),
    target_pcts: Sequence[int] = TARGET_SENSITIVITIES,
) -> DataFrame:
    """Return the highest threshold reaching each target sensitivity, per group with positives."""
    thresholds = sweep_thresholds(count_classes_by_score(predictions, by), by)
    scaled_target_tp = col("target_pct") * col("tp_total")
    previous_tp = col("tp") - col("positives")
    target_thresholds = (
        thresholds.where(col("positives") > 0)
        .withColumn("target_pct", explode(lit(list(target_pcts))))
        .where(
            (100 * previous_tp < scaled_target_tp)
            & (scaled_target_tp <= 100 * col("tp"))
        )
        .withColumns(
            {"fn": col("tp_total") - col("tp"), "tn": col("fp_total") - col("fp")}
        )
    )
    return with_threshold_metrics(target_thresholds).select(
        *by,
        "target_pct",
        col("risk_score").alias("threshold"),
        "tp",
        "fp",
        "sensitivity",
        "specificity",
        "precision",
    )


def summarise_by_decile(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise outcomes per group and decile. Decile 1 is highest risk; ties share a decile."""
    cases_at_score = col("positives") + col("negatives")
    decile = expr(
        "INT(1 + 10 * (tp + fp - positives - negatives) DIV (tp_total + fp_total))"
    )
    thresholds = sweep_thresholds(count_classes_by_score(predictions, by), by)
    return thresholds.groupBy(*by, decile.alias("decile")).agg(
        F.sum(cases_at_score).alias("n_cases"),
        F.sum("positives").alias("n_positive"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
        (F.sum("positives") / F.sum(cases_at_score)).alias("death_rate"),
        try_divide(F.max("tp"), F.max("tp_total")).alias("captured_share"),
    )
