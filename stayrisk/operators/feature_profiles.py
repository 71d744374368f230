"""Feature profiling: summary statistics, drift between cohorts and univariate AUROC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from stayrisk.functions.labels import TARGETS
from stayrisk.operators.cohorts import HOLDOUT, TRAINING, explode_targets
from stayrisk.operators.joins import complete
from stayrisk.operators.log_profiles import QUANTILE_ACCURACY
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.metrics import (
    ranking_aggregates,
    count_classes_by_score,
    sweep_thresholds,
)
from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.operators.quantiles import compute_exact_summary
from stayrisk.runtime import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def summarise(matrix: FeatureMatrix) -> DataFrame:
    """Return `n_known`, `mean`, exact quartiles and interquartile range (`inter`) per feature."""
    summary = compute_exact_summary(matrix.cells(), ["feature"], "value", QUARTILES)
    return _format_summary(matrix, summary)


def summarise_approximately(matrix: FeatureMatrix) -> DataFrame:
    """Compute the `summarise` statistics in a single pass, using approximate quartiles."""
    quartiles = percentile_approx("value", list(QUARTILES.values()), QUANTILE_ACCURACY)
    summary = (
        matrix.cells()
        .groupBy("feature")
        .agg(
            count("value").alias("n_known"),
            avg("value").alias("mean"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )
    return _format_summary(matrix, summary)


def compare_cohorts(matrix: FeatureMatrix) -> DataFrame:
    """Report each feature's drift between the training and hold-out `cohort`.

    `n_outside` counts hold-out values outside the training range, and `max_cdf_gap` is the exact
    two-sample Kolmogorov-Smirnov distance.
    """
    cohorts = {"train": TRAINING, "holdout": HOLDOUT}
    value = col("value")
    value_counts = materialize(
        matrix.cells("cohort")
        .groupBy("feature", "value")
        .agg(
            *(
                count_if(col("cohort") == label).alias(cohort)
                for cohort, label in cohorts.items()
            )
        )
    )

    def non_null_count(cohort: str) -> Column:
        return when(value.isNotNull(), col(cohort)).otherwise(0)

    def mean(cohort: str) -> Column:
        return try_divide(F.sum(value * col(cohort)), F.sum(non_null_count(cohort)))

    def empirical_cdf(cohort: str) -> Column:
        return try_divide(f"{cohort}_seen", f"{cohort}_seen_total")

    cumulative_counts = RangePartitionedRows.of_number(
        value_counts, value, ["feature"]
    ).running_totals({f"{cohort}_seen": non_null_count(cohort) for cohort in cohorts})
    train_cumsum = col("train_seen")
    train_total = col("train_seen_total")
    is_out_of_range = (train_total > 0) & (
        (train_cumsum == 0) | (train_cumsum - col("train") == train_total)
    )
    report = cumulative_counts.groupBy("feature").agg(
        *(
            F.sum(col(cohort) - non_null_count(cohort)).alias(f"{cohort}_missing")
            for cohort in cohorts
        ),
        *(mean(cohort).alias(f"{cohort}_mean") for cohort in cohorts),
        *(
            agg_func(when(col(cohort) > 0, value)).alias(f"{cohort}_{name}")
            for cohort in cohorts
            for name, agg_func in (("min", F.min), ("max", F.max))
        ),
        F.sum(when(is_out_of_range, non_null_count("holdout"))).alias("n_outside"),
        F.max(F.abs(empirical_cdf("train") - empirical_cdf("holdout"))).alias(
            "max_cdf_gap"
        ),
    )
    count_cols = ["train_missing", "holdout_missing", "n_outside"]
    return complete(report, matrix.feature_list(), count_cols)


def screen_features(matrix: FeatureMatrix) -> DataFrame:
    """Compute the AUROC per target and feature, using the raw feature value as the score."""
    by = ["target", "feature"]
    labelled_values = matrix.with_rows(explode_targets(matrix.rows)).cells(
        "target", "y"
    )
    score_counts = count_classes_by_score(
        labelled_values.withColumnRenamed("value", "risk_score"), by
    )
    is_missing = col("risk_score").isNull()
    counts_with_missing = score_counts.withColumns(
        {
            "missing": when(is_missing, col("positives") + col("negatives")),
            "positives": when(is_missing, 0).otherwise(col("positives")),
            "negatives": when(is_missing, 0).otherwise(col("negatives")),
        }
    )
    report = (
        sweep_thresholds(counts_with_missing, by)
        .groupBy(*by)
        .agg(*ranking_aggregates(), F.sum("missing").alias("n_missing"))
    )
    expected_keys = matrix.feature_list().withColumn(
        "target", explode(lit(list(TARGETS)))
    )
    count_cols = ["n_positive", "n_negative", "n_missing"]
    return complete(report, expected_keys, count_cols).select(*by, *count_cols, "auroc")


def _format_summary(matrix: FeatureMatrix, summary: DataFrame) -> DataFrame:
    return complete(summary, matrix.feature_list(), zeros=["n_known"]).select(
        "feature",
        "n_known",
        "mean",
        *QUARTILES,
        (col("q75") - col("q25")).alias("inter"),
    )
