"""Coefficient analysis for linear models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, get, lit, row_number

from stayrisk.experiments.datasets import DevelopmentDataset
from stayrisk.experiments.reports import SPARSE_MODEL, WEIGHTED_MODELS
from stayrisk.experiments.tuning import LOGISTIC_GRID
from stayrisk.functions.literals import nested_literal
from stayrisk.models.parts import ModelPartitioning
from stayrisk.models.selection import describe_settings, fit
from stayrisk.models.settings import LinearRidge, Logistic
from stayrisk.operators.joins import union_all


def coefficients(
    data: DevelopmentDataset, setting: Logistic | LinearRidge
) -> DataFrame:
    """Fit one model and return the `coef` of each `feature`."""
    return _fit_coefficients(data, [setting]).select("feature", "coef")


def compare_coefficients_by_class_weight(
    data: DevelopmentDataset, models: Mapping[str, Logistic] = WEIGHTED_MODELS
) -> DataFrame:
    """Return the fitted coefficients for each named class `weighting`."""
    weighting = get(nested_literal(list(models), "array<string>"), "setting")
    return _fit_coefficients(data, list(models.values())).select(
        weighting.alias("weighting"), "feature", "coef"
    )


def extreme_coefficients(
    data: DevelopmentDataset,
    setting: Logistic | LinearRidge = SPARSE_MODEL,
    count: int = 4,
) -> DataFrame:
    """Return the `count` smallest and largest coefficients, ranked ascending within each `side`."""
    coefs = coefficients(data, setting)
    sort_columns = ["coef", "feature"]
    extremes = union_all(
        coefs.orderBy(sort_columns, ascending=ascending)
        .limit(count)
        .withColumn("side", lit(side))
        for side, ascending in (("smallest", True), ("largest", False))
    )
    rank = row_number().over(Window.partitionBy("side").orderBy(*sort_columns))
    return extremes.select("side", rank.alias("place"), "feature", "coef")


def sparsity(
    data: DevelopmentDataset, grid: Sequence[Logistic] = LOGISTIC_GRID
) -> DataFrame:
    """Count the non-zero coefficients for each setting in the grid."""
    nonzero_count = count_if(col("coef") != 0).cast("int").alias("n_nonzero")
    counts = _fit_coefficients(data, grid).groupBy("setting").agg(nonzero_count)
    return (
        describe_settings(counts.sparkSession, grid)
        .join(counts, "setting")
        .drop("setting")
    )


def stability(
    data: DevelopmentDataset, setting: Logistic | LinearRidge = SPARSE_MODEL
) -> DataFrame:
    """Return each coefficient's mean, range and sign counts across cross-validation fits."""
    models = fit(data.train, [setting], ModelPartitioning.held_out_folds(data.folds))
    coef = col("coef")
    return (
        models.coefficients(data.raw.rows.sparkSession)
        .groupBy("feature")
        .agg(
            avg(coef).alias("coef_mean"),
            F.min(coef).alias("coef_min"),
            F.max(coef).alias("coef_max"),
            count_if(coef > 0).cast("int").alias("n_positive"),
            count_if(coef < 0).cast("int").alias("n_negative"),
        )
    )


def _fit_coefficients(
    data: DevelopmentDataset, settings: Sequence[Logistic | LinearRidge]
) -> DataFrame:
    return fit(data.train, settings).coefficients(data.raw.rows.sparkSession)
