"""Experiments that fit on the training split and evaluate on the test split."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from stayrisk.experiments.datasets import DevelopmentDataset
from stayrisk.functions.literals import small_table
from stayrisk.models.parts import ModelPartitioning
from stayrisk.models.selection import fit
from stayrisk.models.settings import BALANCED, LinearRidge, Logistic, Setting
from stayrisk.operators.curves import roc_points
from stayrisk.operators.feature_profiles import summarise
from stayrisk.operators.features import care_unit_code
from stayrisk.operators.joins import complete, union_all
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.metrics import (
    METRICS,
    unpivot_metrics,
    evaluate,
    build_metric_report,
    ranking_metrics,
)
from stayrisk.operators.sampling import TEST, TRAIN, undersample
from stayrisk.operators.scaling import IMPUTATION_STRATEGIES
from stayrisk.runtime import map_concurrently, materialize
from stayrisk.variables import CARE_UNITS

DENSE_MODEL = Logistic("l2")
SPARSE_MODEL = Logistic("l1")
COMPARED_FEATURE_SETS = ("max", "window")

# Class weights to compare, given as survivor:death ratios.
WEIGHTED_MODELS = {
    "1:5": Logistic(class_weight=(1, 5)),
    "1:50": Logistic(class_weight=(1, 50)),
    BALANCED: Logistic(class_weight=BALANCED),
}


def spread_report(data: DevelopmentDataset) -> DataFrame:
    """Return the mean and interquartile range of each feature in the scaled training split."""
    return summarise(data.train).select(col("feature").alias("name"), "mean", "inter")


def score_test_records(data: DevelopmentDataset, setting: Setting) -> DataFrame:
    """Fit on the training split and return the test records with `risk_score` and `label`."""
    return fit(data.train, [setting]).score(data.test).drop("setting")


def model_report(
    data: DevelopmentDataset, setting: Setting = SPARSE_MODEL
) -> DataFrame:
    """Return all test metrics for one model."""
    return build_metric_report(score_test_records(data, setting))


def weighting_report(
    data: DevelopmentDataset, names: tuple[str, ...] = ("1:50", BALANCED)
) -> DataFrame:
    """Return all test metrics for each selected class `weighting` in `WEIGHTED_MODELS`."""
    scored = fit(data.train, [WEIGHTED_MODELS[name] for name in names]).score(data.test)
    scores_by_weighting = {
        (name,): scored.where(col("setting") == index)
        for index, name in enumerate(names)
    }
    return _build_comparison_report(scores_by_weighting, "weighting")


def family_report(data: DevelopmentDataset) -> DataFrame:
    """Compare L2 logistic regression and linear ridge regression on all test metrics."""
    models = {"logistic": DENSE_MODEL, "ridge": LinearRidge()}
    scores_by_model = {
        (name,): score_test_records(data, setting) for name, setting in models.items()
    }
    return _build_comparison_report(scores_by_model, "model")


def roc_report(
    data: DevelopmentDataset, setting: Setting = WEIGHTED_MODELS["1:5"]
) -> DataFrame:
    """Return one model's test ROC curve, with `auc` repeated on every row."""
    scored = materialize(score_test_records(data, setting).select("y", "risk_score"))
    auroc = lit(ranking_metrics(scored).first().auroc).cast("double")
    return roc_points(scored).select(
        "point_no", "threshold", "fpr", "tpr", auroc.alias("auc")
    )


def undersampling_report(
    data: DevelopmentDataset, setting: Setting = DENSE_MODEL
) -> DataFrame:
    """Return all test metrics after undersampling to `n_train` class-balanced training records."""
    sampled_records = undersample(data.train.rows.select("record_id", "y"))
    balanced = data.train.with_rows(
        data.train.rows.join(sampled_records, "record_id", "left_semi")
    )
    balanced = balanced.materialize()
    report = build_metric_report(fit(balanced, [setting]).score(data.test))
    return report.withColumn("n_train", lit(balanced.rows.count()).cast("long"))


def feature_set_report(
    feature_sets: Mapping[str, FeatureMatrix],
    setting: Setting = WEIGHTED_MODELS[BALANCED],
) -> DataFrame:
    """Return all test metrics for each `feature_set` and imputation strategy (`filling`)."""

    def score(combination: tuple[str, str]) -> DataFrame:
        name, imputation = combination
        scored = score_test_records(
            DevelopmentDataset.from_raw(feature_sets[name], imputation), setting
        )
        return materialize(scored)

    combinations = list(product(feature_sets, IMPUTATION_STRATEGIES))
    scores_by_combination = dict(
        zip(combinations, map_concurrently(score, combinations))
    )
    return _build_comparison_report(scores_by_combination, "feature_set", "filling")


def care_unit_report(
    data: DevelopmentDataset, setting: Setting = DENSE_MODEL
) -> DataFrame:
    """Compare the test AUROC of per-unit and pooled models for care units with training data."""
    raw = data.raw.with_column("icu_type", care_unit_code())
    data = DevelopmentDataset(raw, data.scaler)
    models = {
        "own_auroc": fit(
            data.train, [setting], ModelPartitioning("icu_type", tuple(CARE_UNITS))
        ),
        "pooled_auroc": fit(data.train, [setting]),
    }
    scored = union_all(
        model.score(data.test).withColumn("model", lit(name))
        for name, model in models.items()
    )
    metrics_by_unit = ranking_metrics(scored, ["icu_type", "model"]).groupBy("icu_type")
    split_counts = raw.rows.groupBy("icu_type").agg(
        *(
            count_if(col("split") == split).alias(f"n_{split}")
            for split in (TRAIN, TEST)
        )
    )
    trained_units = split_counts.where(
        col("icu_type").isNotNull() & (col("n_train") > 0)
    )
    return trained_units.join(
        metrics_by_unit.pivot("model", list(models)).max("auroc"), "icu_type", "left"
    )


def _build_comparison_report(
    scores_by_key: Mapping[tuple[str, ...], DataFrame], *columns: str
) -> DataFrame:
    """Build one metric report from scored DataFrames, using their keys as values of `columns`."""
    group_keys = [dict(zip(columns, key)) for key in scores_by_key]
    all_scores = union_all(
        df.withColumns({column: lit(value) for column, value in group_key.items()})
        for group_key, df in zip(group_keys, scores_by_key.values())
    )
    schema = ", ".join(f"{column} string" for column in columns)
    expected_groups = small_table(all_scores.sparkSession, group_keys, schema)
    zero_fill_metrics = [metric for metric in METRICS if metric != "auroc"]
    return unpivot_metrics(
        complete(evaluate(all_scores, columns), expected_groups, zero_fill_metrics),
        columns,
    )
