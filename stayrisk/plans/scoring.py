"""Jobs that apply saved models to all records in the outcomes table."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.experiments.holdout import scale_cohorts
from stayrisk.models.saved import LOGISTIC, score_saved_kernels
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.replay import extract_features_at_horizons
from stayrisk.plans.inputs import (
    load_cohort_features,
    load_features,
    load_linear_models,
    load_stays,
)
from stayrisk.sources.tables import read_table


def decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each record with every saved linear model."""
    return load_linear_models(spark, data_dir).score(load_features(spark, data_dir))


def kernel_decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each record with every saved RBF kernel model."""
    return _compute_kernel_scores(
        spark, data_dir, load_cohort_features(spark, data_dir)
    )


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's label with every saved linear and kernel model."""
    raw_features = load_cohort_features(spark, data_dir)
    linear_scores = load_linear_models(spark, data_dir).score(raw_features)
    return linear_scores.unionByName(
        _compute_kernel_scores(spark, data_dir, raw_features)
    ).drop("risk_score")


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive feature contributions per record and saved linear model."""
    return load_linear_models(spark, data_dir).top_contributions(
        load_features(spark, data_dir)
    )


def risk_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's logistic scores as of 6, 12, 24, 36 and 48 hours."""
    models = load_linear_models(spark, data_dir, (LOGISTIC,))
    horizon_features = extract_features_at_horizons(*load_stays(spark, data_dir))
    return models.score(horizon_features, ["record_id", "horizon_hours"]).drop("label")


def _compute_kernel_scores(
    spark: SparkSession, data_dir: str, raw_features: FeatureMatrix
) -> DataFrame:
    models = read_table(spark, data_dir, "risk_models")
    support_vectors = read_table(spark, data_dir, "model_support")
    return score_saved_kernels(scale_cohorts(raw_features), models, support_vectors)
