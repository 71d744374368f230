"""Jobs that fit and evaluate models.

By default they model in-hospital death over all records in `outcomes`; use `scope` to override.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayrisk.experiments import coefficients, reports
from stayrisk.experiments.datasets import (
    DatasetConfig,
    select_development_records,
    raw_features,
    discover_log_variables,
)
from stayrisk.experiments.discovery import fit_on_discovered_features
from stayrisk.experiments.reports import DENSE_MODEL, SPARSE_MODEL, WEIGHTED_MODELS
from stayrisk.experiments.tuning import LOGISTIC_SEARCH
from stayrisk.models.exact_kernel import fit_exact_rbf_ridge
from stayrisk.models.settings import Grid, LinearRidge, Logistic, RbfRidge
from stayrisk.operators.sampling import TRAIN
from stayrisk.plans.inputs import (
    load_development,
    load_folded_development,
    load_stays,
    load_variables,
)
from stayrisk.runtime import map_concurrently, materialize


def logreg_l2(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = DENSE_MODEL,
) -> DataFrame:
    """Fit L2 logistic regression (default C = 1) and return its coefficients."""
    return coefficients.coefficients(load_development(spark, data_dir, scope), model)


def logreg_l1(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = SPARSE_MODEL,
) -> DataFrame:
    """Fit sparse L1 logistic regression (default C = 1) and return its coefficients."""
    return coefficients.coefficients(load_development(spark, data_dir, scope), model)


def logreg_weighted(
    spark: SparkSession, data_dir: str, scope: DatasetConfig = DatasetConfig()
) -> DataFrame:
    """Return logistic coefficients for 5:1, 50:1 (death:survivor) and balanced class weights."""
    return coefficients.compare_coefficients_by_class_weight(
        load_development(spark, data_dir, scope)
    )


def ridge_linear(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: LinearRidge = LinearRidge(),
) -> DataFrame:
    """Fit ridge regression (default C = 1) on the +1/-1 target and return its coefficients."""
    return coefficients.coefficients(load_development(spark, data_dir, scope), model)


def ridge_rbf(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: RbfRidge = RbfRidge(),
) -> DataFrame:
    """Fit exact RBF kernel ridge regression and return dual coefficients and per-record scores."""
    dataset = load_development(spark, data_dir, scope)
    model = fit_exact_rbf_ridge(dataset.train, model)
    train_scores = model.fitted().withColumn("split", lit(TRAIN))
    all_scores = train_scores.unionByName(
        model.score(dataset.test), allowMissingColumns=True
    )
    return all_scores.select("record_id", "split", "dual_coef", "risk_score")


def ridge_rbf_approx(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: RbfRidge = RbfRidge(),
) -> DataFrame:
    """Score the test set in linear time using a landmark approximation of RBF kernel ridge."""
    test_scores = reports.score_test_records(
        load_development(spark, data_dir, scope), model
    )
    return test_scores.select("record_id", "y", "risk_score", "label")


def top_coefficients(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = SPARSE_MODEL,
) -> DataFrame:
    """Return the sparse model's four most negative and four most positive feature coefficients."""
    return coefficients.extreme_coefficients(
        load_development(spark, data_dir, scope), model
    )


def sparsity_path(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    grid: Grid = LOGISTIC_SEARCH,
) -> DataFrame:
    """Count non-zero coefficients for each penalty along the regularisation path."""
    return coefficients.sparsity(
        load_development(spark, data_dir, scope), grid.settings()
    )


def coefficient_stability(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = SPARSE_MODEL,
) -> DataFrame:
    """Report the sign and magnitude stability of the sparse model's coefficients across folds."""
    return coefficients.stability(
        load_folded_development(spark, data_dir, scope), model
    )


def holdout_report(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = SPARSE_MODEL,
) -> DataFrame:
    """Compute all seven test metrics for the sparse logistic model."""
    return reports.model_report(load_development(spark, data_dir, scope), model)


def class_weight_report(
    spark: SparkSession, data_dir: str, scope: DatasetConfig = DatasetConfig()
) -> DataFrame:
    """Compute test metrics for 50:1 (death:survivor) and balanced class weights."""
    return reports.weighting_report(load_development(spark, data_dir, scope))


def weighted_roc_report(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = WEIGHTED_MODELS["1:5"],
) -> DataFrame:
    """Compute the test ROC curve and AUROC for 5:1 (death:survivor) class weights."""
    return reports.roc_report(load_development(spark, data_dir, scope), model)


def undersampled_report(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = DENSE_MODEL,
) -> DataFrame:
    """Compute test metrics for a logistic model fitted after undersampling to equal class sizes."""
    return reports.undersampling_report(load_development(spark, data_dir, scope), model)


def compare_models(
    spark: SparkSession, data_dir: str, scope: DatasetConfig = DatasetConfig()
) -> DataFrame:
    """Compare L2 logistic regression with linear ridge regression on all test metrics."""
    return reports.family_report(load_development(spark, data_dir, scope))


def compare_feature_sets(
    spark: SparkSession, data_dir: str, scope: DatasetConfig = DatasetConfig()
) -> DataFrame:
    """Compare max vs. windowed features and mean vs. median imputation on the same split."""
    measurements, outcomes = load_stays(spark, data_dir)
    records = materialize(
        select_development_records(scope.members(outcomes), scope.target)
    )
    variables = (
        discover_log_variables(measurements, records)
        if scope.discover
        else load_variables(spark, data_dir)
    )
    feature_set_names = reports.COMPARED_FEATURE_SETS
    raw_matrices = map_concurrently(
        lambda name: raw_features(measurements, records, name, variables).materialize(),
        feature_set_names,
    )
    return reports.feature_set_report(dict(zip(feature_set_names, raw_matrices)))


def per_icu_models(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = DENSE_MODEL,
) -> DataFrame:
    """Compare a unit-specific model with the pooled model in each care unit."""
    return reports.care_unit_report(load_development(spark, data_dir, scope), model)


def discovered_feature_model(
    spark: SparkSession,
    data_dir: str,
    scope: DatasetConfig = DatasetConfig(),
    model: Logistic = DENSE_MODEL,
) -> DataFrame:
    """Fit and evaluate a model on all variables found in the logs, and report its coefficients."""
    measurements, outcomes = load_stays(spark, data_dir)
    records = materialize(
        select_development_records(scope.members(outcomes), scope.target)
    )
    return fit_on_discovered_features(measurements, records, model)
