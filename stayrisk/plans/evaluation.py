"""Jobs that evaluate external scorers against 30-day mortality.

The latest row per scorer and record is evaluated if its score is finite and the outcome is known.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit

from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.functions.readings import is_finite
from stayrisk.operators import curves, estimates, metrics
from stayrisk.operators.calibration import fit_isotonic, with_probability
from stayrisk.operators.cohorts import (
    HOLDOUT,
    TRAINING,
    select_labelled_records,
    with_cohort,
)
from stayrisk.operators.features import care_unit_name, static_features
from stayrisk.operators.predictions import get_latest_scores
from stayrisk.operators.sampling import with_folds
from stayrisk.plans.inputs import load_cases
from stayrisk.runtime import materialize, resolve_output_dir
from stayrisk.sources.tables import read_table, write_table

BY_SCORER = ("scorer",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives per scorer."""
    return metrics.confusion_matrix(load_cases(spark, data_dir), BY_SCORER)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and its five derived metrics per scorer."""
    return metrics.with_threshold_metrics(confusion_matrix(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per scorer: the fraction of predicted labels that are correct."""
    return threshold_metrics(spark, data_dir).select("scorer", "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision per scorer: the fraction of predicted positives that are deaths."""
    return threshold_metrics(spark, data_dir).select("scorer", "precision")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score per scorer: the harmonic mean of precision and sensitivity."""
    return threshold_metrics(spark, data_dir).select("scorer", "f1_score")


def sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensitivity per scorer: the fraction of deaths predicted positive."""
    return threshold_metrics(spark, data_dir).select("scorer", "sensitivity")


def specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute specificity per scorer: the fraction of survivors predicted negative."""
    return threshold_metrics(spark, data_dir).select("scorer", "specificity")


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per scorer."""
    metrics_df = metrics.ranking_metrics(load_cases(spark, data_dir), BY_SCORER)
    return metrics_df.drop("average_precision")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision per scorer, with prevalence as a baseline."""
    n_cases = col("n_positive") + col("n_negative")
    return metrics.ranking_metrics(load_cases(spark, data_dir), BY_SCORER).select(
        "scorer",
        n_cases.alias("n_cases"),
        (col("n_positive") / n_cases).alias("prevalence"),
        "average_precision",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per scorer, dropping redundant points."""
    return curves.roc_points(load_cases(spark, data_dir), BY_SCORER)


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scorer's thresholds for 50, 80, 90 and 95% sensitivity, with their metrics."""
    return curves.operating_points(load_cases(spark, data_dir), BY_SCORER)


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the death rate per scorer and risk score decile."""
    return curves.summarise_by_decile(load_cases(spark, data_dir), BY_SCORER)


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each scorer's metrics vary across five stratified folds."""
    cases = materialize(load_cases(spark, data_dir).drop("record_id", "scored_at"))
    fold_metrics = metrics.build_metric_report(
        with_folds(cases, by=BY_SCORER), ["scorer", "fold"]
    )
    return metrics.summarise_folds(fold_metrics, BY_SCORER, "fold")


def metrics_by_icu_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scorer per care unit and overall (unit 'all')."""
    static_matrix = static_features(read_table(spark, data_dir, "measurements"))
    units = array(coalesce(care_unit_name(), lit("unknown")), lit("all"))
    cases = static_matrix.for_records(load_cases(spark, data_dir)).with_column(
        "unit", explode(units)
    )
    return metrics.evaluate(cases.rows, ["scorer", "unit"]).select(
        "scorer", "unit", "n_cases", "n_positive", "auroc", "sensitivity", "specificity"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUROC and average precision per scorer without sorting the scores."""
    return estimates.approx_ranking_metrics(load_cases(spark, data_dir), BY_SCORER)


def auroc_confidence_interval(
    spark: SparkSession,
    data_dir: str,
    n_resamples: int = estimates.RESAMPLES,
    n_bins: int = estimates.RANK_BINS,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each scorer's AUROC."""
    cases = load_cases(spark, data_dir)
    return estimates.bootstrap_auroc(
        cases, BY_SCORER, resamples=n_resamples, bins=n_bins
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibration per scorer, then apply it to the holdout set."""
    latest_scores = get_latest_scores(read_table(spark, data_dir, "outside_scores"))
    cohorts = with_cohort(read_table(spark, data_dir, "outcomes"))
    scores = materialize(
        latest_scores.where(is_finite("risk_score")).join(cohorts, "record_id")
    )
    train_scores = select_labelled_records(
        scores.where(col("cohort") == TRAINING), MORTALITY_30D
    )
    path = f"{resolve_output_dir(spark, output_dir, 'calibration')}/score_mapping"
    mapping = write_table(fit_isotonic(train_scores, BY_SCORER), path)
    holdout_scores = scores.where(col("cohort") == HOLDOUT).select(
        "scorer", "record_id", "risk_score"
    )
    return with_probability(holdout_scores, mapping, BY_SCORER)
