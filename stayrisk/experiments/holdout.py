"""Main job: predict 30-day mortality for the hold-out cohort and write the prediction file."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stayrisk.experiments.datasets import raw_features
from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.models.selection import fit
from stayrisk.models.settings import BALANCED, LinearRidge, Logistic, Setting
from stayrisk.operators.cohorts import (
    HOLDOUT,
    TRAINING,
    select_labelled_records,
    with_cohort,
)
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.metrics import confusion_matrix
from stayrisk.operators.scaling import fit_scaler, scale_within_groups
from stayrisk.runtime import materialize
from stayrisk.sources.prediction_files import write_prediction_file
from stayrisk.sources.text_files import write_csv
from stayrisk.variables import STANDARD_VARIABLES, Variables

logger = logging.getLogger(__name__)

MORTALITY_MODEL = Logistic("l2", c=1.0, class_weight=BALANCED)
PREDICTION_FILE = "predictions.csv"


class MissingLogsError(RuntimeError):
    """Raised in strict mode when one or more records have no log."""


def build_cohort_features(
    measurements: DataFrame,
    outcomes: DataFrame,
    feature_set: str = "max",
    variables: Variables = STANDARD_VARIABLES,
) -> FeatureMatrix:
    """Materialize the raw features and `cohort` of every record in `outcomes`."""
    return raw_features(
        measurements, with_cohort(outcomes), feature_set, variables
    ).materialize()


def scale_cohorts(
    raw: FeatureMatrix, imputation: str = "mean", scale_on_training: bool = False
) -> FeatureMatrix:
    """Impute and scale using per-cohort statistics, or training ones if `scale_on_training`."""
    if scale_on_training:
        return fit_scaler(raw.where(col("cohort") == TRAINING), imputation).apply(raw)
    return scale_within_groups(raw, "cohort", [TRAINING, HOLDOUT], imputation)


def report_missing_logs(
    raw: FeatureMatrix, output_dir: str, strict: bool = False
) -> None:
    """Write the listed records without a log to `missing_logs.csv`; if `strict`, refuse them."""
    missing = raw.rows.where(~col("has_log")).select("record_id", "cohort")
    write_csv(missing, f"{output_dir}/missing_logs.csv", ["record_id"])
    if count := missing.count():
        message = (
            f"{count} listed records have no log; see {output_dir}/missing_logs.csv"
        )
        if strict:
            raise MissingLogsError(message)
        logger.warning(message)


def select_training_records(matrix: FeatureMatrix) -> FeatureMatrix:
    """Return training cohort records with a known 30-day mortality label, added as `y`."""
    training = matrix.where(col("cohort") == TRAINING)
    return training.with_rows(select_labelled_records(training.rows, MORTALITY_30D))


def predict_holdout(
    scaled: FeatureMatrix, output_dir: str, setting: Setting = MORTALITY_MODEL
) -> DataFrame:
    """Fit on the training cohort and return `label` and `risk_score` for the hold-out cohort.

    Writes `training_confusion.csv` and then the validated `predictions.csv` to `output_dir`.
    """
    training = select_training_records(scaled)
    holdout = scaled.where(col("cohort") == HOLDOUT)
    model = fit(training, [setting])

    confusion = materialize(confusion_matrix(model.score(training)))
    logger.info(
        "Confusion matrix of the training records: %s", confusion.first().asDict()
    )
    write_csv(confusion, f"{output_dir}/training_confusion.csv", order_by=[])

    scored = model.score(holdout)
    predictions = materialize(
        scored.select("record_id", "row_ord", "label", "risk_score")
    )
    write_prediction_file(
        predictions, f"{output_dir}/{PREDICTION_FILE}", holdout.rows.count()
    )
    return predictions


def fit_deployable_terms(
    raw: FeatureMatrix,
    model_name: str,
    setting: Logistic | LinearRidge = MORTALITY_MODEL,
) -> DataFrame:
    """Fit on the training cohort and return `model_terms` rows, including scaler parameters."""
    scaler = fit_scaler(raw.where(col("cohort") == TRAINING))
    model = fit(select_training_records(scaler.apply(raw)), [setting])
    terms = scaler.to_table(raw).join(
        model.coefficients(raw.rows.sparkSession), "feature"
    )
    return terms.where(col("coef") != 0).select(
        lit(model_name).alias("model_name"), "feature", "fill", "lo", "hi", "coef"
    )
