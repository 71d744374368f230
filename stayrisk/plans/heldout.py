"""End-to-end jobs that generate holdout predictions from logs and run the full study."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.experiments.backtest import backtest
from stayrisk.experiments.holdout import (
    MORTALITY_MODEL,
    build_cohort_features,
    fit_deployable_terms,
    predict_holdout,
    report_missing_logs,
    scale_cohorts,
)
from stayrisk.experiments.promotion import challenge
from stayrisk.experiments.study import Study
from stayrisk.functions.literals import small_table
from stayrisk.models.saved import LOGISTIC, SavedLinearModels
from stayrisk.models.settings import Logistic
from stayrisk.plans.inputs import load_cohort_features, load_stays, load_variables
from stayrisk.runtime import materialize, resolve_output_dir, generate_unique_name
from stayrisk.sources.label_file import (
    parse_labels,
    quarantine_labels,
    read_label_lines,
)
from stayrisk.sources.log_files import Deliveries
from stayrisk.sources.tables import SCHEMAS, read_table, write_table

SAVED_MODEL_TABLES = ("risk_models", "model_terms", "model_support")


def score_heldout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: str = "max",
    model: Logistic = MORTALITY_MODEL,
) -> DataFrame:
    """Fit the class-balanced 30-day mortality model and write the holdout prediction file."""
    scaled_features = scale_cohorts(
        build_cohort_features(*load_stays(spark, data_dir), feature_set)
    )
    return predict_holdout(
        scaled_features, resolve_output_dir(spark, output_dir, "score_heldout"), model
    )


def score_heldout_windowed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout set using second-day statistics, care unit flags and median imputation."""
    variables = load_variables(spark, data_dir)
    raw_matrix = build_cohort_features(
        *load_stays(spark, data_dir), "window", variables
    )
    output_path = resolve_output_dir(spark, output_dir, "score_heldout_windowed")
    return predict_holdout(scale_cohorts(raw_matrix, "median"), output_path)


def score_heldout_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout set from raw label lines and delivered log files."""
    deliveries = Deliveries.from_bodies(read_table(spark, data_dir, "log_files"))
    output_path = resolve_output_dir(spark, output_dir, "score_heldout_from_files")
    return _predict_from_text(
        read_table(spark, data_dir, "label_lines"), deliveries, output_path
    )


def score_csv_files(
    spark: SparkSession, label_file: str, log_folder: str, output_dir: str
) -> DataFrame:
    """Score the holdout set from a label CSV file and a directory of per-record CSV files."""
    label_lines = read_label_lines(spark, label_file)
    return _predict_from_text(
        label_lines, Deliveries.from_folder(spark, log_folder), output_dir
    )


def export_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "mortality",
) -> DataFrame:
    """Fit the 30-day mortality model and save it to the tables read by the scoring jobs."""
    terms_df = fit_deployable_terms(load_cohort_features(spark, data_dir), name)
    return _save_model(
        _build_model_row(spark, name),
        terms_df,
        resolve_output_dir(spark, output_dir, "model"),
    )


def promote_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "mortality",
) -> DataFrame:
    """Retrain the mortality model; save it only if it significantly outperforms all saved models.

    Writes the `export_model` format to the `promoted` subdirectory. Existing models are unchanged.
    """
    raw_matrix = load_cohort_features(spark, data_dir)
    model_df = _build_model_row(spark, name)
    terms_df = materialize(fit_deployable_terms(raw_matrix, name))
    saved_tables = (read_table(spark, data_dir, table) for table in SAVED_MODEL_TABLES)
    comparison = materialize(
        challenge(raw_matrix, SavedLinearModels(model_df, terms_df), *saved_tables)
    )
    if comparison.where("NOT is_beaten").isEmpty():
        _save_model(
            model_df,
            terms_df,
            f"{resolve_output_dir(spark, output_dir, 'model')}/promoted",
        )
    return comparison


def weekly_backtest(
    spark: SparkSession, data_dir: str, model: Logistic = MORTALITY_MODEL
) -> DataFrame:
    """Retrain the mortality model as of each Monday and evaluate it on that week's stays."""
    return backtest(*load_stays(spark, data_dir), model)


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: str | None = None,
) -> DataFrame:
    """Run all experiments and holdout scoring, skipping steps completed by an earlier run.

    The experiments use all records in `outcomes`, or only those in `cohort` if it is given.
    """
    output_path = resolve_output_dir(spark, output_dir, "study")
    variables = load_variables(spark, data_dir)
    return Study(*load_stays(spark, data_dir), output_path, variables, cohort).run()


def _build_model_row(spark: SparkSession, name: str) -> DataFrame:
    return small_table(
        spark, [{"model_name": name, "family": LOGISTIC}], SCHEMAS["risk_models"]
    )


def _save_model(model: DataFrame, terms: DataFrame, output_path: str) -> DataFrame:
    write_table(model, f"{output_path}/risk_models.parquet")
    return write_table(terms, f"{output_path}/model_terms.parquet")


def _predict_from_text(
    label_lines: DataFrame, deliveries: Deliveries, output_path: str
) -> DataFrame:
    quarantine_path = f"{output_path}/quarantine/{generate_unique_name('run')}"
    write_table(quarantine_labels(label_lines), f"{quarantine_path}/labels")
    write_table(deliveries.quarantine(), f"{quarantine_path}/logs")
    raw_matrix = build_cohort_features(
        deliveries.measurements(), materialize(parse_labels(label_lines))
    )
    report_missing_logs(raw_matrix, output_path)
    return predict_holdout(scale_cohorts(raw_matrix), output_path)
