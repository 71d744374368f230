"""Jobs that impute, scale and profile the feature matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayrisk.experiments.datasets import DevelopmentDataset
from stayrisk.experiments.holdout import report_missing_logs, scale_cohorts
from stayrisk.experiments.reports import spread_report
from stayrisk.functions.literals import is_one_of
from stayrisk.operators import feature_profiles
from stayrisk.operators.cohorts import TRAINING
from stayrisk.operators.sampling import sample_debug_records
from stayrisk.operators.scaling import fit_scaler, with_missing_count
from stayrisk.plans.inputs import (
    load_cohort_features,
    load_development,
    load_features,
    load_stays,
)
from stayrisk.runtime import materialize, resolve_output_dir
from stayrisk.sources.filesystem import escape_glob
from stayrisk.sources.tables import write_table
from stayrisk.sources.text_files import write_csv

DEVELOPMENT_KEYS = ("record_id", "row_ord", "y", "split")
SUMMARY_FILE = "feature_summary.csv"


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and scale the training and holdout cohorts, each using its own statistics."""
    raw_features = load_cohort_features(spark, data_dir)
    job_dir = resolve_output_dir(spark, output_dir, "prepare_features")
    write_csv(raw_features.feature_list(), f"{job_dir}/feature_names.csv", ["feature"])
    report_missing_logs(raw_features, job_dir)
    return scale_cohorts(raw_features).table("record_id", "cohort", "row_ord")


def train_test_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled in-hospital mortality dataset with a stratified 80/20 split."""
    return load_development(spark, data_dir).scaled.table(*DEVELOPMENT_KEYS)


def debug_train_test_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled dataset from a 500-record sample for quick debugging runs."""
    lines, outcomes = load_stays(spark, data_dir)
    sample_df = materialize(sample_debug_records(outcomes))
    # Filter on the few sampled IDs so predicate pushdown lets the Parquet scan skip other records.
    is_sampled = is_one_of("record_id", [row.record_id for row in sample_df.collect()])
    return DevelopmentDataset.from_logs(
        lines.where(is_sampled), sample_df
    ).scaled.table(*DEVELOPMENT_KEYS)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing raw feature values with each feature's mean."""
    return _filled(spark, data_dir, "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing raw feature values with each feature's exact median."""
    return _filled(spark, data_dir, "median")


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on the training cohort, save it and apply it to all records."""
    raw_features = load_cohort_features(spark, data_dir)
    scaler = fit_scaler(raw_features.where(col("cohort") == TRAINING))
    write_table(
        scaler.to_table(raw_features),
        f"{resolve_output_dir(spark, output_dir, 'minmax_scale')}/scaler",
    )
    return scaler.apply(raw_features, shift_constants=True).table("record_id", "cohort")


def feature_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean and interquartile range of each scaled feature over the training records."""
    report = materialize(spread_report(load_development(spark, data_dir)))
    write_csv(
        report,
        f"{resolve_output_dir(spark, output_dir, 'summary')}/{SUMMARY_FILE}",
        ["name"],
    )
    return report


def write_feature_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature summary to CSV and read it back to verify the export."""
    job_dir = resolve_output_dir(spark, output_dir, "summary")
    schema = feature_summary(spark, data_dir, job_dir).schema
    path = escape_glob(f"{job_dir}/{SUMMARY_FILE}")
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def approx_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each raw feature in one pass, for very large cohorts."""
    return feature_profiles.summarise_approximately(load_features(spark, data_dir))


def cohort_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw feature's distribution shift between the training and holdout cohorts."""
    return feature_profiles.compare_cohorts(load_cohort_features(spark, data_dir))


def feature_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUROC of each raw feature for both mortality targets."""
    return feature_profiles.screen_features(load_features(spark, data_dir))


def _filled(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    raw_features = with_missing_count(load_features(spark, data_dir)).materialize()
    return (
        fit_scaler(raw_features, strategy)
        .fill(raw_features)
        .table("record_id", "n_missing")
    )
