"""Jobs that clean and profile the `measurements` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from stayrisk.functions import readings
from stayrisk.operators import log_profiles
from stayrisk.operators.lines import clean_lines, nullify_unknown_readings
from stayrisk.plans.inputs import load_stays, load_variables
from stayrisk.runtime import resolve_output_dir
from stayrisk.sources.tables import read_table, write_table


def clean_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated rows with unknown readings as null, elapsed hours and a static flag."""
    cleaned_df = clean_lines(read_table(spark, data_dir, "measurements"))
    return write_table(
        cleaned_df,
        f"{resolve_output_dir(spark, output_dir, 'clean')}/clean_measurements",
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the "unknown" sentinel and non-finite readings with null, keeping all rows."""
    measurements = read_table(spark, data_dir, "measurements")
    return nullify_unknown_readings(measurements).select(
        "record_id", "pos", "var_name", "reading"
    )


def split_static_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each measurement row as part of its log's 'static' or 'timeseries' block."""
    block = when(readings.is_static_line(), "static").otherwise("timeseries")
    measurements = read_table(spark, data_dir, "measurements")
    return measurements.select("record_id", "pos", "var_name", block.alias("block"))


def elapsed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours since admission for each measurement row."""
    measurements = read_table(spark, data_dir, "measurements")
    return measurements.select(
        "record_id", "pos", readings.elapsed_hours().alias("elapsed_hours")
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and records violating each data quality rule that feature extraction relies on."""
    measurements = read_table(spark, data_dir, "measurements")
    return log_profiles.build_quality_report(
        measurements, load_variables(spark, data_dir)
    )


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records without a log, logs without a label and logs without any time series."""
    return log_profiles.reconcile_records(*load_stays(spark, data_dir))


def variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record coverage and summary statistics for each configured variable."""
    measurements = read_table(spark, data_dir, "measurements")
    return log_profiles.profile_variables(
        measurements, read_table(spark, data_dir, "variable_catalog")
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each variable's readings to detect unit errors and outliers."""
    measurements = read_table(spark, data_dir, "measurements")
    return log_profiles.estimate_reading_quantiles(
        measurements, load_variables(spark, data_dir)
    )


def approx_record_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct record counts per variable and load week to detect feed outages."""
    measurements = read_table(spark, data_dir, "measurements")
    return log_profiles.estimate_weekly_coverage(
        measurements, load_variables(spark, data_dir)
    )
