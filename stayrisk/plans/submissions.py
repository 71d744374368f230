"""Jobs that write, validate and grade prediction files."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.operators.cohorts import count_holdout_records
from stayrisk.operators.predictions import grade_files, validate_files
from stayrisk.runtime import resolve_output_dir
from stayrisk.sources.prediction_files import export_scorer_predictions
from stayrisk.sources.tables import read_table


def write_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each scorer's holdout predictions to a CSV file and return the written rows."""
    scores = read_table(spark, data_dir, "outside_scores")
    outcomes = read_table(spark, data_dir, "outcomes")
    return export_scorer_predictions(
        scores, outcomes, resolve_output_dir(spark, output_dir, "predictions")
    )


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extension, header, labels and row count of each submitted prediction file."""
    expected_rows = count_holdout_records(read_table(spark, data_dir, "outcomes"))
    return validate_files(
        read_table(spark, data_dir, "submission_lines"), expected_rows
    )


def grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the valid prediction files against 30-day mortality and rank them."""
    lines = read_table(spark, data_dir, "submission_lines")
    return grade_files(lines, read_table(spark, data_dir, "outcomes"))
