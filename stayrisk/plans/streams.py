"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same `output_dir` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.models.saved import LOGISTIC
from stayrisk.plans.inputs import load_linear_models, load_variables
from stayrisk.runtime import resolve_output_dir
from stayrisk.sources.tables import read_table, stream_table
from stayrisk.streaming.features import StreamingMaxFeatures, StreamingWindowFeatures
from stayrisk.streaming.ingest import LogIngest
from stayrisk.streaming.monitors import LoadMonitor, ScorerMonitor
from stayrisk.streaming.risk import StreamingRiskScores, RiskAlerts


def stream_ingest_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a measurement store with the latest parseable log for each record."""
    job = LogIngest(spark, resolve_output_dir(spark, output_dir, "log_ingest"))
    return job.catch_up(stream_table(spark, data_dir, "log_files"))


def stream_max_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each stay's admission values and maxima."""
    job = StreamingMaxFeatures(
        spark, resolve_output_dir(spark, output_dir, "max_features")
    )
    return job.catch_up(stream_table(spark, data_dir, "measurements"))


def stream_window_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the second-day median, min and max of each time series."""
    job_dir = resolve_output_dir(spark, output_dir, "window_features")
    job = StreamingWindowFeatures(spark, job_dir, load_variables(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "measurements"))


def stream_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each stay's risk scores using the saved linear models."""
    job_dir = resolve_output_dir(spark, output_dir, "risk_scores")
    job = StreamingRiskScores(spark, job_dir, load_linear_models(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "measurements"))


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the load time at which each stay's logistic score first exceeded 0."""
    job_dir = resolve_output_dir(spark, output_dir, "risk_alerts")
    job = RiskAlerts(spark, job_dir, load_linear_models(spark, data_dir, (LOGISTIC,)))
    return job.catch_up(stream_table(spark, data_dir, "measurements"))


def stream_load_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily counts of rows, duplicates, null readings, uncataloged variables and records."""
    job_dir = resolve_output_dir(spark, output_dir, "load_monitor")
    job = LoadMonitor(spark, job_dir, load_variables(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "measurements"))


def stream_scorer_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each scorer's weekly confusion matrix as records are rescored."""
    job_dir = resolve_output_dir(spark, output_dir, "scorer_monitor")
    job = ScorerMonitor(spark, job_dir, read_table(spark, data_dir, "outcomes"))
    return job.catch_up(stream_table(spark, data_dir, "outside_scores"))
