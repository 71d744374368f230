"""Point-in-time backtest of the mortality model with weekly retraining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    unix_date,
    when,
    zeroifnull,
)

from stayrisk.experiments.holdout import MORTALITY_MODEL
from stayrisk.functions.labels import MORTALITY_30D
from stayrisk.functions.literals import nested_literal
from stayrisk.functions.times import week_start
from stayrisk.models.logistic import fit_logistic
from stayrisk.models.parts import ModelPartitioning
from stayrisk.models.settings import Logistic
from stayrisk.operators.cohorts import select_labelled_records
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.metrics import class_count_aggregates, evaluate
from stayrisk.operators.replay import accumulate_steps, extract_step_features
from stayrisk.operators.scaling import fit_scalers, apply_group_scalers
from stayrisk.runtime import materialize
from stayrisk.variables import STANDARD_VARIABLES

# Days after admission until a stay's label becomes available.
OUTCOME_DAYS = 30
REPORTED_METRICS = ("auroc", "sensitivity", "specificity")


def backtest(
    measurements: DataFrame, outcomes: DataFrame, setting: Logistic = MORTALITY_MODEL
) -> DataFrame:
    """Evaluate each week's admissions with a model trained on the data available that Monday.

    All weekly models are fitted in shared passes over the data. Metrics are null for weeks whose
    training set does not contain both classes.
    """
    start_times = measurements.groupBy("record_id").agg(
        F.min("loaded_at").alias("began")
    )
    records = materialize(
        select_labelled_records(outcomes, MORTALITY_30D).join(start_times, "record_id")
    )
    weeks = sorted(
        week
        for (week,) in records.select(_week_start_epoch_day("began"))
        .distinct()
        .collect()
    )

    raw = _build_point_in_time_features(measurements, records, weeks).materialize()
    is_train = col("known_by").isNotNull()
    scaled = apply_group_scalers(
        raw, "week", fit_scalers(raw.where(is_train), col("week"), weeks)
    )
    models = fit_logistic(
        scaled.where(is_train), [setting], ModelPartitioning("week", tuple(weeks))
    )

    class_counts = (
        raw.rows.where(is_train).groupBy("week").agg(*class_count_aggregates())
    )
    has_both_classes = (col("positives") > 0) & (col("negatives") > 0)
    test_metrics = evaluate(models.score(scaled.where(~is_train)), ["week"])
    return test_metrics.join(class_counts, "week", "left").select(
        date_from_unix_date("week").alias("week_start"),
        zeroifnull(col("positives") + col("negatives")).alias("n_train"),
        col("n_cases").alias("n_test"),
        *(
            when(has_both_classes, col(metric)).alias(metric)
            for metric in REPORTED_METRICS
        ),
    )


def _week_start_epoch_day(column: str) -> Column:
    return unix_date(week_start(column))


def _build_point_in_time_features(
    measurements: DataFrame, records: DataFrame, weeks: list[int]
) -> FeatureMatrix:
    """Build each record's features as of every training week, using its full log for testing."""

    def is_label_available(week: Column) -> Column:
        return col("began") <= date_from_unix_date(week - OUTCOME_DAYS).cast(
            "timestamp_ntz"
        )

    train_week = explode(
        F.filter(nested_literal(weeks, "array<int>"), is_label_available)
    ).alias("week")
    train_records = records.select("record_id", "y", train_week).withColumn(
        "known_by", col("week")
    )
    test_records = records.select(
        "record_id", "y", _week_start_epoch_day("began").alias("week")
    )
    weekly_measurements = measurements.withColumn(
        "known_by", _week_start_epoch_day("loaded_at") + 7
    )
    steps = extract_step_features(weekly_measurements, "known_by", STANDARD_VARIABLES)
    for split_records in (train_records, test_records):
        steps = steps.unionByName(split_records, allowMissingColumns=True)
    cumulative_features = accumulate_steps(
        steps, "known_by", STANDARD_VARIABLES, keep=["y", "week"]
    )
    return cumulative_features.where(col("week").isNotNull())
