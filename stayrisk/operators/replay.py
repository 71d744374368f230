"""Point-in-time features at successive steps of a stay, such as horizons or hourly loads.

Lines are pre-aggregated to one row per record and step, so the cumulative window runs over steps
rather than individual lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from stayrisk.functions.literals import sql_name
from stayrisk.functions.readings import elapsed_hours, is_static_line
from stayrisk.operators.features import (
    MAX_PREFIX,
    feature_aggregates,
    max_feature_names,
    with_slots,
)
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.variables import STANDARD_VARIABLES, Variables

HORIZON_HOURS = (6, 12, 24, 36, 48)


def extract_features_at_horizons(
    lines: DataFrame,
    records: DataFrame,
    horizons: Sequence[int] = HORIZON_HOURS,
    variables: Variables = STANDARD_VARIABLES,
) -> FeatureMatrix:
    """Extract the features of each record in `records` as of each `horizon_hours`.

    Static lines are included at every horizon; other lines need a valid time.
    """
    step_col = "horizon_hours"
    timed = lines.withColumn(
        "hours", when(is_static_line(), 0).otherwise(elapsed_hours())
    )
    first_horizon = coalesce(
        *(when(col("hours") <= horizon, horizon) for horizon in sorted(horizons))
    )
    step_features = extract_step_features(
        timed.withColumn(step_col, first_horizon), step_col, variables
    )

    # A placeholder row per record and horizon receives the features accumulated up to its step.
    placeholders = records.select(
        "record_id", explode(lit(list(horizons))).alias(step_col)
    )
    steps = placeholders.withColumn("wanted", lit(True)).unionByName(
        step_features, allowMissingColumns=True
    )
    return accumulate_steps(steps, step_col, variables, keep=["wanted"]).where(
        col("wanted")
    )


def extract_step_features(
    lines: DataFrame, step_col: str, variables: Variables
) -> DataFrame:
    """Extract non-cumulative features per record and step, with the positions of static values."""
    positions = (
        expr(f"max(pos) FILTER (WHERE slot = {slot}) AS {_position_column(name)}")
        for slot, name in enumerate(variables.static_columns, 1)
    )
    grouped = with_slots(lines, variables).groupBy("record_id", step_col)
    return grouped.agg(*feature_aggregates(variables), *positions)


def step_features_schema(variables: Variables) -> str:
    """Return the DDL schema for the non-key columns of `extract_step_features`."""
    value_fields = (f"{sql_name(name)} double" for name in max_feature_names(variables))
    position_fields = (
        f"{_position_column(name)} bigint" for name in variables.static_columns
    )
    return ", ".join([*value_fields, *position_fields])


def compact_steps(steps: DataFrame, step_col: str, variables: Variables) -> DataFrame:
    """Compact each record's step features to its latest step and one `settled` row for the rest."""
    latest_step = F.max(step_col).over(Window.partitionBy("record_id"))
    static_exprs = (
        f"max_by({sql_name(name)}, {_position_column(name)}) AS {sql_name(name)}"
        for name in variables.static_columns
    )
    max_columns = [
        step_col,
        *map(_position_column, variables.static_columns),
        *_maxima_columns(variables),
    ]
    return (
        steps.withColumn("settled", col(step_col) < latest_step)
        .groupBy("record_id", "settled")
        .agg(
            *map(expr, static_exprs),
            *(expr(f"max({column}) AS {column}") for column in max_columns),
        )
    )


def accumulate_steps(
    steps: DataFrame, step_col: str, variables: Variables, keep: Sequence[str] = ()
) -> FeatureMatrix:
    """Compute cumulative features from `extract_step_features` rows in step order.

    Rows with the same step are applied together, and rows with a null step are applied last.
    """
    over_clause = f"OVER (PARTITION BY record_id ORDER BY {step_col} NULLS LAST)"
    static_exprs = (
        f"max_by({sql_name(name)}, {_position_column(name)}) {over_clause} AS {sql_name(name)}"
        for name in variables.static_columns
    )
    max_exprs = (
        f"max({column}) {over_clause} AS {column}"
        for column in _maxima_columns(variables)
    )
    df = steps.selectExpr("record_id", step_col, *keep, *static_exprs, *max_exprs)
    return FeatureMatrix(df, max_feature_names(variables))


def _maxima_columns(variables: Variables) -> list[str]:
    return [sql_name(MAX_PREFIX + stem) for stem in variables.series_stems]


def _position_column(name: str) -> str:
    return sql_name(f"pos_of_{name}")
