"""Feature extraction from log lines: admission values and the maximum of each time series.

These are plain aggregates, so Spark partially aggregates even the longest log before the shuffle,
and duplicate lines do not affect the result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    map_from_arrays,
    max_by,
    nullifzero,
    try_element_at,
    when,
    zeroifnull,
)

from stayrisk.functions.literals import nested_literal, sql_name
from stayrisk.functions.readings import is_static_line
from stayrisk.operators.joins import fits_broadcast, lookup_join
from stayrisk.operators.key_filter import split_by_bloom_filter
from stayrisk.operators.lines import nullify_unknown_readings, filter_series_lines
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.runtime import materialize
from stayrisk.variables import (
    CARE_UNIT_VARIABLE,
    CARE_UNITS,
    STANDARD_VARIABLES,
    Variables,
)

MAX_PREFIX = "max_"
SERIES_KEY = ("record_id", "var_name")
CARE_UNIT_FLAGS = {
    code: name.lower().replace(" ", "_") for code, name in CARE_UNITS.items()
}


def max_feature_names(variables: Variables = STANDARD_VARIABLES) -> tuple[str, ...]:
    """Return the feature column names produced by `max_features`, in code-point order."""
    max_cols = (MAX_PREFIX + stem for stem in variables.series_stems)
    return tuple(sorted([*variables.static_columns, *max_cols]))


def max_features(
    lines: DataFrame,
    variables: Variables = STANDARD_VARIABLES,
    extra_aggregates: Mapping[str, Column] | None = None,
) -> FeatureMatrix:
    """Aggregate batch or streaming log lines into one feature row per record.

    Static features take the last value in the static block. Maxima ignore unknown readings.
    `extra_aggregates` are computed in the same pass.
    """
    extra_cols = (
        aggregate.alias(name) for name, aggregate in (extra_aggregates or {}).items()
    )
    by_record = with_slots(lines, variables).groupBy("record_id")
    features = by_record.agg(*extra_cols, *feature_aggregates(variables))
    return FeatureMatrix(features, max_feature_names(variables))


def static_features(
    lines: DataFrame, variables: Variables = STANDARD_VARIABLES
) -> FeatureMatrix:
    """Extract the admission values, reading only the static block of each log."""
    features = max_features(
        lines.where(is_static_line()), Variables(variables.static, ())
    ).rows
    return FeatureMatrix.keyed_by(
        features.toDF("record_id", *variables.static_columns), "record_id"
    )


def reset_max_features(
    lines: DataFrame, variables: Variables = STANDARD_VARIABLES
) -> FeatureMatrix:
    """Compute `max_features` using only the readings after each series' last unknown reading."""
    flagged = _with_reset_flag(
        nullify_unknown_readings(lines).select(*SERIES_KEY, "pos", "reading")
    )
    return max_features(flagged.where(is_static_line() | col("after_reset")), variables)


def compare_maxima(
    lines: DataFrame, variables: Variables = STANDARD_VARIABLES
) -> DataFrame:
    """Per record and series, compare the overall max to the max since the last unknown reading."""
    series = filter_series_lines(lines, variables).select(*SERIES_KEY, "pos", "reading")
    maxima = (
        _with_reset_flag(series)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("reading").alias("max_plain"),
            F.max(when(col("after_reset"), col("reading"))).alias("max_reset"),
        )
    )
    return maxima.withColumn("differs", ~col("max_plain").eqNullSafe(col("max_reset")))


def discover_features(lines: DataFrame) -> DataFrame:
    """Return long-format features for every logged variable, with a record count per feature."""
    named_lines = nullify_unknown_readings(lines.where(col("var_name") != ""))
    aggregated = named_lines.groupBy(
        *SERIES_KEY, is_static_line().alias("is_static")
    ).agg(max_by("reading", "pos").alias("last"), F.max("reading").alias("largest"))
    is_static = col("is_static")
    var_name = col("var_name")
    feature_values = materialize(
        aggregated.select(
            "record_id",
            "is_static",
            when(is_static, var_name)
            .otherwise(concat(lit(MAX_PREFIX), var_name))
            .alias("feature"),
            when(is_static, col("last"))
            .otherwise(col("largest"))
            .alias("feature_value"),
        )
    )
    feature_key = ["is_static", "feature"]
    record_counts = materialize(
        feature_values.groupBy(*feature_key).agg(count("*").alias("n_records"))
    )
    return lookup_join(feature_values, record_counts, feature_key).select(
        *feature_values.columns, "n_records"
    )


def one_hot(df: DataFrame, column: str, flag_names: Mapping[int, str]) -> DataFrame:
    """Replace a categorical column with one 0/1 flag per code. Other codes and nulls are all 0."""
    code = col(column)
    flag_cols = {
        name: code.eqNullSafe(value).cast("int") for value, name in flag_names.items()
    }
    return df.withColumns(flag_cols).drop(column)


def care_unit_code() -> Column:
    """Return the raw care unit feature as an integer, or null if it is not a known code."""
    code = col(CARE_UNIT_VARIABLE)
    return when(code.isin(*CARE_UNITS), code.try_cast("int"))


def care_unit_name() -> Column:
    """Map `care_unit_code` to the care unit's name."""
    names_by_code = map_from_arrays(
        lit(list(CARE_UNITS)), lit(list(CARE_UNITS.values()))
    )
    return try_element_at(names_by_code, care_unit_code())


def with_slots(lines: DataFrame, variables: Variables) -> DataFrame:
    """Set unknown readings to null and add `slot`, the 1-based variable index (0 if unmatched).

    A variable only matches in its own block of the log. Looking up the index once lets each of
    the many aggregates compare an integer instead of a string.
    """

    def get_variable_index(names: tuple[str, ...]) -> Column:
        return nullifzero(
            array_position(nested_literal(names, "array<string>"), col("var_name"))
        )

    slot = when(is_static_line(), get_variable_index(variables.static)).otherwise(
        get_variable_index(variables.series) + len(variables.static)
    )
    return nullify_unknown_readings(lines).withColumn("slot", zeroifnull(slot))


def feature_aggregates(variables: Variables) -> list[Column]:
    """Build one aggregate expression per feature, to apply to the output of `with_slots`."""
    feature_specs = [
        ("max_by(reading, pos)", name) for name in variables.static_columns
    ]
    feature_specs += [
        ("max(reading)", MAX_PREFIX + stem) for stem in variables.series_stems
    ]
    return [
        expr(f"{aggregate} FILTER (WHERE slot = {slot}) AS {sql_name(name)}")
        for slot, (aggregate, name) in enumerate(feature_specs, 1)
    ]


def _with_reset_flag(lines: DataFrame) -> DataFrame:
    """Add `after_reset`: whether a line follows the last unknown reading of its series, if any.

    If the resets are too large to broadcast, only series that may contain a reset are shuffled.
    """
    unknown_readings = lines.where(~is_static_line() & col("reading").isNull())
    resets = materialize(
        unknown_readings.groupBy(*SERIES_KEY).agg(F.max("pos").alias("reset_pos"))
    )
    if fits_broadcast(resets):
        joined = lines.join(broadcast(resets), list(SERIES_KEY), "left")
    else:
        candidates, unmatched = split_by_bloom_filter(lines, resets, SERIES_KEY)
        joined = lookup_join(candidates, resets, SERIES_KEY, "left")
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    after_reset = col("reset_pos").isNull() | (col("pos") > col("reset_pos"))
    return joined.withColumn("after_reset", after_reset)
