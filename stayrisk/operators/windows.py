"""Median, max and min per series over a stay's second day, or its first if the second is empty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from stayrisk.functions.arrays import median_of_sorted
from stayrisk.functions.literals import sql_name, sql_string
from stayrisk.functions.readings import has_valid_time, parse_elapsed_hours
from stayrisk.operators.features import (
    CARE_UNIT_FLAGS,
    SERIES_KEY,
    one_hot,
    static_features,
)
from stayrisk.operators.joins import lookup_join
from stayrisk.operators.lines import filter_series_lines
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.operators.quantiles import compute_exact_summary
from stayrisk.runtime import materialize
from stayrisk.variables import (
    CARE_UNIT_VARIABLE,
    STANDARD_VARIABLES,
    STATISTICS,
    Variables,
)

LATE_WINDOW_START_HOUR = 24

# Skew threshold: a series with more lines than this is never collected in a single task.
LONG_SERIES_LINES = 200_000


def compute_window_statistics(
    lines: DataFrame, variables: Variables = STANDARD_VARIABLES
) -> DataFrame:
    """Compute `window_used`, `n_known` and the exact median, max and min per record and series.

    Any line at 24:00 or later selects the late window, even if its reading is unknown.
    """
    return summarise_windows(get_timed_readings(lines, variables), counted_on=lines)


def get_timed_readings(lines: DataFrame, variables: Variables) -> DataFrame:
    """Return the series lines with a valid time, flagged `is_late` from the second day on."""
    timed = filter_series_lines(lines, variables).where(has_valid_time())
    is_late = parse_elapsed_hours() >= LATE_WINDOW_START_HOUR
    return timed.select(*SERIES_KEY, "pos", is_late.alias("is_late"), "reading")


def in_chosen_window(timed: DataFrame) -> DataFrame:
    """Filter `get_timed_readings` output, dropping the early rows of series that have late rows."""
    late_readings = timed.where("is_late")
    late_keys = materialize(late_readings.select(*SERIES_KEY).distinct())
    fallback_readings = lookup_join(
        timed.where("NOT is_late"), late_keys, SERIES_KEY, "left_anti"
    )
    return late_readings.unionByName(fallback_readings)


def summarise_windows(
    timed: DataFrame, counted_on: DataFrame | None = None
) -> DataFrame:
    """Aggregate `get_timed_readings` output as described in `compute_window_statistics`.

    A first pass finds the long series. `counted_on` optionally gives that pass a superset of the
    readings that is cheaper to scan.
    """
    long_series = _find_long_series(timed if counted_on is None else counted_on)
    if long_series.isEmpty():
        summary = _summarise_short_series(timed)
    else:
        short_summary = _summarise_short_series(
            lookup_join(timed, long_series, SERIES_KEY, "left_anti")
        )
        long_summary = _summarise_long_series(
            lookup_join(timed, long_series, SERIES_KEY, "left_semi")
        )
        summary = short_summary.unionByName(long_summary)
    return summary.select(
        *SERIES_KEY,
        when(col("is_late"), "late").otherwise("early").alias("window_used"),
        "n_known",
        *(col(statistic).alias(f"{statistic}_value") for statistic in STATISTICS),
    )


def extract_window_features(
    lines: DataFrame, records: DataFrame, variables: Variables = STANDARD_VARIABLES
) -> FeatureMatrix:
    """Extract admission values, care unit flags and three statistics per series for `records`."""
    statistics = struct(*(col(f"{name}_value").alias(name) for name in STATISTICS))
    stats_by_variable = map_from_entries(collect_list(struct("var_name", statistics)))
    series_stats = (
        compute_window_statistics(lines, variables)
        .groupBy("record_id")
        .agg(stats_by_variable.alias("series"))
    )
    columns = (
        f"series[{sql_string(name)}].{statistic} AS {sql_name(f'{statistic}_{stem}')}"
        for name, stem in zip(variables.series, variables.series_stems)
        for statistic in STATISTICS
    )
    joined = static_features(lines, variables).rows.join(
        series_stats, "record_id", "full"
    )
    wide = joined.selectExpr(
        "record_id", *map(sql_name, variables.static_columns), *columns
    )
    matrix = FeatureMatrix.keyed_by(wide, "record_id").for_records(records)
    if CARE_UNIT_VARIABLE not in variables.static:
        return matrix
    return FeatureMatrix.keyed_by(
        one_hot(matrix.rows, CARE_UNIT_VARIABLE, CARE_UNIT_FLAGS), *matrix.keys
    )


def _find_long_series(lines: DataFrame) -> DataFrame:
    """Find series over the skew threshold, pre-filtering on the much cheaper per-record counts."""

    def find_skewed_keys(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys).count()
        return materialize(counts.where(col("count") > LONG_SERIES_LINES).drop("count"))

    skewed_records = find_skewed_keys(lines, "record_id")
    return find_skewed_keys(
        lookup_join(lines, skewed_records, ["record_id"], "left_semi"), *SERIES_KEY
    )


def _summarise_short_series(timed: DataFrame) -> DataFrame:
    """Summarise series within the skew threshold in one shuffle, deduplicating via `collect_set`."""
    is_late = col("is_late")

    def collect_readings(in_window: Column) -> Column:
        line = when(in_window & col("reading").isNotNull(), struct("pos", "reading"))
        return collect_set(line).getField("reading")

    window_readings = when(bool_or(is_late), collect_readings(is_late)).otherwise(
        collect_readings(~is_late)
    )
    aggregated = (
        timed.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            bool_or(is_late).alias("is_late"),
            sort_array(window_readings).alias("readings"),
        )
    )
    return aggregated.select(
        *SERIES_KEY,
        "is_late",
        size("readings").cast("long").alias("n_known"),
        median_of_sorted(col("readings")).alias("median"),
        array_max("readings").alias("max"),
        array_min("readings").alias("min"),
    )


def _summarise_long_series(timed: DataFrame) -> DataFrame:
    """Summarise series of any length, distributing every step across all tasks."""
    window_stats = compute_exact_summary(
        timed.distinct(), [*SERIES_KEY, "is_late"], "reading", {"median": 0.5}
    )
    renamed = window_stats.withColumnsRenamed({"hi": "max", "lo": "min"})
    latest = max_by(struct("is_late", "n_known", *STATISTICS), "is_late").alias(
        "latest"
    )
    return renamed.groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, "latest.*")
