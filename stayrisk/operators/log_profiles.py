"""Log profiling: data quality checks, coverage and per-variable statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    zeroifnull,
)

from stayrisk.functions.labels import TARGETS, valid_class
from stayrisk.functions.literals import is_one_of
from stayrisk.functions.readings import elapsed_hours, is_static_line
from stayrisk.functions.times import week_start
from stayrisk.operators.lines import (
    count_lines,
    deduplicate_lines,
    filter_configured_lines,
    nullify_unknown_readings,
    deduplicate_lines_ordered,
)
from stayrisk.variables import Variables

OBSERVED_HOURS = 48
READING_PERCENTILES = (1, 25, 50, 75, 99)

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Distinct-count sketches keep 2^14 hashes, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def build_quality_report(lines: DataFrame, variables: Variables) -> DataFrame:
    """Count the rows and records violating each `rule` that feature extraction relies on."""
    is_misplaced = when(
        is_static_line(), is_one_of("var_name", variables.series)
    ).otherwise(is_one_of("var_name", variables.static))
    violation_conditions = {
        "bad_elapsed": col("hours").isNull(),
        "beyond_48h": col("hours") > OBSERVED_HOURS,
        "unlisted_variable": ~is_one_of("var_name", variables.names).eqNullSafe(True),
        "misplaced_variable": is_misplaced,
        "unknown_reading": col("reading").isNull(),
    }
    parsed = nullify_unknown_readings(lines).withColumn("hours", elapsed_hours())
    per_record = count_lines(
        parsed, {"n_lines": lit(True), **violation_conditions}
    ).withColumn("repeated_row", col("n_rows") - col("n_lines"))
    rule_summaries = (
        struct(
            lit(rule).alias("rule"),
            zeroifnull(F.sum(rule)).alias("n_rows"),
            count_if(col(rule) > 0).alias("n_records"),
        )
        for rule in ["repeated_row", *violation_conditions]
    )
    return per_record.agg(array(*rule_summaries).alias("findings")).select(
        inline("findings")
    )


def reconcile_records(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per record in the logs or labels, with a `status` showing what is missing."""
    line_counts = count_lines(
        lines, {"n_lines": lit(True), "n_static_lines": is_static_line()}
    )
    valid_targets = array_compact(array(*map(valid_class, TARGETS)))
    labels = outcomes.select(
        "record_id", (size(valid_targets) == len(TARGETS)).alias("complete")
    )
    status = (
        when(col("n_lines").isNull(), "no_log")
        .when(col("complete").isNull(), "no_label")
        .when(col("n_lines") == col("n_static_lines"), "static_only")
        .otherwise("ok")
    )
    return labels.join(line_counts, "record_id", "full").select(
        "record_id",
        status.alias("status"),
        zeroifnull("n_lines").alias("n_lines"),
        zeroifnull("n_static_lines").alias("n_static_lines"),
        col("complete").eqNullSafe(True).alias("has_targets"),
    )


def profile_variables(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return reading counts, record coverage and value statistics for each catalog variable."""
    per_record = (
        _deduplicate_readings(lines, Variables.from_catalog(catalog))
        .groupBy("var_name", "record_id")
        .agg(
            count("*").alias("lines"),
            count("reading").alias("known"),
            F.sum("reading").alias("total"),
            F.min("reading").alias("lo"),
            F.max("reading").alias("hi"),
        )
    )
    profile = per_record.groupBy("var_name").agg(
        F.sum("lines").alias("n_rows"),
        F.sum("known").alias("n_known"),
        count_if(col("known") > 0).alias("n_records"),
        F.max("known").alias("most_per_record"),
        try_divide(F.sum("total"), F.sum("known")).alias("mean_value"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
    )
    count_cols = ["n_rows", "n_known", "n_records", "most_per_record"]
    return catalog.join(profile, "var_name", "left").fillna(0, count_cols)


def estimate_reading_quantiles(
    lines: DataFrame,
    variables: Variables,
    percentiles: Sequence[int] = READING_PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of the non-null readings, with one row per variable and `pct`."""
    probabilities = [pct / 100 for pct in percentiles]
    # The sketch's estimates depend on the order of the readings.
    ordered_lines = deduplicate_lines_ordered(
        filter_configured_lines(lines, variables), "var_name", "reading"
    )
    known_readings = ordered_lines.where(col("reading").isNotNull())
    quantiles = known_readings.groupBy("var_name").agg(
        count("*").alias("n_known"),
        percentile_approx("reading", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    by_pct = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    estimates = quantiles.select("var_name", "n_known", by_pct.alias("pct", "estimate"))
    return estimates.select("var_name", "pct", "n_known", "estimate")


def estimate_weekly_coverage(lines: DataFrame, variables: Variables) -> DataFrame:
    """Estimate each variable's distinct record count, per `load_week` and over 'all' weeks.

    The overall count merges the weekly sketches instead of rescanning the logs. A theta sketch
    keeps the smallest hashes, so row order and duplicates do not affect its estimate.
    """
    known_readings = filter_configured_lines(lines, variables).where(
        col("reading").isNotNull()
    )
    weekly_sketches = known_readings.groupBy(
        "var_name", week_start("loaded_at").alias("week")
    ).agg(theta_sketch_agg("record_id", DISTINCT_SKETCH_BITS).alias("records"))
    periods = explode(array(col("week").cast("string"), lit("all")))
    merged_sketch = theta_union_agg("records", DISTINCT_SKETCH_BITS)
    return (
        weekly_sketches.withColumn("load_week", periods)
        .groupBy("var_name", "load_week")
        .agg(theta_sketch_estimate(merged_sketch).alias("n_records"))
    )


def _deduplicate_readings(lines: DataFrame, variables: Variables) -> DataFrame:
    return deduplicate_lines(
        filter_configured_lines(lines, variables), "var_name", "reading"
    )
