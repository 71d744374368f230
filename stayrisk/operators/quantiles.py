"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, try_divide, when

from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.runtime import materialize


def compute_exact_summary(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n_known`, `mean`, `lo`, `hi` and the named quantiles of each group's non-null values.

    Quantiles use linear interpolation. Spark's `percentile` would hold all distinct values of a
    group in one buffer; this counts each value and computes cumulative counts in parallel.
    """
    value, count = col(column), col("count")
    value_counts = materialize(
        df.groupBy(*by, column).agg(F.count(value).alias("count"))
    )
    ranked = RangePartitionedRows.of_number(value_counts, value, by).running_totals(
        {"seen": count}
    )
    return ranked.groupBy(*by).agg(
        F.sum(count).alias("n_known"),
        try_divide(F.sum(value * count), F.sum(count)).alias("mean"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        *(
            _interpolate_quantile(value, probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def _interpolate_quantile(value: Column, probability: float) -> Column:
    position = (col("seen_total") - 1) * probability
    lower = F.min(when(col("seen") > floor(position), value))
    upper = F.min(when(col("seen") > ceil(position), value))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
