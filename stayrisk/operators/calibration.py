"""Calibration of raw scores to mortality probabilities using exact isotonic regression.

The pool adjacent violators algorithm (PAVA) merges adjacent scores with non-increasing mortality
rates, and its result is independent of merge order. Each task therefore pools one range of a
group's scores, and the few remaining blocks are merged over progressively wider ranges.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from stayrisk.functions.arrays import count_at_most
from stayrisk.operators.joins import lookup_join
from stayrisk.operators.metrics import count_classes_by_score
from stayrisk.operators.ordering import range_bucket_id
from stayrisk.runtime import materialize, get_slice_count

RANGES_PER_MERGE = 32


def fit_isotonic(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit isotonic regression per group, returning `lo` to `hi` score blocks with a `probability`."""
    score_counts = count_classes_by_score(cases, by)
    score = col("risk_score")
    blocks = score_counts.select(
        score.alias("lo"),
        score.alias("hi"),
        "positives",
        (col("positives") + col("negatives")).alias("n_cases"),
        range_bucket_id(score_counts, score).cast("long").alias("range_id"),
        *by,
    )
    schema = blocks.schema.toNullable()
    for _ in range(
        1 + math.ceil(math.log(get_slice_count(cases.sparkSession), RANGES_PER_MERGE))
    ):
        pooled = blocks.groupBy(*by, "range_id").applyInArrow(
            _pool_adjacent_violators, schema
        )
        blocks = pooled.withColumn(
            "range_id", floor(col("range_id") / RANGES_PER_MERGE)
        )
    probability = (col("positives") / col("n_cases")).alias("probability")
    return blocks.select(*by, "lo", "hi", "n_cases", probability)


def with_probability(
    scores: DataFrame, blocks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the calibrated `probability`, interpolating linearly between blocks.

    Out-of-range scores get the nearest block's probability. Groups without blocks get null.
    """
    sorted_knots = sort_array(collect_list(struct("score", "probability"))).alias(
        "knots"
    )
    endpoints = blocks.select(
        *by, explode(array("lo", "hi")).alias("score"), "probability"
    )
    knots = endpoints.groupBy(*by).agg(sorted_knots)
    knots = materialize(
        knots.selectExpr(*by, "knots.score AS _xs", "knots.probability AS _ys")
    )

    score = col("risk_score")
    insertion_index = col("_passed")
    knot_indices = greatest(insertion_index - 1, lit(0)), least(
        insertion_index, size("_xs") - 1
    )
    # Halve the scores to avoid overflow when subtracting very large values.
    (x0, x1), (y0, y1) = [get("_xs", i) / 2 for i in knot_indices], [
        get("_ys", i) for i in knot_indices
    ]
    interpolated = y0 + (y1 - y0) * zeroifnull(try_divide(score / 2 - x0, x1 - x0))
    return (
        lookup_join(scores, knots, by, "left")
        .withColumn("_passed", count_at_most(col("_xs"), score, 2**30))
        .select(*scores.columns, interpolated.alias("probability"))
    )


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    lo, hi, positives, n_cases = map(np.asarray, blocks.sort_by("lo").columns[:4])
    while not (is_increasing := np.diff(positives / n_cases, prepend=-1) > 0).all():
        block_starts = np.flatnonzero(is_increasing)
        lo = lo[block_starts]
        hi = np.maximum.reduceat(hi, block_starts)
        positives = np.add.reduceat(positives, block_starts)
        n_cases = np.add.reduceat(n_cases, block_starts)
    key_columns = blocks.slice(0, len(lo)).columns[4:]
    return pa.table([lo, hi, positives, n_cases, *key_columns], blocks.column_names)
