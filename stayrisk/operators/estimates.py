"""Approximate ranking metrics and bootstrap confidence intervals from fixed-size histograms."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    expr,
    get,
    percentile_approx,
)
from pyspark.sql.types import StructType

from stayrisk.functions.arrays import count_at_most
from stayrisk.functions.labels import is_positive
from stayrisk.functions.literals import nested_literal
from stayrisk.operators.joins import lookup_join
from stayrisk.operators.metrics import (
    class_count_aggregates,
    concordant_pairs,
    cumulative_count_columns,
    ranking_aggregates,
    count_classes_by_score,
    sweep_thresholds,
)
from stayrisk.runtime import materialize, get_shuffle_partitions

CUT_POINTS = 2000
SKETCH_ACCURACY = 10_000

RANK_BINS = 1024
RESAMPLES = 4000
RESAMPLE_BATCH_SIZE = 250
BOOTSTRAP_SEED = 42


def approx_ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate `ranking_metrics` without sorting the scores.

    AUROC is accurate to within 0.001 and average precision to within 0.01. Scores are binned at
    quantiles of each group's positives. Each cut point gets its own bin, which keeps heavily tied
    scores exact. Scores between two cut points are treated as tied, and cover less than 0.1% of
    the positives regardless of the distribution.
    """
    predictions = materialize(predictions.select(*by, "y", "risk_score"))
    probabilities = nested_literal(
        [i / CUT_POINTS for i in range(CUT_POINTS + 1)], "array<double>"
    )
    quantiles = array_distinct(
        percentile_approx("risk_score", probabilities, SKETCH_ACCURACY)
    )
    cut_points = materialize(
        predictions.where(is_positive("y")).groupBy(*by).agg(quantiles.alias("cuts"))
    )

    score = col("risk_score")
    binned = lookup_join(predictions, cut_points, by, "left").withColumn(
        "passed", count_at_most(col("cuts"), score, CUT_POINTS + 1)
    )
    is_cut_point = get("cuts", col("passed") - 1).eqNullSafe(score)
    bin_index = 2 * col("passed") - is_cut_point.cast("int")
    histogram = binned.groupBy(*by, bin_index.alias("cell")).agg(
        *class_count_aggregates()
    )

    descending_window = Window.partitionBy(*by).orderBy(desc("cell"))
    cumulative_counts = {
        name: F.sum(count).over(descending_window)
        for name, count in cumulative_count_columns().items()
    }
    return (
        histogram.withColumns(cumulative_counts).groupBy(*by).agg(*ranking_aggregates())
    )


def bootstrap_auroc(
    predictions: DataFrame,
    by: Sequence[str],
    confidence_level: float = 0.95,
    seed: int = BOOTSTRAP_SEED,
    resamples: int = RESAMPLES,
    bins: int = RANK_BINS,
) -> DataFrame:
    """Return `n_cases`, the exact `auroc`, `ci_low` and `ci_high` per group with both classes.

    Resampling cases is equivalent to drawing multinomial counts from their histogram. Spark
    aggregates each group into `bins` bins of adjacent ranks, so the cost of the `resamples` does
    not grow with the data. Tied scores that span a bin edge get an additional bin of their own.
    Only the order within a bin is not resampled, which affects about one pair in `bins`.
    """
    if min(resamples, bins) < 1:
        raise ValueError("The numbers of resamples and bins must be positive")

    def build_bin_sql(rank_sql: str) -> str:
        return f"{bins:d} * ({rank_sql}) DIV (tp_total + fp_total)"

    rank_bin = expr(
        f"{build_bin_sql('tp + fp - positives - negatives')} + {build_bin_sql('tp + fp - 1')}"
    )
    histogram = (
        sweep_thresholds(count_classes_by_score(predictions, by), by)
        .where((col("tp_total") > 0) & (col("fp_total") > 0))
        .groupBy(*by, rank_bin.alias("bin"))
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(concordant_pairs()).alias("concordant"),
        )
    )
    interval_schema = StructType.fromDDL(
        "n_cases bigint, auroc double, ci_low double, ci_high double"
    )
    output_schema = StructType([*predictions.select(*by).schema, *interval_schema])
    groups = histogram.repartition(
        get_shuffle_partitions(predictions.sparkSession), *by
    ).groupBy(*by)
    return groups.applyInArrow(
        lambda group: _bootstrap_interval(group, by, confidence_level, seed, resamples),
        output_schema,
    )


def _bootstrap_interval(
    bins: pa.Table,
    by: Sequence[str],
    confidence_level: float,
    seed: int,
    resamples: int,
) -> pa.Table:
    bins = bins.sort_by("bin")
    positives, negatives, concordant = (
        bins[name].to_numpy().astype(float)
        for name in ("positives", "negatives", "concordant")
    )
    # Reuse the observed within-bin concordance rate in every resample.
    concordant_within_bin = concordant - negatives * (positives.cumsum() - positives)
    concordance_rate = concordant_within_bin / np.maximum(positives * negatives, 1)

    counts = np.concatenate([positives, negatives])
    n_cases = int(counts.sum())
    rng = np.random.default_rng(seed)
    auroc_batches = []
    while remaining := resamples - sum(map(len, auroc_batches)):
        sampled_counts = rng.multinomial(
            n_cases, counts / n_cases, min(remaining, RESAMPLE_BATCH_SIZE)
        )
        auroc_batches.append(
            _compute_resample_aurocs(
                *np.hsplit(sampled_counts.astype(float), 2), concordance_rate
            )
        )
    tail_prob = (1 - confidence_level) / 2
    ci_low, ci_high = np.quantile(
        np.concatenate(auroc_batches), [tail_prob, 1 - tail_prob]
    ).clip(0, 1)

    auroc = concordant.sum() / (positives.sum() * negatives.sum())
    result = {
        "n_cases": [n_cases],
        "auroc": [auroc],
        "ci_low": [ci_low],
        "ci_high": [ci_high],
    }
    return pa.table({**{name: bins[name].slice(0, 1) for name in by}, **result})


def _compute_resample_aurocs(
    positives: np.ndarray, negatives: np.ndarray, concordance_rate: np.ndarray
) -> np.ndarray:
    """Return the AUROC of each resample (row) that contains both classes."""
    concordant = (
        negatives * (positives.cumsum(axis=1) - positives * (1 - concordance_rate))
    ).sum(axis=1)
    n_pairs = positives.sum(axis=1) * negatives.sum(axis=1)
    return concordant[n_pairs > 0] / n_pairs[n_pairs > 0]
