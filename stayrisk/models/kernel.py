"""Scoring records against the support vectors of RBF kernel models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from stayrisk.models.sums import Batches, as_numpy
from stayrisk.operators.joins import fits_broadcast
from stayrisk.runtime import get_shuffle_partitions, repartition_across_cores

SCORE_SCHEMA = "model_name string, record_id bigint, risk_score double"

# Approximate maximum number of records, and of support vectors, that a task holds in memory.
TILE_SIDE = 50_000
# The kernel is evaluated in square blocks small enough to fit in the CPU cache.
BLOCK_SIDE = 256


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of `left` and `right`."""
    distances = left @ (-2 * right.T)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def rbf_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    """Return `exp(-gamma * squared distance)` for each pair of `left` and `right` rows."""
    values = squared_distances(left, right)
    values *= -gamma
    return np.exp(values, out=values)


def kernel_scores(records: DataFrame, support: DataFrame) -> DataFrame:
    """For each model and record, sum `dual_coef * kernel` over the model's support vectors.

    `records` has `record_id` and `x`. `support` has `support_id, model_name, gamma, dual_coef` and
    `coords`; it is broadcast if its measured size is small enough, and tiled otherwise.
    """
    if not fits_broadcast(support):
        return tiled_kernel_scores(records, records.count(), support, support.count())
    broadcast_support = records.sparkSession.sparkContext.broadcast(support.toArrow())

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _score_against_support(batch, broadcast_support.value)

    return repartition_across_cores(records.select("record_id", "x")).mapInArrow(
        score_batches, SCORE_SCHEMA
    )


def tiled_kernel_scores(
    records: DataFrame, n_records: int, support: DataFrame, n_support: int
) -> DataFrame:
    """Compute `kernel_scores` as a blocked matrix-vector product, for inputs of any size.

    Each tile of the kernel matrix exists only inside one task, which emits one partial sum per
    record.
    """
    max_partitions = get_shuffle_partitions(records.sparkSession)
    min_bands = math.ceil(
        math.sqrt(records.sparkSession.sparkContext.defaultParallelism * 2)
    )
    n_row_bands, n_col_bands = (
        max(math.ceil(n / TILE_SIDE), min_bands) for n in (n_records, n_support)
    )

    def replicate_to_tiles(
        rows: DataFrame, start_expr: str, count: int, stride: int
    ) -> DataFrame:
        tiles_expr = (
            f"sequence({start_expr}, {start_expr} + {(count - 1) * stride}, {stride})"
        )
        replicated = rows.withColumn("tile", expr(f"explode({tiles_expr})"))
        return replicated.repartition(
            min(max_partitions, n_row_bands * n_col_bands), "tile"
        )

    row_start_expr = f"pmod(xxhash64(record_id), {n_row_bands}) * {n_col_bands}"
    col_start_expr = f"pmod(xxhash64(support_id, model_name), {n_col_bands})"
    left = replicate_to_tiles(
        records.select("record_id", "x"), row_start_expr, n_col_bands, 1
    )
    right = replicate_to_tiles(support, col_start_expr, n_row_bands, n_col_bands)
    partial_sums = (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(_score_tile, SCORE_SCHEMA)
    )
    total = F.sum("risk_score").alias("risk_score")
    return partial_sums.groupBy("model_name", "record_id").agg(total)


def kernel_product(
    rows: DataFrame, n_rows: int, weight: str, gamma: float
) -> DataFrame:
    """For each `record_id`, sum `weight * kernel` over all rows' vectors `x` as `risk_score`.

    The kernel matrix is symmetric, so only the tiles on and above its diagonal are evaluated, and
    each contributes to the records of both its row band and its column band.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bands = max(math.ceil(n_rows / TILE_SIDE), math.isqrt(4 * n_cores))

    def multiply(tile: pa.Table) -> pa.Table:
        return _multiply_tile(tile, gamma)

    replicated = rows.select(
        "record_id",
        "x",
        F.col(weight).alias("weight"),
        pmod(xxhash64("record_id"), n_bands).cast("int").alias("band"),
        explode(sequence(lit(0), lit(n_bands - 1))).alias("partner"),
    )
    low = least("band", "partner")
    high = greatest("band", "partner")
    tiled = replicated.withColumn("tile", shiftright(high * (high + 1), 1) + low)
    tiles = tiled.repartitionById(math.comb(n_bands + 1, 2), "tile").groupBy("tile")
    partial_sums = tiles.applyInArrow(multiply, "record_id bigint, risk_score double")
    return partial_sums.groupBy("record_id").agg(
        F.sum("risk_score").alias("risk_score")
    )


def _multiply_tile(tile: pa.Table, gamma: float) -> pa.Table:
    """Compute a tile's partial sums. It holds the rows of two bands, or of one on the diagonal."""
    tile = tile.sort_by("band")
    x = as_numpy(tile["x"])
    weights = tile["weight"].to_numpy()
    sums = np.zeros(len(tile))
    band = tile["band"].to_numpy()
    partner = tile["partner"].to_numpy()
    left = slice(np.sum(band <= partner))
    right = slice(np.sum(band < partner), None)
    on_diagonal = band[0] == partner[0]
    for row_slice, col_slice, block in _kernel_blocks(
        x[left], x[right], gamma, on_diagonal
    ):
        sums[left][row_slice] += block @ weights[right][col_slice]
        if not on_diagonal or row_slice != col_slice:
            sums[right][col_slice] += weights[left][row_slice] @ block
    return pa.table({"record_id": tile["record_id"], "risk_score": sums})


def _kernel_blocks(
    left: np.ndarray, right: np.ndarray, gamma: float, upper_only: bool = False
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield `rbf_kernel` in blocks. Two extra columns let one matmul compute the whole exponent."""
    left = np.c_[
        2 * gamma * left, -gamma * np.square(left).sum(axis=1), np.ones(len(left))
    ]
    right = np.c_[right, np.ones(len(right)), -gamma * np.square(right).sum(axis=1)]
    for row in range(0, len(left), BLOCK_SIDE):
        for col in range(row if upper_only else 0, len(right), BLOCK_SIDE):
            row_slice = slice(row, row + BLOCK_SIDE)
            col_slice = slice(col, col + BLOCK_SIDE)
            exponents = left[row_slice] @ right[col_slice].T
            yield row_slice, col_slice, np.exp(exponents, out=exponents)


def _score_tile(records: pa.Table, support: pa.Table) -> pa.Table:
    scores = [
        score_batch
        for batch in records.combine_chunks().to_batches()
        for score_batch in _score_against_support(batch, support)
    ]
    return pa.Table.from_batches(scores) if scores else pa.table({})


def _score_against_support(records: pa.RecordBatch, support: pa.Table) -> Batches:
    """Yield one batch of scores for each model that has support vectors in `support`."""
    if not len(records):
        return
    x = as_numpy(records["x"])
    for model_name in pc.unique(support["model_name"]):
        model_rows = support.filter(pc.equal(support["model_name"], model_name))
        vectors = as_numpy(model_rows["coords"])
        dual_coefs = model_rows["dual_coef"].to_numpy()
        gamma = model_rows["gamma"][0].as_py()
        scores = np.zeros(len(x))
        for row_slice, col_slice, block in _kernel_blocks(x, vectors, gamma):
            scores[row_slice] += block @ dual_coefs[col_slice]
        yield pa.record_batch(
            {
                "model_name": pa.repeat(model_name, len(x)),
                "record_id": records["record_id"],
                "risk_score": scores,
            }
        )
