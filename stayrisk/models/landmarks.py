"""RBF kernel ridge regression in time linear in the rows (Williams and Seeger, 2001).

The fitted function is a weighted sum of kernels around `RbfRidge.landmarks` points, and every row's
label takes part in choosing the weights. What the landmarks fail to explain of a row's own kernel
value counts as further noise on its label (Snelson and Ghahramani, 2006). Without that, rows
between landmarks would outweigh those on them, and the fit would be erratic for large C.

The method is the same at every size. It reproduces the exact fit while each distinct row has a
landmark. Beyond that, wide kernels are matched closely and narrow ones come out smoother.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, xxhash64

from stayrisk.functions.labels import predicted_label
from stayrisk.models.kernel import rbf_kernel, squared_distances
from stayrisk.models.linear import solve_ridge
from stayrisk.models.parts import UNPARTITIONED, ModelPartitioning
from stayrisk.models.settings import RbfRidge
from stayrisk.models.sums import (
    FAN_IN,
    Batches,
    sum_serialized_arrays,
    as_numpy,
    sum_batches,
)
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.runtime import repartition_across_cores

MOMENTS_SCHEMA = "setting int, part int, shard int, moments binary"

# Added to the diagonal of the landmarks' own kernel matrix, which is singular for wide kernels.
JITTER = 1e-9
SOLVE_BLOCK = 64


@dataclass(frozen=True)
class LandmarkModels:
    """One weight per landmark for every setting and part: `weights[setting, part, landmark]`."""

    settings: Sequence[RbfRidge]
    parts: ModelPartitioning
    features: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def score(self, matrix: FeatureMatrix) -> DataFrame:
        """Per row and `setting` (an index): the row's keys, `risk_score` and `label`."""
        gammas = np.array([setting.gamma for setting in self.settings])
        landmarks, weights = self.landmarks, self.weights

        @arrow_udf("array<double>")
        def all_scores(x: pa.Array, part: pa.Array) -> pa.Array:
            scores = _score_rows(
                as_numpy(x), part.to_numpy(), landmarks, gammas, weights
            )
            offsets = np.arange(len(scores) + 1) * len(gammas)
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        rows = repartition_across_cores(
            self.parts.vectors(FeatureMatrix(matrix.rows, self.features), *matrix.keys)
        )
        scores = posexplode(all_scores("x", "part")).alias("setting", "risk_score")
        label = predicted_label("risk_score", RbfRidge.zero_is_positive)
        return rows.select(*matrix.keys, scores).withColumn("label", label)


def fit_rbf_ridge(
    matrix: FeatureMatrix,
    settings: Sequence[RbfRidge],
    parts: ModelPartitioning = UNPARTITIONED,
) -> LandmarkModels:
    """Fit every setting for every part from one pass. The executors solve the systems."""
    size, *other_sizes = {setting.landmarks for setting in settings}
    if other_sizes:
        raise ValueError(
            "Settings that are fitted together need the same number of landmarks"
        )
    rows = parts.vectors(matrix, "record_id", "y")
    n_rows = rows.count()
    landmarks = choose_landmarks(rows, n_rows, size).reshape(-1, len(matrix.features))
    trained_on = parts.trained_on()

    def solve(sums: pa.Table) -> pa.Table:
        factor = compute_whitening_factor(
            landmarks, settings[sums["setting"][0].as_py()].gamma
        )
        solved = _solve_setting(sums, factor, trained_on)
        return pa.table({"setting": sums["setting"][:1], "weights": [solved.tobytes()]})

    moments = _aggregate_landmark_moments(
        rows.drop("record_id"), n_rows, landmarks, settings, len(parts)
    )
    by_setting = moments.repartitionById(len(settings), "setting").groupBy("setting")
    weights = np.zeros((len(settings), len(parts), len(landmarks)))
    for setting, packed in by_setting.applyInArrow(
        solve, "setting int, weights binary"
    ).collect():
        weights[setting] = np.frombuffer(packed).reshape(weights.shape[1:])
    return LandmarkModels(settings, parts, matrix.features, landmarks, weights)


def choose_landmarks(rows: DataFrame, n_rows: int, size: int) -> np.ndarray:
    """At most `size` points that stand for the vectors `x`.

    Rows are drawn by a hash of `record_id`, so that reruns agree. Each then moves to the mean of
    the rows nearest to it, which suits narrow kernels much better (Zhang, Tsang and Kwok, 2008).
    """
    draw = xxhash64("record_id") / 2.0**64 + 0.5
    # Thinning the rows first keeps the final sort small however many tasks there are.
    candidates = rows.where(draw <= (4 * size + 40) / max(n_rows, 1))
    in_order = candidates.groupBy("x").agg(F.min(draw).alias("draw")).orderBy("draw")
    drawn = np.array([row.x for row in in_order.take(size)])
    if not len(drawn):
        return drawn
    shape = (len(drawn), drawn.shape[1] + 1)
    sums = sum_batches(rows.select("x"), partial(_sum_by_nearest, drawn), shape)
    occupied = sums[sums[:, -1] > 0]
    return occupied[:, :-1] / occupied[:, -1:]


def compute_whitening_factor(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """The Cholesky factor L of the landmarks' kernel matrix.

    `solve(L, k(x))` turns a row's kernel values into features whose dot products approximate the
    kernel. Being triangular, L does not drown the tiny values of a narrow kernel in large ones.
    """
    kernel = rbf_kernel(landmarks, landmarks, gamma)
    return np.linalg.cholesky(kernel + JITTER * np.eye(len(landmarks)))


def whiten(factor: np.ndarray, values: np.ndarray) -> np.ndarray:
    """`solve(factor, values)` by blocked forward substitution.

    Inverting the small diagonal blocks leaves only matrix products to do for the many values.
    """
    solved = np.empty_like(values)
    for start in range(0, len(factor), SOLVE_BLOCK):
        block = slice(start, start + SOLVE_BLOCK)
        remainder = values[block] - factor[block, :start] @ solved[:start]
        solved[block] = np.linalg.inv(factor[block, block].T).T @ remainder
    return solved


def _aggregate_landmark_moments(
    rows: DataFrame,
    n_rows: int,
    landmarks: np.ndarray,
    settings: Sequence[RbfRidge],
    n_parts: int,
) -> DataFrame:
    """One sum for each `setting` and `part`, from partial sums that are taken where the rows lie.

    Only rows that are fewer bytes than their sums would be are first brought together by part.
    No task adds up more than `FAN_IN` partial sums.
    """
    tasks = shards = rows.sparkSession.sparkContext.defaultParallelism
    shape = (math.comb(len(landmarks) + 2, 2),)
    if n_rows * landmarks.shape[1] < len(settings) * n_parts * shape[0]:
        rows = rows.repartitionById(n_parts, "part")
        tasks = n_parts
        shards = 1

    def merge(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        total = sum(sum_serialized_arrays(batch["moments"], shape) for batch in batches)
        yield _build_moments_batch(*(value.as_py() for value in key[1:]), total)

    sums = rows.coalesce(tasks).mapInArrow(
        partial(_compute_partial_moments, landmarks, settings), MOMENTS_SCHEMA
    )
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        task = (col("setting") * n_parts + col("part")) * shards + col("shard")
        sums = (
            sums.withColumn("shard", col("shard") % shards)
            .withColumn("task", task)
            .repartitionById(len(settings) * n_parts * shards, "task")
            .groupBy("task", "setting", "part", "shard")
            .applyInArrow(merge, MOMENTS_SCHEMA)
        )
    return sums


def _compute_partial_moments(
    landmarks: np.ndarray, settings: Sequence[RbfRidge], batches: Batches
) -> Batches:
    """The upper triangle of Z'Z, where a row of Z is (whitened features, y) over its noise.

    All settings share the distances, and those with the same gamma the whitening too.
    """
    factors = {
        gamma: compute_whitening_factor(landmarks, gamma)
        for gamma in {each.gamma for each in settings}
    }
    upper = _upper_triangle_mask(len(landmarks) + 1)
    totals = {}
    for batch in batches:
        x = as_numpy(batch["x"])
        y = batch["y"].to_numpy()
        parts = batch["part"].to_numpy()
        for part in np.unique(parts).tolist():
            distances = squared_distances(landmarks, x[parts == part])
            for gamma, factor in factors.items():
                features = whiten(factor, np.exp(-gamma * distances))
                unexplained = np.maximum(
                    1 - np.einsum("lr,lr->r", features, features), 0
                )
                labelled = np.vstack([features, y[parts == part]])
                for index, setting in enumerate(settings):
                    if setting.gamma == gamma:
                        z = labelled / np.sqrt(setting.alpha + unexplained)
                        totals[index, part] = (
                            totals.get((index, part), 0) + (z @ z.T)[upper]
                        )
    for (index, part), total in totals.items():
        yield _build_moments_batch(index, part, TaskContext.get().partitionId(), total)


def _upper_triangle_mask(side: int) -> np.ndarray:
    return ~np.tri(side, k=-1, dtype=bool)


def _sum_by_nearest(points: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Per point, the sum of the rows that lie nearest to it, followed by their number."""
    x = as_numpy(batch["x"])
    sums = np.zeros((len(points), x.shape[1] + 1))
    np.add.at(
        sums, squared_distances(x, points).argmin(axis=1), np.c_[x, np.ones(len(x))]
    )
    return sums


def _build_moments_batch(
    setting: int, part: int, shard: int, moments: np.ndarray
) -> pa.RecordBatch:
    place = {
        "setting": np.int32([setting]),
        "part": np.int32([part]),
        "shard": np.int32([shard]),
    }
    return pa.record_batch({**place, "moments": [moments.tobytes()]})


def _solve_setting(
    sums: pa.Table, factor: np.ndarray, trained_on: np.ndarray
) -> np.ndarray:
    """`weights[part, landmark]`."""
    upper = _upper_triangle_mask(len(factor) + 1)
    per_part = np.zeros((len(trained_on), upper.sum()))
    for part, packed in zip(sums["part"].to_pylist(), sums["moments"]):
        per_part[part] += np.frombuffer(packed.as_buffer())
    square, whitened = np.empty(upper.shape), []
    for pooled in trained_on @ per_part:
        square[upper] = square.T[upper] = pooled
        whitened.append(solve_ridge(square[:-1], alpha=1))
    return np.linalg.solve(factor.T, np.transpose(whitened)).T


def _score_rows(
    x: np.ndarray,
    part: np.ndarray,
    landmarks: np.ndarray,
    gammas: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """`scores[row, setting]`. Unlike BLAS, einsum gives equal rows equal sums in any batch."""
    scores = np.empty((len(x), len(gammas)))
    for index in np.unique(part):
        own = x[part == index]
        distances = np.einsum("rf,lf->rl", own, -2 * landmarks)
        distances += np.square(own).sum(axis=1)[:, None] + np.square(landmarks).sum(
            axis=1
        )
        for gamma in np.unique(gammas):
            kernel = np.exp(-gamma * distances)
            summed = np.einsum("rl,sl->rs", kernel, weights[gammas == gamma, index])
            scores[np.ix_(part == index, gammas == gamma)] = summed
    return scores
