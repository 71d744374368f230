"""Logistic regression for a whole grid of settings and folds at once.

Each pass over the data computes the loss, gradient and Hessian of all unconverged models, and each
model then takes one proximal Newton step (Lee, Sun and Saunders, 2014). A grid of 70 models needs
about ten passes in total, whereas first-order solvers need hundreds per model.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.functions.labels import is_positive
from stayrisk.models.linear import LinearModels
from stayrisk.models.newton import NewtonDescent
from stayrisk.models.parts import UNPARTITIONED, ModelPartitioning
from stayrisk.models.settings import BALANCED, Logistic, ConvergenceError
from stayrisk.models.sums import as_numpy, sum_batches
from stayrisk.operators.matrix import FeatureMatrix
from stayrisk.runtime import cached, repartition_across_cores

MAX_PASSES = 200

# With more models than this, a pass is CPU-bound and worth repartitioning across all cores.
SMALL_MODEL_COUNT = 10


def fit_logistic(
    matrix: FeatureMatrix,
    settings: Sequence[Logistic],
    parts: ModelPartitioning = UNPARTITIONED,
) -> LinearModels:
    """Fit one model per setting and part. Requires imputed features and a class label `y`."""
    n_features = len(matrix.features)
    solvers = [
        NewtonDescent(n_features, setting.penalty)
        for setting in settings
        for _ in range(len(parts))
    ]
    vectors = parts.vectors(matrix, "y")
    with cached(
        repartition_across_cores(vectors)
        if len(solvers) > SMALL_MODEL_COUNT
        else vectors
    ) as rows:
        costs = _compute_row_costs(rows, settings, parts)
        for _ in range(MAX_PASSES):
            unconverged = [
                index for index, solver in enumerate(solvers) if not solver.converged
            ]
            if not unconverged:
                break
            trial_coefs = np.array([solvers[index].trial for index in unconverged])
            evaluate_batch = partial(
                _compute_loss_and_derivatives, trial_coefs, costs[unconverged]
            )
            totals = sum_batches(
                rows, evaluate_batch, (len(unconverged), n_features + 1, n_features + 1)
            )
            for index, total in zip(unconverged, totals):
                solvers[index].advance(total[0, 0], total[0, 1:], total[1:, 1:])
        else:
            raise ConvergenceError(
                f"Logistic regression did not settle in {MAX_PASSES} passes"
            )
    coefs = np.reshape(
        [solver.trial for solver in solvers], (len(settings), len(parts), n_features)
    )
    return LinearModels(settings, parts, matrix.features, coefs)


def _compute_row_costs(
    rows: DataFrame, settings: Sequence[Logistic], parts: ModelPartitioning
) -> np.ndarray:
    """Return `costs[model, part, class]`: C times the class weight for training parts, else 0."""
    counts = np.zeros((len(parts), 2))
    if any(setting.class_weight == BALANCED for setting in settings):
        for part, died, count in (
            rows.groupBy("part", is_positive("y")).count().collect()
        ):
            counts[part, int(died)] = count
    costs = []
    for setting in settings:
        for train_mask in parts.trained_on():
            weights = setting.class_weight
            if weights == BALANCED:
                class_counts = train_mask @ counts
                weights = class_counts.sum() / (2 * np.maximum(class_counts, 1))
            costs.append(setting.c * np.outer(train_mask, weights))
    return np.array(costs)


def _compute_loss_and_derivatives(
    coefs: np.ndarray, costs: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return one matrix per model: loss at [0, 0], gradient at [0, 1:] and Hessian at [1:, 1:]."""
    y = batch["y"].to_numpy()
    x_signed = as_numpy(batch["x"]) * y[:, None]
    part = batch["part"].to_numpy()
    died = (y > 0).astype(int)
    totals = np.zeros((len(coefs), coefs.shape[1] + 1, coefs.shape[1] + 1))
    # Filter the rows once for all models that train on the same parts.
    train_masks, mask_indices = np.unique(
        costs.any(axis=2), axis=0, return_inverse=True
    )
    for mask_index, train_mask in enumerate(train_masks):
        row_mask = train_mask[part]
        models = np.flatnonzero(mask_indices == mask_index)
        x_train = x_signed[row_mask]
        row_costs = costs[models][:, part[row_mask], died[row_mask]]
        for model, cost, margin in zip(models, row_costs, coefs[models] @ x_train.T):
            loss = np.logaddexp(0, -margin)
            p_correct = np.exp(-loss)
            p_incorrect = np.exp(-loss - margin)
            x_weighted = x_train * np.sqrt(cost * p_correct * p_incorrect)[:, None]
            totals[model, 0, 0] = cost @ loss
            totals[model, 0, 1:] = -(cost * p_incorrect) @ x_train
            totals[model, 1:, 1:] = x_weighted.T @ x_weighted
    return totals
