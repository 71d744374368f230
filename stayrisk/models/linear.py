"""Fitted linear models and closed-form ridge regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, posexplode

from stayrisk.functions.labels import predicted_label
from stayrisk.functions.literals import nested_literal, small_table, sql_name, sql_sum
from stayrisk.models.parts import UNPARTITIONED, ModelPartitioning
from stayrisk.models.settings import LinearRidge, Logistic
from stayrisk.models.sums import as_numpy, sum_batches
from stayrisk.operators.matrix import FeatureMatrix


@dataclass(frozen=True)
class LinearModels:
    """Fitted linear models for all settings and parts, stored as `coefs[setting, part, feature]`."""

    settings: Sequence[Logistic | LinearRidge]
    parts: ModelPartitioning
    features: tuple[str, ...]
    coefs: np.ndarray

    def score(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the key columns, `risk_score` and `label` for each row and `setting` index."""
        coefs_by_part = nested_literal(
            self.coefs.swapaxes(0, 1).tolist(), "array<array<array<double>>>"
        )
        exploded_coefs = posexplode(get(coefs_by_part, "part")).alias(
            "setting", "_coefs"
        )
        terms = (
            f"{sql_name(name)} * get(_coefs, {index})"
            for index, name in enumerate(self.features)
        )
        scored_df = (
            self.parts.numbered(matrix.rows)
            .select("*", exploded_coefs)
            .select(
                *matrix.keys, "setting", expr(sql_sum(list(terms))).alias("risk_score")
            )
        )
        label = predicted_label("risk_score", self.settings[0].zero_is_positive)
        return scored_df.withColumn("label", label)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return all coefficients as rows of `setting`, `part`, `feature` and `coef`."""
        rows = (
            {
                "setting": setting,
                "part": self.parts.values[part],
                "feature": self.features[feature],
                "coef": coef + 0.0,
            }
            for (setting, part, feature), coef in np.ndenumerate(self.coefs)
        )
        return small_table(
            spark, rows, "setting int, part int, feature string, coef double"
        )


def fit_linear_ridge(
    matrix: FeatureMatrix,
    settings: Sequence[LinearRidge],
    parts: ModelPartitioning = UNPARTITIONED,
) -> LinearModels:
    """Solve the normal equations for all settings and parts using one pass over the data."""
    n_features = len(matrix.features)
    part_moments = sum_batches(
        parts.vectors(matrix, "y"),
        partial(_compute_batch_moments, len(parts)),
        (len(parts), n_features, n_features + 1),
    )
    train_moments = np.tensordot(parts.trained_on(), part_moments, axes=1)
    coefs = [
        [solve_ridge(moments, setting.alpha) for moments in train_moments]
        for setting in settings
    ]
    return LinearModels(settings, parts, matrix.features, np.array(coefs))


def ridge_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return `X'X` with `X'y` appended as a column. These moments are additive across batches."""
    return np.column_stack([x.T @ x, x.T @ y])


def solve_ridge(moments: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the ridge coefficients from the output of `ridge_moments`."""
    return np.linalg.solve(
        moments[:, :-1] + alpha * np.eye(len(moments)), moments[:, -1]
    )


def _compute_batch_moments(n_parts: int, batch: pa.RecordBatch) -> np.ndarray:
    x = as_numpy(batch["x"])
    y = batch["y"].to_numpy()
    part = batch["part"].to_numpy()
    return np.array(
        [ridge_moments(x[part == index], y[part == index]) for index in range(n_parts)]
    )
