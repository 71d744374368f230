"""Assignment of training rows to models when several are fitted in the same pass."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, raise_error, when

from stayrisk.functions.literals import nested_literal
from stayrisk.operators.matrix import FeatureMatrix


@dataclass(frozen=True)
class ModelPartitioning:
    """Splits rows into logical partitions (parts) by the `values` of an integer column.

    Each part is scored by its own model, trained on that part or, with `leave_out`, on all other
    parts. Rows with any other value are filtered out, or raise an error if `leave_out` is set.
    """

    column: str | None = None
    values: tuple[int, ...] = (0,)
    leave_out: bool = False

    @classmethod
    def held_out_folds(cls, folds: int) -> Self:
        return cls("fold", tuple(range(folds)), leave_out=True)

    def __len__(self) -> int:
        return len(self.values)

    def trained_on(self) -> np.ndarray:
        """Return a 0/1 matrix whose row i marks the parts used to train the model for part i."""
        identity = np.eye(len(self))
        return 1 - identity if self.leave_out else identity

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the zero-based `part` index and keep only the rows that belong to a part."""
        values = nested_literal(self.values, "array<bigint>")
        part = array_position(values, col(self.column) if self.column else lit(0)) - 1
        if self.leave_out:
            invalid_value_error = raise_error(
                f"{self.column} must be one of {self.values}"
            )
            part = when(part >= 0, part).otherwise(invalid_value_error)
        return df.withColumn("part", part.cast("int")).where("part >= 0")

    def vectors(self, matrix: FeatureMatrix, *keys: str) -> DataFrame:
        """Select the given key columns, the `part` index and the feature array `x`."""
        return self.numbered(matrix.rows).select(
            *keys, "part", matrix.vector().alias("x")
        )


UNPARTITIONED = ModelPartitioning()
