"""Distributed summation of NumPy arrays computed from Arrow batches."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 32

Batches = Iterator[pa.RecordBatch]
BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


def as_numpy(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    values = pc.list_flatten(vectors)
    if values.null_count:
        raise ValueError("Features must be filled before they are given to a model")
    return values.to_numpy().reshape(len(vectors), -1)


def sum_serialized_arrays(
    serialized: pa.Array | pa.ChunkedArray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the element-wise sum of a column of arrays serialized with `tobytes`."""
    total = np.zeros(shape)
    for item in serialized:
        total += np.frombuffer(item.as_buffer()).reshape(shape)
    return total


def sum_batches(
    rows: DataFrame, measure: BatchAggregator, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `measure` over all Arrow batches, using tree aggregation above `FAN_IN` partitions."""
    partial_sums = rows.mapInArrow(
        partial(_compute_partial_sum, measure, shape), "total binary"
    )
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        merge = partial(
            _compute_partial_sum,
            lambda batch: sum_serialized_arrays(batch["total"], shape),
            shape,
        )
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            merge, "total binary"
        )
    return sum_serialized_arrays(
        pa.array([row.total for row in partial_sums.collect()]), shape
    )


def _compute_partial_sum(
    measure: BatchAggregator, shape: tuple[int, ...], batches: Batches
) -> Batches:
    total = sum(map(measure, batches), np.zeros(shape))
    yield pa.record_batch({"total": [total.tobytes()]})
