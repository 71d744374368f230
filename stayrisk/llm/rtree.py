"""An R-tree over the count vectors of sets (based on Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).

Tokens are hashed into groups, and each set is represented by a vector of its weight per group. The
overlap of two sets in a group cannot exceed the smaller count, so the sum of element-wise minima is
an upper bound on their overlap. A bounding box's upper corner gives this bound for all its points.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from stayrisk.llm.ragged import RaggedArray, lengths_to_bounds

GROUPS = 128
FAN_OUT = 16


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Return whether sets with this overlap have a Jaccard similarity of at least `threshold`.

    Uses exact integer arithmetic and accepts NumPy arrays or Spark columns.
    """
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class WeightedSets:
    """Sets of weighted tokens. Tokens are renumbered from 0, and `points` are the count vectors."""

    sizes: np.ndarray
    tokens: RaggedArray
    weights: RaggedArray
    points: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> Self:
        """Build from the columns `size` and `tokens`, a list of (`token`, `weight`) structs."""
        bounds = lengths_to_bounds(batch["tokens"].value_lengths().to_numpy())
        flat_tokens = batch["tokens"].flatten()
        hashes = flat_tokens.field("token").to_numpy()
        weights = RaggedArray(flat_tokens.field("weight").to_numpy(), bounds)
        points = np.zeros((len(batch), GROUPS), np.int32)
        np.add.at(
            points,
            (weights.row_numbers(), hashes % GROUPS),
            weights.values.astype(np.int32),
        )
        tokens = RaggedArray(np.unique(hashes, return_inverse=True)[1], bounds)
        return cls(batch["size"].to_numpy(), tokens, weights, points)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the exact weighted overlap of the set at `row` with each set in `other_rows`."""
        weights = self.weights.take(other_rows)
        is_shared = np.isin(self.tokens.take(other_rows).values, self.tokens[row])
        return RaggedArray(weights.values * is_shared, weights.bounds).sums()


class RTree:
    """A packed R-tree over `rows` of `sets`. Nodes store their upper corner and minimum set size."""

    def __init__(
        self, sets: WeightedSets, rows: np.ndarray, threshold: Fraction
    ) -> None:
        self._sets, self._threshold = sets, threshold
        self._rows = np.concatenate(list(_bulk_load_leaves(sets.points, rows)))
        self._levels = []
        corners = sets.points[self._rows]
        sizes = sets.sizes[self._rows]
        while len(corners) > 1:
            node_starts = np.arange(0, len(corners), FAN_OUT)
            corners = np.maximum.reduceat(corners, node_starts)
            sizes = np.minimum.reduceat(sizes, node_starts)
            self._levels.insert(0, (corners, sizes))

    def similar_to(
        self, row: int, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indexed candidates that meet the threshold with `row`, and their similarities."""
        sets, nodes = self._sets, np.zeros(1, int)
        for corners, sizes in self._levels:
            nodes = nodes[nodes < len(corners)]
            nodes = nodes[self._may_reach(row, corners[nodes], sizes[nodes])]
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        candidates = self._rows[nodes[nodes < len(self._rows)]]
        candidates = candidates[is_candidate[candidates]]
        candidates = candidates[
            self._may_reach(row, sets.points[candidates], sets.sizes[candidates])
        ]
        if not len(candidates):
            return candidates, np.empty(0)
        overlaps = sets.overlaps(row, candidates)
        size = sets.sizes[row]
        sizes = sets.sizes[candidates]
        is_similar = meets_jaccard_threshold(overlaps, size, sizes, self._threshold)
        return (
            candidates[is_similar],
            (overlaps / (size + sizes - overlaps))[is_similar],
        )

    def _may_reach(
        self, row: int, corners: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        max_overlap = np.minimum(corners, self._sets.points[row]).sum(axis=1)
        return meets_jaccard_threshold(
            max_overlap, self._sets.sizes[row], sizes, self._threshold
        )


def _bulk_load_leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Bulk-load leaves top-down, splitting the widest dimension at a multiple of the node size."""
    if len(rows) <= FAN_OUT:
        yield rows
        return
    rows = rows[np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()])]
    split_index = 1 << ((len(rows) - 1).bit_length() - 1)
    yield from _bulk_load_leaves(points, rows[:split_index])
    yield from _bulk_load_leaves(points, rows[split_index:])
