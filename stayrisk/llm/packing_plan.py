"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram.

Pieces are aggregated by length and bins by content, so time and memory depend on the capacity and
the number of groups rather than on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Relative optimality gap in the bin count at which column generation stops.
TOLERANCE = 1e-4
PIVOTS_PER_SIZE = 50


class Bins(NamedTuple):
    """A run of `count` identical bins, each with `free` remaining capacity.

    `content` lists the pieces in each bin as (length, repeats) pairs.
    """

    free: int
    count: int
    content: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, repeats: int) -> "Bins":
        return Bins(
            self.free - length * repeats, count, (*self.content, (length, repeats))
        )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Bins]:
    """Plan bins that hold exactly the pieces in a length histogram.

    Pieces up to `small_fraction` of the capacity are packed by best fit. Larger pieces are split
    into `num_groups` groups of equal cardinality, except for those that fill an entire bin.
    """
    full_count = histogram.get(capacity, 0)
    large_counts = {
        n: count
        for n, count in histogram.items()
        if small_fraction * capacity < n < capacity
    }
    remaining = Counter(
        {
            n: count
            for n, count in histogram.items()
            if n < capacity and n not in large_counts
        }
    )
    bins = [Bins(capacity, 0).adding(full_count, capacity, 1)] if full_count else []

    queues_by_size = _build_linear_groups(large_counts, num_groups)
    sizes = np.array(list(queues_by_size), int)
    demands = np.array(
        [sum(count for _, count in queue) for queue in queues_by_size.values()], float
    )
    for slot_counts, count in _solve_configuration_lp(sizes, demands, capacity):
        bins += _fill_bins(
            [queues_by_size[size] for size in np.repeat(sizes, slot_counts)],
            count,
            capacity,
        )

    # Rounding the LP solution down to whole bins leaves a few large pieces unassigned.
    for queue in queues_by_size.values():
        for length, count in queue:
            remaining[length] += count
    return _pack_best_fit_decreasing(bins, remaining, capacity)


def _dequeue_pieces(queue: deque, limit: int) -> deque:
    """Remove and return up to `limit` pieces from the front of a queue of (length, count) pairs."""
    dequeued = deque()
    while queue and limit:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        dequeued.append((length, min(count, limit)))
        limit -= dequeued[-1][1]
    return dequeued


def _build_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque]:
    """Return queues of pieces keyed by rounded size, the maximum length in their group."""
    queue = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // num_groups)
    queues_by_size: dict[int, deque] = {}
    while group := _dequeue_pieces(queue, cardinality):
        queues_by_size.setdefault(group[0][0], deque()).extend(group)
    return queues_by_size


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return each configuration's slot counts per size and its bin count, rounded down.

    Solves the configuration LP by column generation (Gilmore and Gomory, 1961). Every intermediate
    basis is feasible, so hitting the pivot limit may use extra bins but never drops pieces.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly, because equal demands make most pivots degenerate.
    solution = basis_inv @ (
        demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    lower_bound = sizes @ demands / capacity
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        slot_counts = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (dual_prices @ slot_counts))
        if solution.sum() <= lower_bound * (1 + TOLERANCE):
            break
        direction = basis_inv @ slot_counts
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        solution -= direction * step
        basis_inv[leaving], solution[leaving], basis[:, leaving] = (
            pivot_row,
            step,
            slot_counts,
        )
    bin_counts = np.floor(solution + 0.01).astype(int).tolist()
    return [
        (slot_counts, count)
        for slot_counts, count in zip(basis.T, bin_counts)
        if count > 0
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the slot counts with the highest total price in one bin."""
    # Negative remaining capacities wrap around to the -inf padding at the end of the array.
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        values = best_values[capacities[:, None] - sizes] + dual_prices
        best_values[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_values[capacities] > 0, values.argmax(axis=1), -1
        )
    slot_counts = np.zeros(len(sizes), int)
    remaining = capacity
    while last_item[remaining] >= 0:
        slot_counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return slot_counts


def _fill_bins(queues: list[deque], count: int, capacity: int) -> Iterator[Bins]:
    """Fill `count` bins of one configuration, each slot from the queue of its rounded size."""
    slots = [_dequeue_pieces(queue, count) for queue in queues]
    while slots := [slot for slot in slots if slot]:
        run_length = min(slot[0][1] for slot in slots)
        lengths = [_dequeue_pieces(slot, run_length)[0][0] for slot in slots]
        yield Bins(capacity - sum(lengths), run_length, tuple(Counter(lengths).items()))


def _pack_best_fit_decreasing(
    bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Put each piece, longest first, into the fullest bin that has room for it, or a new one."""
    bins = sorted(bins)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            best_fit = (
                bins.pop(index) if index < len(bins) else Bins(capacity, remaining)
            )
            repeats = min(best_fit.free // length, remaining)
            count = min(best_fit.count, remaining // repeats)
            insort(bins, best_fit.adding(count, length, repeats))
            if best_fit.content and best_fit.count > count:
                insort(bins, best_fit._replace(count=best_fit.count - count))
            remaining -= count * repeats
    return bins
