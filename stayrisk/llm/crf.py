"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), in NumPy.

A sequence is a list of items, each represented by its feature names. Computation is vectorized
across all sequences in a batch, one position at a time.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import Self

import numpy as np

from stayrisk.llm.ragged import RaggedArray, lengths_to_bounds

FeatureSequences = Sequence[Sequence[Sequence[str]]]


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with `weights[feature, label]` and `transitions[label, next_label]`.

    Unknown features map to row 0 of `weights`.
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: FeatureSequences,
        labels: np.ndarray,
        n_labels: int = 2,
        penalty: float = 0.3,
        steps: int = 120,
        min_count: int = 3,
    ) -> Self:
        """Fit with Adam, maximising the L2-regularised conditional log-likelihood of `labels`."""
        counts = Counter(chain.from_iterable(chain.from_iterable(sequences)))
        names = sorted(name for name, count in counts.items() if count >= min_count)
        shapes = (len(names) + 1, n_labels), (n_labels, n_labels)
        model = cls(
            {name: row for row, name in enumerate(names, 1)}, *map(np.zeros, shapes)
        )
        items, positions = model._encode(sequences)
        parameters = model.weights, model.transitions
        moments = [(np.zeros(shape), np.zeros(shape)) for shape in shapes]
        for step in range(1, steps + 1):
            gradients = model._gradients(items, positions, labels)
            for param, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                gradient += penalty * param
                mean += 0.2 * (gradient - mean)
                mean_square += 0.1 * (gradient**2 - mean_square)
                param -= 0.3 * (1 - step / steps) * mean / (np.sqrt(mean_square) + 1e-8)
        return model

    def decode(self, sequences: FeatureSequences) -> np.ndarray:
        """Return the most likely labels by Viterbi decoding, concatenated across sequences."""
        items, positions = self._encode(sequences)
        scores = self._emissions(items)
        backpointers = np.zeros(scores.shape, int)
        for idx in positions[1:]:
            path_scores = scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            scores[idx] += path_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for idx in reversed(positions[1:]):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def _encode(
        self, sequences: FeatureSequences
    ) -> tuple[RaggedArray, list[np.ndarray]]:
        """Return the feature ids of each item and the item indices at each sequence position."""
        items = list(chain.from_iterable(sequences))
        feature_ids = np.fromiter(
            map(self.features.get, chain.from_iterable(items), repeat(0)), int
        )
        lengths = np.array(list(map(len, sequences)), int)
        starts = lengths_to_bounds(lengths)[:-1]
        positions = [
            starts[lengths > pos] + pos for pos in range(lengths.max(initial=0))
        ]
        return (
            RaggedArray(feature_ids, lengths_to_bounds(list(map(len, items)))),
            positions,
        )

    def _emissions(self, items: RaggedArray) -> np.ndarray:
        item_indices = items.row_numbers()
        sums = [
            np.bincount(item_indices, column[items.values], len(items))
            for column in self.weights.T
        ]
        return np.stack(sums, axis=1, dtype=float)

    def _gradients(
        self, items: RaggedArray, positions: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute gradients (expected minus observed counts) by the forward-backward algorithm."""
        emissions = self._emissions(items)
        logsumexp = np.logaddexp.reduce
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in positions[1:]:
            forward[idx] += logsumexp(
                forward[idx - 1, :, None] + self.transitions, axis=1
            )
        for idx in reversed(positions[1:]):
            suffix_scores = emissions[idx] + backward[idx]
            backward[idx - 1] = logsumexp(
                self.transitions + suffix_scores[:, None], axis=2
            )
        backward -= logsumexp(forward + backward, axis=1, keepdims=True)

        one_hot = np.eye(len(self.transitions))[labels]
        errors = np.repeat(
            np.exp(forward + backward) - one_hot, items.lengths(), axis=0
        )
        sums = [
            np.bincount(items.values, column, len(self.weights)) for column in errors.T
        ]
        weight_gradient = np.stack(sums, axis=1, dtype=float)
        weight_gradient[0] = 0

        idx = np.concatenate([np.empty(0, int), *positions[1:]])
        suffix_scores = emissions[idx] + backward[idx]
        pair_log_probs = (
            forward[idx - 1, :, None] + self.transitions + suffix_scores[:, None]
        )
        return (
            weight_gradient,
            np.exp(pair_log_probs).sum(axis=0) - one_hot[idx - 1].T @ one_hot[idx],
        )
