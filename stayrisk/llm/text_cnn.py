"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's vector is the sum of the hashed embeddings of the full word and its byte prefixes, so no
vocabulary is needed and inflected forms share features. Filters of several widths are convolved
over the vectors, followed by global max pooling and a logistic output layer.
"""

import io
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayrisk.llm.ragged import RaggedArray, lengths_to_bounds, ranges, find_run_starts
from stayrisk.llm.words import WordSpans, mix64

SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
PREFIX_BYTES = (4, 5)

# Number of words convolved at a time, regardless of text length.
BLOCK_WORDS = 32_768


@dataclass(frozen=True)
class CnnConfig:
    """Network architecture and training hyperparameters."""

    table_rows: int = 2**20
    dimensions: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 900
    batch_rows: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Map each word of each text to the ids of the embeddings that sum to its vector."""
        words = WordSpans.split(pc.utf8_lower(texts), SEPARATORS)
        prefixes = (
            words.prefix_hashes(size) + np.uint64(size) for size in PREFIX_BYTES
        )
        ids = [
            mix64(hashes) % self.table_rows
            for hashes in (words.hashes().values, *prefixes)
        ]
        return RaggedArray(
            np.stack(ids, axis=1, dtype=np.int32, casting="unsafe"), words.bounds
        )


@dataclass(frozen=True)
class TextCnn:
    """Model weights. `kernels` is (window offset, dimension, filter), zero-padded to max width."""

    design: CnnConfig
    table: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(cls, texts: RaggedArray, labels: np.ndarray, config: CnnConfig) -> Self:
        """Train on encoded texts with 0/1 labels, minimising log loss with Adam."""
        rng = np.random.default_rng(config.seed)
        model = cls._initial(texts, labels, config, rng)
        weights = [model.kernels, model.biases, model.output, model.intercept]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        for step in range(1, config.steps + 1 if 0 < labels.sum() < len(labels) else 0):
            batch_idx = rng.integers(len(labels), size=config.batch_rows)
            dense_grads, (ids, embedding_grads) = model.gradients(
                texts.take(batch_idx), labels[batch_idx]
            )
            for param, grad, (mean, mean_sq) in zip(weights, dense_grads, moments):
                mean += 0.1 * (grad - mean)
                mean_sq += 0.001 * (grad**2 - mean_sq)
                update = (
                    mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
                )
                param -= config.learning_rate * update
            np.subtract.at(
                model.table, ids, config.embedding_rate * embedding_grads[:, None]
            )
        return model

    @classmethod
    def _initial(
        cls,
        texts: RaggedArray,
        labels: np.ndarray,
        config: CnnConfig,
        rng: np.random.Generator,
    ) -> Self:
        """Initialise weights, seeding embedding dimension 0 with label 1 scores (Li et al., 2017).

        Max pooling backpropagates to only one position per filter, so a randomly initialised model
        rarely finds the few predictive words in a long text.
        """
        label_scores = _compute_wilson_excess(texts, labels, config.table_rows)
        embeddings = _init_embeddings(config, rng)
        embeddings[:, 0] = label_scores
        mask = _build_kernel_mask(config)
        kernels = rng.normal(0, 0.1, (len(mask), config.dimensions, mask.shape[2]))
        kernels[:, 0] += 1 / mask.sum(axis=0)
        biases = np.tile(np.linspace(0, -1.5, config.filters), len(config.widths))
        prior = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)])
        dense = (kernels * mask, biases, np.zeros(len(biases)), prior)
        return cls(config, embeddings, *(param.astype(np.float32) for param in dense))

    def to_bytes(self) -> bytes:
        """Serialise the weights, omitting embeddings unchanged from their seeded initial values."""
        initial_embeddings = _init_embeddings(
            self.design, np.random.default_rng(self.design.seed)
        )
        updated_ids = np.flatnonzero(
            (self.table != initial_embeddings).any(axis=1)
        ).astype(np.int32)
        dense = (self.kernels, self.biases, self.output, self.intercept)
        buffer = io.BytesIO()
        np.savez(buffer, updated_ids, self.table[updated_ids], *dense)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, weights: bytes, config: CnnConfig) -> Self:
        """Load a model from `to_bytes` output and the config it was trained with."""
        updated_ids, vectors, *dense = np.load(io.BytesIO(weights)).values()
        embeddings = _init_embeddings(config, np.random.default_rng(config.seed))
        embeddings[updated_ids] = vectors
        return cls(config, embeddings, *dense)

    def scores(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 per encoded text. Texts with no words score equally."""
        return _sigmoid(
            self._pool(*self._laid_out(texts))[0] @ self.output + self.intercept
        )

    def gradients(self, texts: RaggedArray, labels: np.ndarray) -> tuple[list, tuple]:
        """Compute mean log loss gradients for the dense weights and, sparsely, the embeddings."""
        rows, text_idx, count = self._laid_out(texts)
        pooled, positions = self._pool(rows, text_idx, count, with_places=True)
        errors = (_sigmoid(pooled @ self.output + self.intercept) - labels) / count
        upstream = (np.outer(errors, self.output) * (pooled > 0)).astype(np.float32)

        windows = rows[positions[:, :, None] + np.arange(len(self.kernels))]
        kernel_grads = np.einsum("tf,tfpd->pdf", upstream, self._vectors(windows))
        embedding_grads = np.einsum("tf,pdf->tfpd", upstream, self.kernels)
        is_word = windows[..., 0] >= 0
        kernel_grads *= _build_kernel_mask(self.design)
        dense_grads = [
            kernel_grads,
            upstream.sum(axis=0),
            errors @ pooled,
            errors.sum(),
        ]
        return dense_grads, (windows[is_word], embedding_grads[is_word])

    def _laid_out(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, int]:
        """Concatenate the texts, padding with -1 so that no window spans two texts.

        Return each position's embedding ids and text index (-1 for padding), and the text count.
        """
        bounds = lengths_to_bounds(texts.lengths() + len(self.kernels))
        positions = ranges(bounds[:-1], texts.lengths())
        rows = np.full((bounds[-1], texts.values.shape[1]), -1, np.int32)
        text_idx = np.full(bounds[-1], -1)
        rows[positions], text_idx[positions] = texts.values, texts.row_numbers()
        return rows, text_idx, len(texts)

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        vectors = sum(
            self.table.take(rows[..., i], axis=0) for i in range(rows.shape[-1])
        )
        vectors[rows[..., 0] < 0] = 0
        return vectors

    def _pool(
        self,
        rows: np.ndarray,
        text_idx: np.ndarray,
        count: int,
        with_places: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation per text and filter, and its window's start."""
        pooled = np.zeros((count + 1, len(self.biases)), np.float32)
        positions = np.zeros(pooled.shape, int)
        overlap = len(self.kernels) - 1
        for start in range(0, len(rows) - overlap, BLOCK_WORDS):
            vectors = self._vectors(rows[start : start + BLOCK_WORDS + overlap])
            n_windows = len(vectors) - overlap
            windows = np.hstack(
                [vectors[i : i + n_windows] for i in range(overlap + 1)]
            )
            responses = self.kernels.reshape(-1, len(self.biases)).T @ windows.T
            run_starts = find_run_starts(text_idx[start : start + n_windows])
            texts = text_idx[start + run_starts]
            maxima = np.maximum.reduceat(responses, run_starts, axis=1)
            block_max = maxima.T + self.biases
            if with_places:
                runs = np.split(responses, run_starts[1:], axis=1)
                argmax = (
                    start + run_starts[:, None] + [run.argmax(axis=1) for run in runs]
                )
                positions[texts] = np.where(
                    block_max > pooled[texts], argmax, positions[texts]
                )
            pooled[texts] = np.maximum(pooled[texts], block_max)
        return pooled[:-1], positions[:-1]


def _init_embeddings(config: CnnConfig, rng: np.random.Generator) -> np.ndarray:
    """Initialise embeddings with small Gaussian noise and a zero first dimension."""
    embeddings = rng.standard_normal((config.table_rows, config.dimensions), np.float32)
    embeddings /= 100
    embeddings[:, 0] = 0
    return embeddings


def _build_kernel_mask(config: CnnConfig) -> np.ndarray:
    """Build a mask, broadcastable to the kernels, that is 1 within each filter's width."""
    widths = np.repeat(config.widths, config.filters)
    return (np.arange(widths.max())[:, None, None] < widths).astype(np.float32)


def _compute_wilson_excess(
    texts: RaggedArray, labels: np.ndarray, table_rows: int, z: float = 2.5
) -> np.ndarray:
    """Score each embedding row by how far the positive rate of its texts exceeds the base rate.

    The Wilson lower bound keeps rare words from appearing predictive. Scores range from 0 to 1.
    """
    counts = np.zeros((2, table_rows), np.float32)
    for text_idx, label in enumerate(labels):
        counts[label, texts[text_idx].ravel()] += 1
    total = np.maximum(counts.sum(axis=0), 1)
    margin = z * np.sqrt(counts[0] * counts[1] / total + z * z / 4)
    lower_bound = (counts[1] + z * z / 2 - margin) / (total + z * z)
    base_rate = labels.sum() / (len(labels) + 1)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)
