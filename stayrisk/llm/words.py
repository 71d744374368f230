"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayrisk.llm.ragged import RaggedArray, lengths_to_bounds, ranges, find_run_starts

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a batch of texts; `bounds` groups them by text."""

    _bytes: np.ndarray
    _starts: np.ndarray
    _lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Self:
        """Split texts into words on the bytes in `separators`, which must include a space."""
        text = RaggedArray.from_binary(texts).ending_with(ord(" "))
        is_word_byte = np.array([byte not in separators for byte in range(256)])
        edges = np.flatnonzero(np.diff(is_word_byte.take(text.values), prepend=False))
        starts, ends = edges[::2].copy(), edges[1::2]
        bounds = np.searchsorted(starts, text.bounds)
        return cls(np.pad(text.values, (0, 8)), starts, ends - starts, bounds)

    def hashes(self) -> RaggedArray:
        """Hash each word by mixing its eight-byte blocks and summing them."""
        hashes = self.prefix_hashes(8)
        long_words = np.flatnonzero(self._lengths > 8)
        block_counts = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, block_counts)
        offsets = 8 * ranges(1, block_counts)
        blocks = self._read(
            self._starts[word_idx] + offsets, self._lengths[word_idx] - offsets
        )
        block_hashes = mix64(blocks + GOLDEN_RATIO_64 * offsets.astype(np.uint64))
        hashes[long_words] += RaggedArray(
            block_hashes, lengths_to_bounds(block_counts)
        ).sums()
        return RaggedArray(
            hashes + GOLDEN_RATIO_64 * self._lengths.astype(np.uint64), self.bounds
        )

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first `n_bytes` bytes (at most eight) of each word."""
        return mix64(self._read(self._starts, np.minimum(self._lengths, n_bytes)))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    If a text has fewer than `width` words, they form a single shingle. Words are split on ASCII
    whitespace, and ASCII letters are lowercased.
    """
    words = WordSpans.split(pc.ascii_lower(texts), WHITE_SPACE).hashes()
    lengths = words.lengths()
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    padded = np.insert(
        words.values, np.repeat(words.bounds[1:], padded_lengths - lengths), 0
    )

    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= MIX_MULTIPLIERS[0]
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(padded_lengths - width + 1, 0)
    valid_starts = ranges(lengths_to_bounds(padded_lengths)[:-1], counts)
    shingles = RaggedArray(
        mix64(rolling_hashes[valid_starts]), lengths_to_bounds(counts)
    )

    for row in range(len(shingles)):
        shingles[row].sort()
    unique_idx = find_run_starts(shingles.values, shingles.row_numbers())
    return RaggedArray(
        shingles.values[unique_idx], np.searchsorted(unique_idx, shingles.bounds)
    )
