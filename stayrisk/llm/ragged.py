"""Arrow columns of texts and lists as flat NumPy arrays, for work inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working memory is a multiple of the text in a batch, which is at most this plus one document.
BATCH_BYTES = 2 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def split_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """The same rows in batches of about `BATCH_BYTES` of text."""
    for batch in batches:
        starts = lengths_to_bounds(pc.binary_length(batch[column]).to_numpy())[:-1]
        cuts = [*find_run_starts(starts // BATCH_BYTES), len(batch)]
        for start, end in pairwise(cuts):
            yield batch.slice(start, end - start)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(begins)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The n + 1 boundaries of n lengths that are laid end to end from 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start up to start + length, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1") -> Self:
        """The bytes of a string or binary column without nulls, read as numbers of a type."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """A binary column with the bytes of each row."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.bounds * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self) -> np.ndarray:
        """The sum of each row of whole numbers. Unsigned 64-bit sums wrap around."""
        return np.diff(np.insert(np.cumsum(self.values), 0, 0)[self.bounds])

    def take(self, rows: np.ndarray) -> Self:
        """The given rows, in the given order."""
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return type(self)(
            self.values[ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def first(self, count: int) -> Self:
        """The first rows, without a copy of their values."""
        return type(self)(self.values[: self.bounds[count]], self.bounds[: count + 1])

    def followed_by(self, parts: Iterable[Self]) -> Self:
        """These rows and those of all parts, which need not be in memory at the same time."""
        buffer, lengths = bytearray(), []
        for part in chain([self], parts):
            buffer += part.values.tobytes()
            lengths.append(part.lengths())
        values = np.frombuffer(buffer, self.values.dtype).reshape(
            -1, *self.values.shape[1:]
        )
        return type(self)(values, lengths_to_bounds(np.concatenate(lengths)))

    def ending_with(self, value: int) -> Self:
        """Every row with one more value at its end."""
        values = np.insert(self.values, self.bounds[1:], value)
        return type(self)(values, self.bounds + np.arange(len(self.bounds)))
