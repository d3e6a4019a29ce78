"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """Read a string or binary column as rows of `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> Ragged:
        """Build a ragged array from a list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), lengths_to_bounds(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one integer weight per value."""
        return np.diff(lengths_to_bounds(weights)[self.bounds])

    def take(self, rows: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        lengths = self.lengths.take(rows)
        return Ragged(
            self.values.take(concat_ranges(self.bounds.take(rows), lengths)),
            lengths_to_bounds(lengths),
        )

    def padded(self, value: int, counts: np.ndarray | int = 1) -> Ragged:
        """Return the rows with `counts` copies of `value` appended to each."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], counts), value)
        return Ragged(values, lengths_to_bounds(self.lengths + counts))

    def window_starts(self, width: int) -> Ragged:
        """Return the start offsets in `values` of each row's sliding windows of size `width`."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(
            concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)
        )

    def to_bytes(self) -> pa.Array:
        """Convert the rows to an Arrow binary column without copying the values."""
        offsets = self.bounds * self.values.itemsize
        data = self.values.view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def lists_by_row(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Group values into a list column of `n_rows` rows. `row_indices` must be ascending."""
    bounds = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
