"""Ragged arrays: variable-length rows, such as words per document, stored flat for vectorised NumPy operations."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split `values` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: np.dtype | str) -> Self:
        """View each element of an Arrow binary or string array as a row of `dtype` values."""
        array = array.cast(pa.large_binary())
        _, byte_offsets, data = array.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, arrays: list[Self]) -> Self:
        """Stack ragged arrays vertically, preserving row order."""
        values, lengths = zip(*[(array.values, array.lengths) for array in arrays])
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_index: int) -> np.ndarray:
        return self.values[self.offsets[row_index] : self.offsets[row_index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the given values and the same offsets."""
        return type(self)(values, self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which must align with `self.values`, per row. For booleans, count the true values."""
        totals = np.zeros(
            (len(self), *values.shape[1:]),
            np.int64 if values.dtype == bool else values.dtype,
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def keep(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving all rows."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        shifts = self.offsets[row_indices] - (np.cumsum(lengths) - lengths)
        return self.of_lengths(
            self.values[np.repeat(shifts, lengths) + np.arange(lengths.sum())], lengths
        )

    def expand(self, lookup_table: Self) -> Self:
        """Replace each value with the contents of the `lookup_table` row at that index."""
        expanded = lookup_table.take(self.values)
        return type(self)(expanded.values, expanded.offsets[self.offsets])

    def followed_by(self, other: Self) -> Self:
        """Concatenate each row with the corresponding row of `other`."""
        interleaved = self.stack([self, other]).take(
            np.arange(2 * len(self)).reshape(2, -1).T.ravel()
        )
        return type(self)(interleaved.values, interleaved.offsets[::2])

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
