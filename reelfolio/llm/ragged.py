"""NumPy operations on ragged arrays in Arrow's list layout: flat values plus offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: their cumulative sum with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)`."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. The values may be the rows of a matrix."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), offsets_from_sizes(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of each numeric list as an Arrow binary value."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0] if offsets[0] else offsets


def gather_lists(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the lists at `indices` and concatenate them per group, as given by `group_offsets`."""
    data, byte_offsets = from_binary(as_binary(values, offsets).take(indices))
    return data.view(values.dtype), byte_offsets[group_offsets] // values.itemsize


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """Count each (row, column) pair. Columns must be below 2**32 and come out sorted per row."""
        keys = np.sort(rows.astype(np.int64) << 32 | columns.astype(np.int64))
        starts = np.flatnonzero(run_starts(keys))
        offsets = np.searchsorted(keys[starts] >> 32, np.arange(n_rows + 1))
        return cls(
            offsets, keys[starts] & 0xFFFFFFFF, np.diff(starts, append=len(keys))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        positions = concatenate_ranges(self.offsets[indices], sizes)
        return SparseRows(
            offsets_from_sizes(sizes), self.columns[positions], self.values[positions]
        )

    def with_columns(self, column_mask: np.ndarray) -> SparseRows:
        """Select columns by boolean mask and reindex them from zero."""
        entry_mask = column_mask[self.columns]
        columns = offsets_from_sizes(column_mask)[self.columns[entry_mask]]
        return SparseRows(
            offsets_from_sizes(entry_mask)[self.offsets],
            columns,
            self.values[entry_mask],
        )

    def extended(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with entries appended to each row, from dense column and value matrices."""
        width = columns.shape[1]
        row_ends = np.repeat(self.offsets[1:], width)
        return SparseRows(
            self.offsets + width * np.arange(len(self.offsets)),
            np.insert(self.columns, row_ends, columns.ravel()),
            np.insert(self.values, row_ends, values.ravel()),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return segment_sums(weights[self.columns] * self.values, self.offsets)

    def transposed_dot(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        weighted_values = np.repeat(weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, weighted_values, n_columns)
