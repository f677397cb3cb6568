"""NumPy and Arrow utilities used by the operators inside Spark tasks.

A *ragged* array is a flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = None
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside any of the half-open intervals, which may overlap."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and wherever any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each totalling at most ``target_weight`` excluding its last row."""
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // target_weight)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(weights)])
    )


class Groups(NamedTuple):
    """Rows grouped by hash key. ``order`` holds the row indices, stably sorted by ascending key."""

    keys: np.ndarray
    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Groups":
        # Sorting values is three times as fast as argsort, so pack the row index into the low bits.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        order = (packed & index_mask).view(np.int64)
        keys = hashes[order]
        if (keys[1:] < keys[:-1]).any():
            full_key_order = np.argsort(keys, kind="stable")
            order = order[full_key_order]
            keys = keys[full_key_order]
        group_starts = np.flatnonzero(run_start_mask(keys))
        return cls(keys[group_starts], order, np.append(group_starts, len(keys)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def first_rows(self) -> np.ndarray:
        return self.order[self.offsets[:-1]]

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-row values into one value per group."""
        return ufunc.reduceat(values[self.order], self.offsets[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-group values to one value per row, in the original row order."""
        row_values = np.empty(len(self.order), values.dtype)
        row_values[self.order] = np.repeat(values, self.sizes)
        return row_values

    def labels(self) -> np.ndarray:
        """Return the group index of each row."""
        return self.spread(np.arange(len(self.keys)))


class HashSet:
    """Sorted hashes with a bitmap prefilter that rejects most non-members without a binary search."""

    def __init__(self, keys: np.ndarray):
        prefix_bits = len(keys).bit_length() + 4
        self.keys = keys
        self._shift = np.uint64(64 - prefix_bits)
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[keys >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``values`` and ``keys`` of every match."""
        candidates = np.flatnonzero(self._flags[(values >> self._shift).view(np.int64)])
        match_starts = np.searchsorted(self.keys, values[candidates])
        match_counts = (
            np.searchsorted(self.keys, values[candidates], "right") - match_starts
        )
        return np.repeat(candidates, match_counts), ranges(match_starts, match_counts)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as a binary column, avoiding per-element serialisation in Spark."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.asarray(offsets, np.int64) * (
        values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: ArrowColumn, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
