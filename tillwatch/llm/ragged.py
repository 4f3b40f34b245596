"""Ragged arrays backed by flat NumPy buffers, with conversions to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array where row `n` is `values[offsets[n]:offsets[n + 1]]`. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.append(run_starts(values), False)
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            values[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary column."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_strings(self) -> list[str]:
        """Decode each row as UTF-8, using replacement characters for invalid bytes."""
        return [
            row.decode(errors="replace") for row in self.to_binary().to_numpy(False)
        ]


def from_bytes(column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8) -> Ragged:
    """Read a string or binary column as a ragged array of `dtype`. Nulls become empty rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return Ragged(np.empty(0, dtype), np.zeros(1, np.int64))
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def from_matrix(matrix: np.ndarray) -> Ragged:
    """Convert a 2D array to a ragged array with equal-length rows."""
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first entry and each entry that differs from the previous in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_sizes(*keys: np.ndarray) -> np.ndarray:
    """Return, for each entry, the length of the run of equal keys that contains it."""
    sizes = np.diff(np.flatnonzero(run_starts(*keys)), append=len(keys[0]))
    return np.repeat(sizes, sizes)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals into sorted, disjoint intervals."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]


def iter_blocks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose weight exceeds `limit` by at most the last row's."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )
