"""Sort one bucket of suffixes and use the sorted order to find repeated windows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwatch.llm.ragged import Ragged, run_sizes, run_starts


class Windows(NamedTuple):
    """Comparison results for a bucket's windows that start `back` bytes before their suffix."""

    back: int
    # Rows whose window has a duplicate in the bucket.
    repeated: np.ndarray
    # One row per distinct window, and a mask of those tied with the bucket's first or last suffix.
    distinct: np.ndarray
    at_boundary: np.ndarray


def to_padded_matrix(strings: Ragged, width: int) -> np.ndarray:
    """Return byte strings as matrix rows, zero-padded to a multiple of 8 bytes."""
    matrix = np.zeros((len(strings.lengths), width // 8 * 8 + 8), np.uint8)
    matrix[np.arange(matrix.shape[1]) < strings.lengths[:, None]] = strings.values
    return matrix


def multikey_quicksort(matrix: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows from `to_padded_matrix` (Bentley and Sedgewick, 1997).

    Each step splits all unsorted partitions three ways on their pivot's next eight bytes. Only
    rows equal to the pivot advance to the following bytes, so a common prefix is read once.
    """
    keys = matrix.view(">u8")
    order = np.arange(len(keys))
    slots = order.copy()
    partition = np.zeros_like(order)
    depth = np.zeros_like(order)
    while len(slots):
        is_start = run_starts(partition)
        starts = np.flatnonzero(is_start)
        partition = np.cumsum(is_start) - 1
        midpoints = starts + np.diff(starts, append=len(slots)) // 2
        key = keys[order[slots], depth].astype(np.uint64)
        pivot = key[midpoints][partition]
        partition = 3 * partition + (key >= pivot) + (key > pivot)
        depth += key == pivot
        sort_idx = np.argsort(partition, kind="stable")
        order[slots], partition, depth = (
            order[slots[sort_idx]],
            partition[sort_idx],
            depth[sort_idx],
        )
        is_active = (run_sizes(partition) > 1) & (depth < keys.shape[1])
        slots = slots[is_active]
        partition = partition[is_active]
        depth = depth[is_active]
    return order


def find_equal_windows(
    suffixes: np.ndarray,
    left_contexts: np.ndarray,
    least: np.ndarray,
    most: np.ndarray,
    window_size: int,
) -> Iterator[Windows]:
    """Compare windows of `window_size` bytes that start `least` to `most` bytes before a suffix.

    `left_contexts` holds the bytes before each suffix, reversed. Sorting makes rows with a common
    prefix adjacent, so two windows are equal if they share both a suffix run and a context run.
    """
    forward = _compute_ranks_and_lcp(suffixes)
    backward = _compute_ranks_and_lcp(left_contexts)
    for lookback in range(least.min(), most.max() + 1):
        rows = np.flatnonzero((least <= lookback) & (lookback <= most))
        suffix_runs, last_run = _find_prefix_runs(
            *forward, window_size - lookback, rows
        )
        group_ids = (
            suffix_runs * len(suffixes)
            + _find_prefix_runs(*backward, lookback, rows)[0]
        )
        order = np.argsort(group_ids)
        unique_idx = order[run_starts(group_ids[order])]
        at_boundary = (suffix_runs[unique_idx] == 0) | (
            suffix_runs[unique_idx] == last_run
        )
        yield Windows(
            lookback,
            rows[order[run_sizes(group_ids[order]) > 1]],
            rows[unique_idx],
            at_boundary,
        )


def _compute_ranks_and_lcp(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rank and, by rank, its longest common prefix length with the prior row."""
    order = multikey_quicksort(matrix)
    sorted_rows = matrix[order]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    mismatches[:, -1] = True
    return ranks, np.append(matrix.shape[1], mismatches.argmax(axis=1))


def _find_prefix_runs(
    ranks: np.ndarray, lcp: np.ndarray, prefix_len: int, rows: np.ndarray
) -> tuple[np.ndarray, int]:
    """Group by the first `prefix_len` bytes; return the run ids of `rows` and the last run id."""
    run_ids = np.cumsum(lcp < prefix_len)
    return run_ids[ranks[rows]], run_ids[-1]
