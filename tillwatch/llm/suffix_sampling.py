"""Sample a subset of a text's suffixes that is sufficient to find all of its long repeats.

Every window of the minimum repeat length selects the position whose next `prefix_len` bytes have
the smallest hash: its minimizer (Schleimer et al., 2003). Equal windows select the same offset, so
a window is repeated only if another sampled suffix has the same bytes before and after. About one
position in 170 is sampled at the default lengths.
"""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.ragged import Ragged, run_starts
from tillwatch.llm.tokens import GOLDEN_RATIO_64, sliding_uint64, mix64

_POSITION_MASK = np.uint64(2**32 - 1)


class Samples(NamedTuple):
    """Sampled suffixes. Positions are byte offsets from the start of the text in `row`."""

    row: np.ndarray
    lead_hash: np.ndarray
    position: np.ndarray
    # Inclusive range of start offsets of the windows that selected this suffix.
    first: np.ndarray
    last: np.ndarray
    # If greater than `last`, the text is periodic and those windows repeat up to this start offset.
    echoed_to: np.ndarray


def sample_suffixes(texts: Ragged, window_size: int, prefix_len: int) -> Samples:
    """Return the minimizers of all byte windows. Requires 8 <= `prefix_len` <= `window_size`."""
    data, offsets = texts
    n_windows = np.maximum(texts.lengths - window_size + 1, 0)
    if not n_windows.any():
        return Samples(*np.empty((len(Samples._fields), 0), np.int64))
    hashes = _hash_prefixes(data, prefix_len)
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = (
        _sliding_minimum(keys, window_size - prefix_len + 1) & _POSITION_MASK
    ).view(np.int64)
    segment_lengths = np.column_stack([n_windows, texts.lengths - n_windows]).ravel()
    crosses_texts = np.repeat(
        np.resize([False, True], len(segment_lengths)), segment_lengths
    )
    minimizers[crosses_texts[: len(minimizers)]] = -1

    edges = np.append(np.flatnonzero(run_starts(minimizers)), len(minimizers))
    valid_runs = np.flatnonzero(minimizers[edges[:-1]] >= 0)
    first = edges[valid_runs]
    last = edges[valid_runs + 1] - 1
    prefix_hashes = hashes[minimizers[first]].view(np.int64)
    unique_runs = np.flatnonzero(
        ~_find_periodic_duplicates(data, first, last, prefix_hashes, window_size)
    )
    periodic_last = last[np.append(unique_runs[1:], len(last)) - 1]
    row = np.searchsorted(offsets, first[unique_runs], "right") - 1
    positions = (
        minimizers[first[unique_runs]],
        first[unique_runs],
        last[unique_runs],
        periodic_last,
    )
    return Samples(
        row, prefix_hashes[unique_runs], *(pos - offsets[row] for pos in positions)
    )


def _hash_prefixes(data: np.ndarray, prefix_len: int) -> np.ndarray:
    hashes = sliding_uint64(data)[: len(data) - 7].copy()
    span = 8
    while span < prefix_len:
        step = min(span, prefix_len - span)
        head = hashes[:-step] * GOLDEN_RATIO_64
        head ^= head >> 29
        hashes, span = head + hashes[step:], span + step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _find_periodic_duplicates(
    data: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    prefix_hashes: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Flag samples whose windows equal the previous sample's, as in periodic text like `ababab`."""
    is_duplicate = ~run_starts(prefix_hashes, last - first)
    is_duplicate[1:] &= first[1:] == last[:-1] + 1
    for start, stop in np.flatnonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    ).reshape(-1, 2):
        low = first[start]
        high = last[stop - 1] + window_size
        period = last[start] - first[start] + 1
        mismatches = low + np.flatnonzero(
            data[low:high] != data[low - period : high - period]
        )
        n_before = np.searchsorted(
            mismatches, [first[start:stop], last[start:stop] + window_size]
        )
        is_duplicate[start:stop] = n_before[0] == n_before[1]
    return is_duplicate
