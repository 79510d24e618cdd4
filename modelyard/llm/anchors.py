"""Select a content-defined anchor position in each sliding window of bytes (winnowing).

The anchor is the start of the window's minimizer: the seed (k-gram) with the smallest hash, leftmost
on ties (Schleimer et al., 2003). Identical windows therefore have the same seed at the same offset
regardless of their position, and long runs of adjacent windows share one anchor.
"""

from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_number_view,
    concat_ranges,
    run_starts,
)

# Process windows in slices small enough for their hashes to fit in the CPU cache.
_SLICE_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, position, first and last window, and seed hash."""

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Find the anchors of all ``window_size``-byte windows that do not cross a text boundary."""
    seed_bytes = 1 << max(window_size.bit_length() - 2, 0)
    uint64_view = sliding_number_view(data, "<u8", window_size)
    mask = np.uint64(256 ** min(seed_bytes, 8) - 1)
    minimizers = np.empty(len(data), np.int64)
    for start in range(0, len(data), _SLICE_SIZE):
        end = min(start + _SLICE_SIZE, len(data))
        grams = uint64_view[start : end + window_size - min(seed_bytes, 8)] & mask
        minimizers[start:end] = start + _find_minimizers(
            grams, seed_bytes, window_size - seed_bytes + 1
        )
    n_partial_windows = np.minimum(np.diff(offsets), window_size - 1)
    minimizers[concat_ranges(offsets[1:] - n_partial_windows, n_partial_windows)] = -1
    bounds = np.append(run_starts(minimizers), len(data))
    is_valid = minimizers[bounds[:-1]] >= 0
    first_window = bounds[:-1][is_valid]
    last_window = bounds[1:][is_valid] - 1
    seed_hashes = np.zeros(len(first_window), np.uint64)
    for byte_offset in range(0, seed_bytes, 8):
        seed_hashes = mix64(
            seed_hashes + (uint64_view[minimizers[first_window] + byte_offset] & mask)
        )
    text_indices = np.searchsorted(offsets, first_window, "right") - 1
    return Anchors(
        text_indices,
        minimizers[first_window],
        first_window,
        last_window,
        seed_hashes.view(np.int64),
    )


def _find_minimizers(grams: np.ndarray, seed_bytes: int, n_seeds: int) -> np.ndarray:
    """Return the position of the minimum hash in each window of ``n_seeds`` seeds.

    Both the hashing and the sliding minimum double their span on each iteration.
    """
    hashes, span = grams * GOLDEN_RATIO_64, 8
    while span < seed_bytes:
        hashes = (hashes[:-span] ^ (hashes[:-span] >> 29)) * GOLDEN_RATIO_64 + hashes[
            span:
        ]
        span *= 2
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < n_seeds:
        step = min(span, n_seeds - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)
