"""Vectorized multikey quicksort for substrings of a buffer. Each NumPy pass processes all unsorted partitions."""

from __future__ import annotations

import numpy as np

from catalogkit.llm.arrays import lengths_to_offsets

# A digit is the next 7 bytes of a string plus one byte for the remaining length, where 8 means more than 7.
DIGIT_BYTES = 7
CONTINUES = DIGIT_BYTES + 1

PADDING = 8


def _extract_digits(
    buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    words = np.ndarray(len(buffer) - PADDING + 1, ">u8", buffer, strides=(1,))
    masks = np.array(
        [2**64 - 256 ** (8 - min(n, DIGIT_BYTES)) for n in range(CONTINUES + 1)],
        np.uint64,
    )
    remaining = np.minimum(ends - starts, CONTINUES)
    return words[starts] & masks[remaining] | remaining.astype(np.uint64)


def multikey_quicksort(
    buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``buffer[start:end]`` within consecutive partitions of the given sizes.

    Returns the indices of the strings in sorted order and the sizes of the runs of equal strings. Each pass
    splits every partition three ways around a pivot digit, and only the equal part advances to its next digit,
    so no common prefix is read twice. The buffer must extend at least ``PADDING`` bytes past the last string.
    """
    order = np.empty(len(starts), np.int64)
    is_run_start = np.zeros(len(starts), bool)
    cursors = starts.copy()
    rng = np.random.default_rng(0)
    output_positions = indices = np.arange(len(starts))
    digits = _extract_digits(buffer, cursors, ends)
    sizes = sizes[sizes > 0]
    while len(indices):
        partition_starts = lengths_to_offsets(sizes)[:-1]
        pivots = np.sort(
            digits[
                partition_starts
                + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
            ],
            axis=0,
        )[1]
        item_pivots = np.repeat(pivots, sizes)
        is_equal = digits == item_pivots
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + is_equal
            + 2 * (digits > item_pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")

        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        is_sorted = sizes == 1
        is_sorted[1::3] |= pivots & 0xFF < CONTINUES
        is_sorted = is_sorted[sizes > 0]
        sizes = sizes[sizes > 0]
        is_run_start[output_positions[lengths_to_offsets(sizes)[:-1]]] = True
        is_final = np.repeat(is_sorted, sizes)
        order[output_positions[is_final]] = indices[permutation[is_final]]

        output_positions = output_positions[~is_final]
        permutation = permutation[~is_final]
        sizes = sizes[~is_sorted]
        indices = indices[permutation]
        digits = digits[permutation]
        equal_positions = np.flatnonzero(is_equal[permutation])
        equal_indices = indices[equal_positions]
        cursors[equal_indices] += DIGIT_BYTES
        digits[equal_positions] = _extract_digits(
            buffer, cursors[equal_indices], ends[equal_indices]
        )
    return order, np.diff(np.flatnonzero(is_run_start), append=len(order))
