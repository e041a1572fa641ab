"""Executor-side helpers for converting between Arrow and NumPy in bounded-size chunks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks with less input than this retain too little memory to justify garbage collection.
MIN_BYTES_TO_RELEASE = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous segments to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_with_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes of a string or binary array, or values of a list array, and the row offsets."""
    offsets = _offsets(column)
    if pa.types.is_nested(column.type):
        values = column.values.to_numpy(zero_copy_only=False)
    else:
        values = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def _offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, np.int64)
    is_large = column.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(column.type)
    raw_offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    return raw_offsets[column.offset :].astype(np.int64)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of ``flatten_with_offsets`` for bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks whose total weight, excluding the last item, is below ``limit``."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(weights)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about ``limit`` bytes or elements in ``column``."""
    for batch in batches:
        for row_slice in chunk_by_weight(np.diff(_offsets(batch[column])), limit):
            yield batch[row_slice]


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a function over Arrow batches to release unused memory to the OS when it finishes.

    Python workers are reused across tasks, so their allocators would hold peak memory while later JVM stages need it.
    """

    def wrapper(batches: Iterator) -> Iterator:
        n_bytes = 0

        def track_input_bytes() -> Iterator:
            nonlocal n_bytes
            for batch in batches:
                n_bytes += batch.nbytes
                yield batch

        yield from func(track_input_bytes())
        if n_bytes >= MIN_BYTES_TO_RELEASE:
            gc.collect()
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return wrapper
