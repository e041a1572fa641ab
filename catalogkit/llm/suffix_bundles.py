"""Compact encoding for shuffling all suffixes of a corpus.

Only the first ``length`` bytes of a suffix are compared. Its *lead* is the minimizer of those bytes: the shorter,
fixed-length substring with the smallest hash. The lead depends only on those bytes, so equal suffixes have equal leads
at equal offsets, and it can be the first part of the sort key. Adjacent suffixes usually share a lead and are shuffled
as one *bundle* that stores their bytes once: about four bytes per suffix, instead of ``length`` plus a position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from catalogkit.llm.arrays import flatten_with_offsets

MAX_BATCH_SUFFIXES = 1 << 17

# Odd constants with well-mixed bits, derived from the golden ratio.
HASH_MULTIPLIER_32 = 0x9E3779B1
HASH_MULTIPLIER_64 = 0x9E3779B97F4A7C15

HEADER = [
    ("doc", "i8"),
    ("variant", "i8"),
    ("start", "i4"),
    ("bucket", "i4"),
    ("n_suffixes", "i2"),
    ("lead_offset", "i2"),
    ("straddles", "?"),
]
HEADER_BYTES = np.dtype(HEADER).itemsize

BLOCK_SCHEMA = "route int, n_bundles int, headers binary, texts binary"


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log(width)) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


@dataclass(frozen=True)
class SuffixBundler:
    """Builds and serializes bundles of suffixes that are compared on their first ``length`` bytes."""

    length: int

    @property
    def n_offsets(self) -> int:
        """Number of possible lead offsets, which is also the maximum number of suffixes per bundle."""
        return min(self.length * 3 // 5, 255) + 1

    @property
    def lead_length(self) -> int:
        return self.length - self.n_offsets + 1

    @property
    def width(self) -> int:
        return self.length + self.n_offsets - 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype([*HEADER, ("text", "u1", (self.width,))])

    def _lead_positions(self, data: np.ndarray) -> np.ndarray:
        """Return the lead position for each suffix of at least ``length`` bytes, taking the leftmost on ties."""
        hashes = _sliding_reduce(
            data.astype(np.uint32),
            self.lead_length,
            lambda a, b, n: a * pow(HASH_MULTIPLIER_32, n, 2**32) + b,
        )
        sort_keys = ((hashes ^ hashes >> 15) * HASH_MULTIPLIER_32).astype(
            np.int64
        ) << 31 | np.arange(len(hashes))
        return (
            _sliding_reduce(sort_keys, self.n_offsets, lambda a, b, _: np.minimum(a, b))
            & 0x7FFF_FFFF
        )

    def bundles(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield bundles for (doc, variant, text) rows in bounded chunks, regardless of text length."""
        data, offsets = flatten_with_offsets(batch["text"])
        doc_ids = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        tail_starts = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries = np.append(np.column_stack([offsets[:-1], tail_starts]), len(data))
        is_too_short = np.tile([False, True], len(batch))
        for base in range(0, len(data) - self.length + 1, MAX_BATCH_SUFFIXES):
            chunk = data[base : base + MAX_BATCH_SUFFIXES + self.length - 1]
            leads = self._lead_positions(chunk)
            leads[
                np.repeat(
                    is_too_short, np.diff(np.clip(boundaries - base, 0, len(leads)))
                )
            ] = -1
            starts = np.flatnonzero(np.concatenate([[True], leads[1:] != leads[:-1]]))
            n_suffixes = np.diff(starts, append=len(leads))
            is_valid = leads[starts] >= 0
            starts = starts[is_valid]
            rows = np.searchsorted(offsets, base + starts, "right") - 1

            records = np.zeros(len(starts), self.dtype)
            records["doc"], records["variant"], records["start"] = (
                doc_ids[rows],
                variants[rows],
                base + starts - offsets[rows],
            )
            records["n_suffixes"], records["lead_offset"] = (
                n_suffixes[is_valid],
                leads[starts] - starts,
            )
            records["text"] = sliding_window_view(
                np.pad(chunk, (0, self.width)), self.width
            )[starts]
            if len(records):
                yield records

    def text_starts(self, bundles: np.ndarray) -> np.ndarray:
        """Return the byte offset of each bundle's text within the array."""
        return np.arange(len(bundles)) * self.dtype.itemsize + HEADER_BYTES

    def leads(self, bundles: np.ndarray) -> np.ndarray:
        """Return the leads as a byte matrix with one row per bundle."""
        windows = sliding_window_view(bundles.view(np.uint8), self.lead_length)
        return windows[self.text_starts(bundles) + bundles["lead_offset"]]

    def as_rows(self, bundles: np.ndarray) -> np.ndarray:
        """Return a byte matrix view of the bundles, which NumPy copies much faster than structured records."""
        return bundles.view(np.uint8).reshape(len(bundles), self.dtype.itemsize)

    def from_rows(self, rows: np.ndarray) -> np.ndarray:
        return rows.view(self.dtype).ravel()

    def _is_text(self, bundles: np.ndarray) -> np.ndarray:
        masks_by_count = (
            np.arange(self.width) < np.arange(self.length - 1, self.width + 1)[:, None]
        )
        return masks_by_count.take(bundles["n_suffixes"], axis=0)

    def pack(self, bundles: np.ndarray) -> dict[str, int | bytes]:
        """Compress bundles into a block of byte-transposed headers and concatenated texts."""
        return {
            "n_bundles": len(bundles),
            "headers": pa.compress(
                self.as_rows(bundles)[:, :HEADER_BYTES].T.tobytes(),
                "zstd",
                asbytes=True,
            ),
            "texts": pa.compress(
                bundles["text"][self._is_text(bundles)], "zstd", asbytes=True
            ),
        }

    def unpack(self, block: dict) -> np.ndarray:
        bundles = np.zeros(block["n_bundles"], self.dtype)
        headers = pa.decompress(block["headers"], len(bundles) * HEADER_BYTES, "zstd")
        self.as_rows(bundles)[:, :HEADER_BYTES] = (
            np.frombuffer(headers, np.uint8).reshape(HEADER_BYTES, -1).T
        )
        is_text = self._is_text(bundles)
        texts = pa.decompress(block["texts"], np.count_nonzero(is_text), "zstd")
        bundles["text"][is_text] = np.frombuffer(texts, np.uint8)
        return bundles


def _hash_partition(values: np.ndarray, n_partitions: np.ndarray | int) -> np.ndarray:
    return (values.astype(np.uint64) * HASH_MULTIPLIER_64 >> 33).astype(
        np.int64
    ) % n_partitions


def partition_leads(leads: np.ndarray, n_partitions: int, seed: int = 1) -> np.ndarray:
    """Hash each lead to a partition id. Equal leads share a partition; different seeds hash independently."""
    return _hash_partition(
        leads
        @ np.cumprod(np.full(leads.shape[1], HASH_MULTIPLIER_64 + 2 * seed, np.uint64)),
        n_partitions,
    )


@dataclass(frozen=True)
class RangePartitioner:
    """Range-partitions suffixes on sorted splitter leads, then hashes each range by lead into ``n_shards`` buckets.

    Multiple shards are used only when one splitter per bucket would be too many to broadcast to every task.
    """

    leads: np.ndarray
    n_shards: int

    @property
    def n_buckets(self) -> int:
        return (len(self.leads) + 1) * self.n_shards

    def assign(self, bundles: np.ndarray, leads: np.ndarray) -> None:
        """Set each bundle's ``bucket`` and ``straddles`` fields in place.

        A lead equal to a splitter straddles that boundary, so its bundles are salted across the buckets on both
        sides. A hot lead appears as many consecutive splitters and gets proportionally more buckets, limiting skew.
        """
        keys = leads.view(f"S{leads.shape[1]}").ravel()
        first_range = np.searchsorted(self.leads, keys, "left")
        last_range = np.searchsorted(self.leads, keys, "right")
        salt = _hash_partition(
            bundles["doc"] * HASH_MULTIPLIER_32 + bundles["start"],
            (last_range - first_range + 1) * self.n_shards,
        )
        shard = (
            partition_leads(leads, self.n_shards, seed=0) if self.n_shards > 1 else 0
        )
        bundles["straddles"] = last_range > first_range
        bundles["bucket"] = first_range * self.n_shards + np.where(
            last_range > first_range, salt, shard
        )
