"""Exact substring deduplication across documents using a distributed suffix sort.

A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs in a document with a smaller
doc_id. Suffixes are range-partitioned on sampled splitters, each bucket is sorted with multikey quicksort, and suffixes
that may have a duplicate in another partition are compared in a second pass. Matching compares bytes, not hashes.

Texts are read in full as UTF-8. Null is treated as empty, and texts shorter than ``min_length`` are unchanged. Repeats
within a single document are retained. Each input row produces one output row. Rows that share a doc_id are not
deduplicated against each other, and null ids sort last.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    length,
    lit,
    nullif,
    pmod,
    rand,
    shiftleft,
    substr,
    xxhash64,
)

from catalogkit.functions.text import string_or_empty
from catalogkit.llm.arrays import (
    binary_array,
    chunk_by_weight,
    flatten_with_offsets,
    lengths_to_offsets,
    with_memory_release,
    split_batches,
)
from catalogkit.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    LookupTable,
    with_doc_key,
)
from catalogkit.llm.shipping import SelfContainedBroadcast, limit_arrow_batch_size
from catalogkit.llm.suffix_bundles import (
    BLOCK_SCHEMA,
    SuffixBundler,
    RangePartitioner,
    partition_leads,
)
from catalogkit.llm.suffix_sort import multikey_quicksort
from catalogkit.scratch import spool, spool_result
from catalogkit.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    SHUFFLE_PARTITIONS,
    session_settings,
)

MIN_LENGTH = 50

# Target bytes of input text per bucket.
BUCKET_BYTES = 4 << 20

# These limits bound the sample size, and therefore driver memory usage.
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 32

# Per-task limits on buffered bundle bytes and on the number of destinations in one shuffle.
MAX_BUFFERED_BYTES = 48 << 20
MAX_FAN_OUT = 4_096

MAX_BATCH_TEXT_BYTES = 4 << 20

MATCHES_SCHEMA = "doc bigint, variant bigint, start int, length int, suffix binary"
RESULT_SCHEMA = "doc bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def build_range_partitioner(
    texts: DataFrame, bundling: SuffixBundler, bucket_bytes: int
) -> RangePartitioner:
    """Sample suffixes uniformly from all texts and use evenly spaced quantiles of their leads as splitters."""
    n_suffixes = greatest(length("text") - bundling.length + 1, lit(0))
    total_suffixes = texts.agg(F.sum(n_suffixes)).first()[0] or 1
    n_buckets = max(
        math.ceil(total_suffixes / bucket_bytes),
        int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )
    n_shards = math.ceil(n_buckets / MAX_RANGES)
    n_ranges = math.ceil(n_buckets / n_shards)

    n_samples = floor(
        n_suffixes * (n_ranges * SAMPLES_PER_RANGE / total_suffixes) + rand(0)
    ).cast("int")
    position = floor(rand(1) * n_suffixes).cast("int") + 1
    sample = (
        texts.withColumn("draws", array_repeat(lit(True), n_samples))
        .withColumn("draw", explode("draws"))
        .select(*DOC_KEY, substr("text", position, lit(bundling.length)).alias("text"))
        .toArrow()
    )
    sampled_leads = [
        bundling.leads(bundles)
        for batch in sample.to_batches()
        for bundles in bundling.bundles(batch)
    ]
    leads = np.concatenate(
        [np.zeros((0, bundling.lead_length), np.uint8), *sampled_leads]
    )
    leads = np.sort(leads.view(f"S{bundling.lead_length}").ravel())
    return RangePartitioner(
        leads[np.arange(1, n_ranges) * len(leads) // n_ranges] if len(leads) else leads,
        n_shards,
    )


def _buffer_bundles(
    bundling: SuffixBundler, chunks: Iterable[np.ndarray]
) -> Iterator[tuple[np.ndarray, bool]]:
    """Concatenate bundle arrays up to the memory limit, yielding (array, whether it holds the entire input).

    Chunks are appended to one buffer to avoid a second copy. A zeroed bundle pads the end for the sort to read into.
    """
    buffer, is_whole = bytearray(), True

    def pad_buffer() -> np.ndarray:
        buffer.extend(bytes(bundling.dtype.itemsize))
        return np.frombuffer(buffer, bundling.dtype)

    for chunk in chunks:
        if len(buffer) >= MAX_BUFFERED_BYTES:
            yield pad_buffer(), False
            buffer, is_whole = bytearray(), False
        buffer.extend(chunk.view(np.uint8).data)
    if buffer:
        yield pad_buffer(), is_whole


def _pack_blocks(
    bundling: SuffixBundler, buckets_per_route: int, chunks: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack bundles into blocks grouped by ``route``, a range of consecutive buckets."""
    schema = pa.schema(
        {
            "route": pa.int32(),
            "n_bundles": pa.int32(),
            "headers": pa.binary(),
            "texts": pa.binary(),
        }
    )

    def pack_buffer(padded: np.ndarray, _: bool) -> Iterator[pa.RecordBatch]:
        routes = padded["bucket"][:-1] // buckets_per_route
        rows = bundling.as_rows(padded)
        order = np.argsort(routes, kind="stable")
        route_groups = np.split(order, np.flatnonzero(np.diff(routes[order])) + 1)
        for group_slice in chunk_by_weight(
            np.array([len(indices) * padded.itemsize for indices in route_groups]),
            MAX_BATCH_TEXT_BYTES,
        ):
            blocks = [
                {
                    "route": routes[indices[0]],
                    **bundling.pack(bundling.from_rows(rows.take(indices, axis=0))),
                }
                for indices in route_groups[group_slice]
            ]
            yield pa.RecordBatch.from_pylist(blocks, schema)

    return chain.from_iterable(starmap(pack_buffer, _buffer_bundles(bundling, chunks)))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches, "texts", MAX_BATCH_TEXT_BYTES):
        yield from batch.to_pylist()


def _partition_by_bucket(
    texts: DataFrame, bundling: SuffixBundler, partitioner: RangePartitioner
) -> DataFrame:
    """Build and shuffle blocks of bundles so that each bucket's blocks are contiguous.

    A task writing to millions of buckets would emit one block per bundle. Above ``MAX_FAN_OUT`` buckets, the
    shuffle therefore runs in stages: bundles are routed to a range of buckets first, then repartitioned within it.
    """
    spark = texts.sparkSession
    partitioner_broadcast = SelfContainedBroadcast(spark, partitioner)
    n_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), math.ceil(partitioner.n_buckets / 16)
    )
    buckets_per_route = 1
    while partitioner.n_buckets > buckets_per_route * MAX_FAN_OUT:
        buckets_per_route *= MAX_FAN_OUT

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        local_partitioner = partitioner_broadcast.load()
        for batch in batches:
            for bundles in bundling.bundles(batch):
                local_partitioner.assign(bundles, bundling.leads(bundles))
                yield bundles

    def route_bundles(
        route_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_blocks(bundling, route_size, assign_buckets(batches))

    def reroute_bundles(
        route_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_blocks(
            bundling, route_size, map(bundling.unpack, _iter_blocks(batches))
        )

    blocks = texts.mapInArrow(
        with_memory_release(partial(route_bundles, buckets_per_route)), BLOCK_SCHEMA
    )
    while buckets_per_route > 1:
        tasks_per_route = math.ceil(n_tasks * buckets_per_route / partitioner.n_buckets)
        repartitioned = blocks.repartition(
            n_tasks, "route", pmod(xxhash64("headers"), lit(tasks_per_route))
        )
        buckets_per_route //= MAX_FAN_OUT
        next_stage = with_memory_release(partial(reroute_bundles, buckets_per_route))
        blocks = repartitioned.sortWithinPartitions("route").mapInArrow(
            next_stage, BLOCK_SCHEMA
        )
    return blocks.repartitionById(n_tasks, col("route") % n_tasks).sortWithinPartitions(
        "route"
    )


def _build_match_batch(
    bundles: np.ndarray, indices: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Build match rows for the spans starting ``offsets`` bytes into the bundles at ``indices``."""
    return pa.record_batch(
        {
            "doc": bundles["doc"][indices],
            "variant": bundles["variant"][indices],
            "start": (bundles["start"][indices] + offsets).astype(np.int32),
            "length": lengths.astype(np.int32),
            "suffix": pa.nulls(len(indices), pa.binary()),
        }
    )


def _sort_bucket(
    bundling: SuffixBundler, padded: np.ndarray, is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicates, plus unresolved rows (with ``suffix`` set) whose lead may span partitions.

    Suffixes are ordered by lead, then lead offset, then bytes. Sorting stops early for leads that occur in only
    one document, and identical bundles are matched without comparing their individual suffixes.
    """
    bundles = padded[:-1]
    buffer = padded.view(np.uint8)
    doc_ids = bundles["doc"].copy()
    text_starts = bundling.text_starts(bundles)
    lead_offsets = bundles["lead_offset"].astype(np.int64)
    n_suffixes = bundles["n_suffixes"].astype(np.int64)
    needs_global_check = bundles["straddles"] | (not is_whole)
    lead_starts = text_starts + lead_offsets
    lead_rank = np.empty(len(bundles), np.int64)
    lead_order, sizes = multikey_quicksort(
        buffer,
        lead_starts,
        lead_starts + bundling.lead_length,
        np.array([len(bundles)]),
    )
    lead_rank[lead_order] = np.repeat(np.arange(len(sizes)), sizes)

    def reduce_doc_ids(
        reducer: np.ufunc, indices: np.ndarray, run_sizes: np.ndarray
    ) -> np.ndarray:
        return reducer.reduceat(doc_ids[indices], lengths_to_offsets(run_sizes)[:-1])

    def flag_duplicates(
        indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the strings that also occur under a smaller doc id. Input must be sorted by lead."""
        n_per_lead = np.diff(
            np.flatnonzero(np.diff(lead_rank[indices], prepend=-1)), append=len(indices)
        )
        is_shared = reduce_doc_ids(np.minimum, indices, n_per_lead) < reduce_doc_ids(
            np.maximum, indices, n_per_lead
        )
        shared = np.flatnonzero(np.repeat(is_shared, n_per_lead))
        order, run_sizes = multikey_quicksort(
            buffer, starts[shared], ends[shared], n_per_lead[is_shared]
        )
        sorted_indices = indices[shared[order]]
        mask = np.zeros(len(indices), bool)
        mask[shared[order]] = doc_ids[sorted_indices] > np.repeat(
            reduce_doc_ids(np.minimum, sorted_indices, run_sizes), run_sizes
        )
        return mask

    lengths = n_suffixes + bundling.length - 1
    candidates = lead_order[
        np.repeat(sizes > 1, sizes) | needs_global_check[lead_order]
    ]
    is_duplicate_bundle = flag_duplicates(
        candidates,
        text_starts[candidates],
        text_starts[candidates] + lengths[candidates],
    )
    duplicates = candidates[is_duplicate_bundle]
    candidates = candidates[~is_duplicate_bundle]
    yield _build_match_batch(
        bundles, duplicates, np.zeros_like(duplicates), lengths[duplicates]
    )

    is_duplicate_suffix = np.zeros((len(candidates), bundling.n_offsets + 1), np.int8)
    for offset in range(bundling.n_offsets):
        suffix_offsets = lead_offsets[candidates] - offset
        rows = np.flatnonzero(
            (suffix_offsets >= 0) & (suffix_offsets < n_suffixes[candidates])
        )
        selected = candidates[rows]
        suffix_offsets = suffix_offsets[rows]
        starts = text_starts[selected] + suffix_offsets
        is_duplicate_suffix[rows, suffix_offsets] = is_match = flag_duplicates(
            selected, starts, starts + bundling.length
        )
        if (is_unresolved := needs_global_check[selected] & ~is_match).any():
            suffixes = sliding_window_view(buffer, bundling.length)[
                starts[is_unresolved]
            ]
            suffix_lengths = np.full(len(suffixes), bundling.length)
            batch = _build_match_batch(
                bundles,
                selected[is_unresolved],
                suffix_offsets[is_unresolved],
                suffix_lengths,
            ).drop_columns("suffix")
            yield batch.append_column(
                "suffix",
                binary_array(suffixes.ravel(), lengths_to_offsets(suffix_lengths)),
            )
    rows, bounds = np.nonzero(np.diff(is_duplicate_suffix, prepend=np.int8(0)))
    yield _build_match_batch(
        bundles,
        candidates[rows[::2]],
        bounds[::2],
        bounds[1::2] - bounds[::2] + bundling.length - 1,
    )


def _parts(
    bundling: SuffixBundler, blocks: Iterator[dict]
) -> Iterator[tuple[np.ndarray, bool]]:
    """Split a bucket to fit in memory, yielding (part, whether it holds all the bucket's bundles for its leads).

    If the compressed blocks fit in memory, they are unpacked once per part and hash-partitioned by lead. Otherwise
    they are split in arrival order, so all their suffixes need the cross-partition comparison.
    """
    buffered, n_bytes = [], 0
    for block in blocks:
        buffered.append(block)
        n_bytes += len(block["headers"]) + len(block["texts"])
        if n_bytes > MAX_BUFFERED_BYTES:
            yield from _buffer_bundles(
                bundling, map(bundling.unpack, chain(buffered, blocks))
            )
            return
    load_factor = (
        sum(block["n_bundles"] for block in buffered)
        * bundling.dtype.itemsize
        / MAX_BUFFERED_BYTES
    )
    if load_factor <= 1:
        yield from _buffer_bundles(
            bundling, (bundling.unpack(buffered.pop()) for _ in range(len(buffered)))
        )
        return
    n_parts = math.ceil(2 * load_factor)
    for part in range(n_parts):
        chunks = map(bundling.unpack, buffered)
        yield from _buffer_bundles(
            bundling,
            (
                chunk[partition_leads(bundling.leads(chunk), n_parts) == part]
                for chunk in chunks
            ),
        )


def _sort_buckets(
    bundling: SuffixBundler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, blocks in groupby(_iter_blocks(batches), itemgetter("route")):
        yield from chain.from_iterable(
            starmap(partial(_sort_bucket, bundling), _parts(bundling, blocks))
        )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's overlapping or adjacent ``repeats`` into sorted spans."""
    for batch in batches:
        repeats, offsets = flatten_with_offsets(batch["repeats"])
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        starts = (rows << 32) + (repeats >> 32)
        starts, ends = np.sort(starts), np.sort(starts + (repeats & 0xFFFF_FFFF))
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        spans = ((starts & 0xFFFF_FFFF) << 32) + (ends - starts)
        merged = pa.ListArray.from_arrays(
            np.searchsorted(rows[is_span_start], np.arange(len(batch) + 1)), spans
        )
        yield batch.drop_columns("repeats").append_column("repeats", merged)


def _find_repeated_spans(
    texts: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Return the merged, sorted ``repeats`` of each document with duplicates, encoded as start << 32 | length."""
    bundling = SuffixBundler(min_length)
    buckets = _partition_by_bucket(
        texts, bundling, build_range_partitioner(texts, bundling, bucket_bytes)
    )
    sort_buckets = with_memory_release(partial(_sort_buckets, bundling))
    # The shuffled bundles are by far the largest intermediate result and are unused once matches are materialized.
    with session_settings(texts.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        matches = spool(
            buckets.mapInArrow(sort_buckets, MATCHES_SCHEMA), compression="zstd"
        )
    # Each bucket emits only its smallest doc id per suffix, which keeps these window partitions small.
    cross_partition_matches = (
        matches.filter("suffix is not null")
        .withColumn("first_doc", F.min("doc").over(Window.partitionBy("suffix")))
        .filter("doc > first_doc")
        .drop("first_doc")
    )
    return (
        matches.filter("suffix is null")
        .unionByName(cross_partition_matches)
        .groupBy(*DOC_KEY)
        .agg(
            collect_set(
                shiftleft(col("start").cast("bigint"), 32) + col("length")
            ).alias("repeats")
        )
        .mapInArrow(
            with_memory_release(_merge_spans),
            "doc bigint, variant bigint, repeats array<bigint>",
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each row's duplicate spans from its text."""
    for batch in split_batches(batches, "text", MAX_BATCH_TEXT_BYTES):
        (data, offsets), (repeats, repeat_offsets) = flatten_with_offsets(
            batch["text"]
        ), flatten_with_offsets(batch["repeats"])
        rows = np.repeat(np.arange(len(batch)), np.diff(repeat_offsets))
        starts = offsets[rows] + (repeats >> 32)
        ends = starts + (repeats & 0xFFFF_FFFF)

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deduplicate passages, returning doc_id, n_bytes, removed byte ``spans`` (start, end) and ``kept`` bytes per row.

    A span may begin or end inside a multi-byte character, so ``kept`` is binary. The result is materialized.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = with_doc_key(docs).select(
        *DOC_KEY, string_or_empty("row.text").cast("binary").alias("text")
    )

    def build_result() -> DataFrame:
        texts_with_spans = LookupTable(
            _find_repeated_spans(texts, min_length, bucket_bytes)
        ).join_to(texts, DOC_KEY, "left")
        return (
            texts_with_spans.select(
                "doc", "text", coalesce("repeats", array()).alias("repeats")
            )
            .mapInArrow(with_memory_release(_remove_spans), RESULT_SCHEMA)
            .select(
                nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
                "n_bytes",
                "spans",
                "kept",
            )
        )

    with limit_arrow_batch_size(docs.sparkSession):
        return spool_result(docs.sparkSession, build_result)
