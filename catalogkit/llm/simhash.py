"""Near-duplicate detection using SimHash fingerprints of word shingles.

Null and empty texts have no words, so they get fingerprint zero, which is matched like any other. Texts are processed
in full. Every row counts as a document, even if its doc_id is duplicated or null; null ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    greatest,
    lit,
    lower,
    lpad,
    nullif,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from catalogkit.llm.arrays import (
    flatten_with_offsets,
    with_memory_release,
    split_batches,
)
from catalogkit.llm.covering import choose_codes, find_spanning_edges
from catalogkit.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    NON_WHITESPACE_PATTERN,
    LookupTable,
    ascii_lower,
    find_all,
    with_doc_key,
    drop_duplicate_rows,
)
from catalogkit.llm.shipping import limit_arrow_batch_size
from catalogkit.operators.components import connected_components
from catalogkit.operators.joins import lookup_join, with_group_aggregates
from catalogkit.scratch import spool, spool_result

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

MAX_BATCH_HASHES = 50_000


def _shingle_hashes(words: Column, shingle_size: int) -> Column:
    """Return the XXH64 of each shingle, including duplicates. A text shorter than ``shingle_size`` is one shingle."""
    starts = sequence(lit(1), greatest(size(words) - shingle_size + 1, lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(array_join(F.slice(words, start, shingle_size), " ")),
    )
    return when(size(words) > 0, hashes).otherwise(array())


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each row's hashes. Bits b and b + 32 are counted in a single sum."""
    has_hashes = np.diff(offsets) > 0
    starts = offsets[:-1][has_hashes]
    threshold = np.diff(offsets)[has_hashes] // 2
    majority = np.zeros(len(starts), np.int64)
    for bit in range(32):
        bit_counts = np.add.reduceat(hashes >> bit & 0x1_0000_0001, starts)
        majority |= (
            (bit_counts & 0xFFFF_FFFF > threshold)
            | (bit_counts >> 32 > threshold).astype(np.int64) << 32
        ) << bit
    result = np.zeros(len(has_hashes), np.int64)
    result[has_hashes] = majority
    return result


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            _majority_bits(*flatten_with_offsets(chunk["hashes"]))
            for chunk in split_batches([batch], "hashes", MAX_BATCH_HASHES)
        ]
        yield batch.select(DOC_KEY).append_column(
            "fingerprint", pa.array(np.concatenate(parts))
        )


def compute_fingerprints(
    keyed_df: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute and materialize the key and signed 64-bit ``fingerprint`` of each row from ``with_doc_key``."""
    words_df = keyed_df.select(
        *DOC_KEY,
        find_all(ascii_lower("row.text"), NON_WHITESPACE_PATTERN).alias("words"),
    )
    hashes_df = words_df.select(
        *DOC_KEY, _shingle_hashes(col("words"), shingle_size).alias("hashes")
    )
    with limit_arrow_batch_size(keyed_df.sparkSession):
        return spool(
            hashes_df.mapInArrow(
                with_memory_release(_fingerprint_batches),
                "doc bigint, variant bigint, fingerprint bigint",
            )
        )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to its ``leader``, the smallest document key in its connected component."""

    def build() -> DataFrame:
        distinct_df = spool(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY)).alias("first")
            )
        )
        edges_df = find_spanning_edges(
            distinct_df, max_distance, choose_codes(max_distance, distinct_df.count())
        )
        components_df = connected_components(edges_df).toDF("fingerprint", "component")
        joined_df = lookup_join(distinct_df, components_df, ["fingerprint"], "left")
        connected_df = joined_df.filter("component is not null")
        connected_df = with_group_aggregates(
            connected_df, ["component"], F.min("first").alias("leader")
        )
        singletons_df = joined_df.filter("component is null").withColumnRenamed(
            "first", "leader"
        )
        return connected_df.select("fingerprint", "leader").union(
            singletons_df.select("fingerprint", "leader")
        )

    return spool_result(fingerprints_df.sparkSession, build)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return one row per document: doc_id, ``fingerprint`` in hex, and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    doc_id in the connected component, or null if all its ids are null. Fingerprints are deduplicated before comparison.
    """
    fingerprints_df = compute_fingerprints(with_doc_key(docs), shingle_size)
    return lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, max_distance),
        ["fingerprint"],
    ).select(
        nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        nullif("leader.doc", lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row with the smallest doc_id from each near-duplicate group, preserving all columns."""
    keyed_df = with_doc_key(docs)
    survivors_df = (
        _find_group_representatives(
            compute_fingerprints(keyed_df, shingle_size), max_distance
        )
        .select("leader.*")
        .distinct()
    )
    return drop_duplicate_rows(
        LookupTable(survivors_df).join_to(keyed_df, DOC_KEY, "left_semi")
    ).select("row.*")
