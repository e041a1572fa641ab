"""Hamming-distance similarity join on 64-bit fingerprints using the anchor points algorithm.

The anchors are the codewords of a covering code. Each fingerprint is assigned to its nearest anchor (``residents``)
and replicated to all anchors within the covering radius plus the threshold (``visitors``). By the triangle
inequality these include the nearest anchor of every match, so comparing the two sets per anchor finds all pairs.

No code over all 64 bits is selective while also having few anchors within that radius. The bits are therefore split
into blocks, each with its own code and share of the threshold, so that every matching pair matches in some block.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    when,
)

from catalogkit.llm.arrays import chunk_by_weight, flatten_with_offsets, concat_ranges
from catalogkit.operators.frames import union_all
from catalogkit.operators.joins import lookup_join
from catalogkit.scratch import spool

N_BITS = 64
COVERING_RADIUS = 1

# Approximate cost of shuffling one replica, measured in comparisons.
COMPARISONS_PER_REPLICA = 200
MAX_BATCH_COMPARISONS = 500_000


@dataclass(frozen=True)
class BlockCode:
    """A Hamming code with covering radius 1, lengthened to ``width`` bits by repeating parity-check columns."""

    shift: int
    width: int
    threshold: int

    @property
    def n_checks(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def reach(self) -> int:
        return COVERING_RADIUS + self.threshold

    def syndrome_of_bit(self, bit: int) -> int:
        return bit % (2**self.n_checks - 1) + 1

    def ways_to_anchors(self) -> list[list[int]]:
        """Return, for each syndrome, the XOR masks that map a word to anchors within ``reach`` bits, nearest first."""
        masks: list[list[int]] = [[] for _ in range(2**self.n_checks)]
        for weight in range(self.reach + 1):
            for bits in combinations(range(self.width), weight):
                masks[reduce(xor, map(self.syndrome_of_bit, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint, measured in comparisons."""
        n_replicas = (
            sum(math.comb(self.width, weight) for weight in range(self.reach + 1))
            / 2**self.n_checks
        )
        return n_replicas * (
            COMPARISONS_PER_REPLICA + n_fingerprints / 2 ** (self.width - self.n_checks)
        )

    def replicas(self, fingerprints: DataFrame) -> DataFrame:
        """Emit (anchor, fingerprint, is_resident): true for the nearest anchor, then false for each anchor in range."""
        word = shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            2**self.width - 1
        )
        syndrome = lit(0)
        for check in range(self.n_checks):
            parity_mask = sum(
                1 << bit
                for bit in range(self.width)
                if self.syndrome_of_bit(bit) >> check & 1
            )
            syndrome += bit_count(word.bitwiseAND(parity_mask)) % 2 * 2**check
        masks_json = json.dumps([masks[:1] + masks for masks in self.ways_to_anchors()])
        masks = from_json(lit(masks_json), "array<array<bigint>>")[syndrome]
        anchor = word.bitwiseXOR(col("mask")) * N_BITS + self.shift
        return fingerprints.select(
            "fingerprint", posexplode(masks).alias("place", "mask")
        ).select(
            anchor.alias("anchor"),
            "fingerprint",
            (col("place") == 0).alias("is_resident"),
        )


def block_codes(max_distance: int, n_blocks: int) -> list[BlockCode]:
    """Build block codes so that any pair within ``max_distance`` bits is within at least one block's threshold."""

    def allocate(total: int, block: int) -> int:
        return total * (block + 1) // n_blocks - total * block // n_blocks

    return [
        BlockCode(
            N_BITS * block // n_blocks,
            allocate(N_BITS, block),
            allocate(max_distance + 1, block) - 1,
        )
        for block in range(n_blocks)
        if allocate(max_distance + 1, block)
    ]


def choose_codes(max_distance: int, n_fingerprints: int) -> list[BlockCode]:
    """Choose the lowest-cost codes. Wider blocks need more replicas but fewer comparisons for the same matches."""
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be from 0 to {N_BITS - 1}")
    candidates = [
        block_codes(max_distance, max(2, math.ceil((max_distance + 1) / per_block)))
        for per_block in (2, 3)
    ]
    return min(
        candidates, key=lambda codes: sum(code.cost(n_fingerprints) for code in codes)
    )


def _build_tiles(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Group ``residents`` and ``visitors`` by anchor, splitting skewed anchors into a grid of tiles."""
    is_resident = col("is_resident")

    def count_buckets(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / tile_size), lit(1)).cast("int")

    def assign_buckets(count_column: str, should_hash: Column) -> Column:
        n = coalesce(count_column, lit(1))
        return when(should_hash, array(pmod(F.hash("fingerprint"), n))).otherwise(
            sequence(lit(0), n - 1)
        )

    grid_sizes = replicas.groupBy("anchor").agg(
        count_buckets(is_resident).alias("n_rows"),
        count_buckets(~is_resident).alias("n_columns"),
    )
    return (
        lookup_join(
            replicas,
            spool(grid_sizes.filter("n_rows > 1 or n_columns > 1")),
            ["anchor"],
            "left",
        )
        .withColumn("row", explode(assign_buckets("n_rows", is_resident)))
        .withColumn("column", explode(assign_buckets("n_columns", ~is_resident)))
        .repartition("anchor", "row", "column")
        .groupBy("anchor", "row", "column")
        .agg(
            collect_list(when(is_resident, col("fingerprint"))).alias("residents"),
            collect_list(when(~is_resident, col("fingerprint"))).alias("visitors"),
        )
        .filter(
            "size(residents) > 0 and size(visitors) > 0 and (size(visitors) > 1 or residents != visitors)"
        )
        .select("residents", "visitors")
    )


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, linking it to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (needs_merge := root[a] != root[b]).any():
        a, b = root[a[needs_merge]], root[b[needs_merge]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return nodes[root[is_child]], nodes[is_child]


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (residents, resident_offsets), (visitors, visitor_offsets) = (
            flatten_with_offsets(batch["residents"]),
            flatten_with_offsets(batch["visitors"]),
        )
        n_residents = np.diff(resident_offsets)
        n_visitors = np.diff(visitor_offsets)
        for chunk in chunk_by_weight(n_residents * n_visitors, MAX_BATCH_COMPARISONS):
            tile_ids = np.repeat(np.arange(chunk.start, chunk.stop), n_residents[chunk])
            a = np.repeat(
                residents[resident_offsets[chunk.start] : resident_offsets[chunk.stop]],
                n_visitors[tile_ids],
            )
            b = visitors[concat_ranges(visitor_offsets[tile_ids], n_visitors[tile_ids])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a < b
            )
            yield pa.record_batch(
                list(_spanning_forest(a[is_match], b[is_match])), ["a", "b"]
            )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    codes: list[BlockCode],
    tile_size: int = 512,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all distinct pairs within ``max_distance`` bits.

    Pairs are reduced within each task, so the output stays linear in the size of a large near-duplicate cluster.
    """
    replicas = union_all(code.replicas(fingerprints) for code in codes)
    return _build_tiles(replicas, tile_size).mapInArrow(
        partial(_compare_tiles, max_distance), "a bigint, b bigint"
    )
