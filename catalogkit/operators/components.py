"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, first, row_number, xxhash64

from catalogkit.operators.joins import lookup_join
from catalogkit.scratch import spool

# Each task holds its edges in memory. Below the minimum, task overhead outweighs the extra parallelism.
MAX_EDGES_PER_TASK = 2_000_000
MIN_EDGES_PER_TASK = 10_000


def tasks_for(
    spark: SparkSession, n_edges: int, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> int:
    """Return a task count high enough to fit each edge partition in memory and keep the cores busy."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(n_edges / max_edges_per_task),
        min(cores, n_edges // MIN_EDGES_PER_TASK),
        1,
    )


def _local_roots(edges: DataFrame, n_tasks: int) -> DataFrame:
    """Hash-partition the edges and contract each partition to one (node, root) row per node.

    The root is the member with the lowest hash. This is independent of row order, so task retries are
    deterministic, and independent of graph topology, so long chains contract as fast as any other structure.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in batches]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("hash_a", "hash_b")
                for batch in batches
            ]
        )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[codes], 2)
        root = np.arange(len(hash_order))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.RecordBatch.from_arrays([nodes, nodes.take(root)], ["node", "root"])

    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = edges.repartition(n_tasks, "a", "b").withColumns(
        {"hash_a": xxhash64("a"), "hash_b": xxhash64("b")}
    )
    return partitioned.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node in the edge list (a, b). Each component id is one of its nodes.

    Each pass contracts the edges within each partition. A node with different roots in different partitions
    connects those roots, and these edges form the next, smaller graph. Partitioning is by edge, so high-degree
    nodes do not cause skew, and a node has at most one root per partition. The number of passes grows with the
    logarithm of the graph's size, not with its diameter.
    """
    edges = spool(edges.select("a", "b").distinct())
    n_edges = edges.count()
    if n_edges == 0:
        return edges.toDF("node", "component")
    n_tasks = tasks_for(edges.sparkSession, n_edges, max_edges_per_task)
    local_roots = _local_roots(edges, n_tasks)
    if n_tasks == 1:
        return spool(local_roots.toDF("node", "component"))

    window = Window.partitionBy("node").orderBy(xxhash64("root"))
    roots = spool(
        local_roots.withColumns(
            {"parent": first("root").over(window), "place": row_number().over(window)}
        )
    )
    root_edges = roots.filter("root != parent").select("parent", "root").toDF("a", "b")
    root_components = connected_components(root_edges, max_edges_per_task).toDF(
        "parent", "component"
    )
    resolved = lookup_join(
        roots.filter("place = 1").select("node", "parent"),
        root_components,
        ["parent"],
        "left",
    )
    return spool(
        resolved.select("node", coalesce("component", "parent").alias("component"))
    )
