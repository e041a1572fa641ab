"""Connected components, BFS distances and PageRank on the graph of people who share titles.

All public functions take the distinct (show_key, person) pairs from ``people.title_credits``.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, desc, isnull, lit, substr, when

from catalogkit.operators.components import MAX_EDGES_PER_TASK, connected_components
from catalogkit.operators.credit_graph import CreditGraph
from catalogkit.operators.frames import union_all
from catalogkit.operators.joins import lookup_join, with_group_aggregates
from catalogkit.scratch import materialize, spool
from catalogkit.session import session_settings

# Number of iterations chained into one query plan before its lineage is truncated.
ITERATIONS_PER_CHECKPOINT = 2

# A BFS still running after this many levels is probably traversing long chains.
DEEP_SEARCH_LEVELS = 20

# Lets a join skip the shuffle when both sides are co-partitioned on one of the join keys.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_connected_components(credits: DataFrame) -> DataFrame:
    """Return each person's component, identified by its minimum ``person`` value, with its person and title counts."""
    edges = credits.select(
        concat(lit("p"), "person").alias("a"), concat(lit("t"), "show_key").alias("b")
    )
    nodes = connected_components(edges).select(
        col("component").alias("root"),
        when(col("node").startswith("p"), substr("node", lit(2))).alias("person"),
    )
    nodes_with_counts = with_group_aggregates(
        nodes,
        ["root"],
        F.min("person").alias("component"),
        F.count("person").alias("n_people"),
        count_if(col("person").isNull()).alias("n_titles"),
    )
    return nodes_with_counts.where(col("person").isNotNull()).drop("root")


def _find_unvisited_components(
    graph: CreditGraph, visited: DataFrame, frontier_distance: int
) -> DataFrame:
    """Return the edges left to traverse, each with its connected ``component`` and that component's ``n_edges``.

    ``a`` is a person ID and ``b`` is a title ID, made negative to avoid collisions. People on the frontier have a ``distance``.
    """
    edges = spool(
        lookup_join(graph.edges, visited, ["person_id"], "left")
        .where(isnull("distance") | (col("distance") == frontier_distance))
        .selectExpr("person_id as a", "-1 - title_id as b", "distance")
    )
    component_edges = with_group_aggregates(
        lookup_join(edges, connected_components(edges).toDF("a", "component"), ["a"]),
        ["component"],
        F.count("*").alias("n_edges"),
        F.count("distance").alias("n_entrances"),
    )
    return materialize(component_edges.where("n_entrances > 0"))


def _run_bfs_per_component(component_edges: DataFrame) -> DataFrame:
    def run_bfs(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        neighbours = defaultdict(list)
        for person, title in zip(edges_pdf["a"], edges_pdf["b"]):
            neighbours[person].append(title)
            neighbours[title].append(person)
        distances = dict(edges_pdf[["a", "distance"]].dropna().itertuples(index=False))
        queue = deque(distances)
        while queue:
            node = queue.popleft()
            for neighbour in neighbours[node]:
                if neighbour not in distances:
                    distances[neighbour] = distances[node] + (neighbour >= 0)
                    queue.append(neighbour)
        return pd.DataFrame(
            [(node, int(distance)) for node, distance in distances.items() if node >= 0]
        )

    return component_edges.groupBy("component").applyInPandas(
        run_bfs, "person_id bigint, distance int"
    )


def compute_bfs_distances(
    credits: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute each person's degrees of separation from the person with the most titles, or null if unreachable.

    Uses breadth-first search (BFS). A level's neighbours all lie in adjacent levels, so the anti join needs only
    the previous level rather than the full visited set. Long chains would cost one pass per hop, so a deep
    search switches to an in-memory BFS per component once each remaining component fits in a single task.
    """
    with CreditGraph(credits, max_edges_per_task) as graph:
        person_frontier = materialize(
            graph.people.nodes.orderBy(desc("n_titles"), "person")
            .limit(1)
            .select("person_id")
        )
        title_frontier = graph.titles.nodes.select("title_id").limit(0)
        levels = [person_frontier.withColumn("distance", lit(0))]
        for distance in count(1):
            neighbours = (
                graph.people.send(person_frontier).select("title_id").distinct()
            )
            title_frontier = materialize(
                neighbours.join(
                    title_frontier.hint("shuffle_hash"), "title_id", "left_anti"
                )
            )
            neighbours = (
                graph.titles.send(title_frontier).select("person_id").distinct()
            )
            person_frontier = materialize(
                neighbours.join(
                    person_frontier.hint("shuffle_hash"), "person_id", "left_anti"
                )
            )
            if person_frontier.isEmpty():
                break
            levels.append(person_frontier.withColumn("distance", lit(distance)))
            if distance % DEEP_SEARCH_LEVELS == 0:
                levels = [spool(union_all(levels).hint("rebalance"))]
                component_edges = _find_unvisited_components(graph, levels[0], distance)
                if component_edges.where(col("n_edges") > max_edges_per_task).isEmpty():
                    levels.append(
                        _run_bfs_per_component(component_edges).where(
                            col("distance") > distance
                        )
                    )
                    break
        return graph.named(graph.people, union_all(levels)).select(
            "person", "distance", "n_titles"
        )


def compute_pagerank(
    credits: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute PageRank for people, splitting each person's score across their titles and each title's across its people.

    Titles that share people are co-located by the ``home`` partition key, so both steps run locally. Each iteration
    then shuffles one partial sum per (person, home) instead of two values per credit. If a title is too large
    for one partition, this falls back to message passing along the credit edges.
    """
    with CreditGraph(credits, max_edges_per_task) as graph:
        uniform_score = 1 / max(graph.people.nodes.count(), 1)
        title_score = F.sum(col("score") / col("n_titles")).alias("score")
        contribution_sum = F.sum(col("score") / col("n_people"))

        def apply_damping(incoming_score: Column) -> Column:
            return ((1 - damping) * uniform_score + damping * incoming_score).alias(
                "score"
            )

        def propagate_along_edges(scores: DataFrame) -> DataFrame:
            title_scores = (
                graph.people.send(scores).groupBy("title_id").agg(title_score)
            )
            return (
                graph.titles.send(title_scores)
                .groupBy("person_id")
                .agg(apply_damping(contribution_sum))
            )

        def propagate_within_partitions(scores: DataFrame) -> DataFrame:
            partitioned_scores = scores.repartition(graph.n_partitions, "home").hint(
                "shuffle_hash"
            )
            scored_edges = edges.join(partitioned_scores, ["home", "person_id"])
            title_scores = (
                scored_edges.groupBy("home", "title_id")
                .agg(title_score)
                .hint("shuffle_hash")
            )
            partial_sums = (
                edges.join(title_scores, ["home", "title_id"])
                .groupBy("home", "person_id")
                .agg(contribution_sum.alias("part"))
            )
            # Each person has at most one row per partition, so this window is small.
            return partial_sums.select(
                "home",
                "person_id",
                apply_damping(F.sum("part").over(Window.partitionBy("person_id"))),
            )

        def run_iterations(
            people: DataFrame, propagate: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            scores = people.withColumn("score", lit(uniform_score))
            for iteration in range(1, iterations + 1):
                scores = propagate(scores)
                if (
                    iteration % ITERATIONS_PER_CHECKPOINT == 0
                    and iteration < iterations
                ):
                    scores = materialize(scores)
            deduplicated_scores = scores.groupBy("person_id").agg(
                F.max("score").alias("score")
            )
            return graph.named(graph.people, deduplicated_scores).select(
                "person", "score", "n_titles"
            )

        if graph.titles.hubs or graph.n_partitions == 1:
            return run_iterations(
                graph.people.nodes.select("person_id"), propagate_along_edges
            )
        edges = (
            graph.edges_with_homes().repartition(graph.n_partitions, "home").persist()
        )
        try:
            edges.count()
            with session_settings(edges.sparkSession, COPARTITIONED_JOIN_SETTINGS):
                return run_iterations(
                    edges.select("home", "person_id").distinct(),
                    propagate_within_partitions,
                )
        finally:
            edges.unpersist()
