"""Queries on the export's directors and actors and their collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import network, people
from catalogkit.operators.communities import communities
from catalogkit.operators.set_similarity import (
    group_identical_sets,
    find_similar_owners,
)
from catalogkit.operators.sketches import estimate_distinct_people
from catalogkit.plans.incremental import PEOPLE_SKETCHES, update_people_sketches
from catalogkit.queries.workspace import read_cleaned_export, create_scratch_store
from catalogkit.spec import CAST


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-actor pairs that share multiple titles."""
    return people.director_actor_pairs(read_cleaned_export(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's connected component in the collaboration graph."""
    return network.find_connected_components(
        people.title_credits(read_cleaned_export(spark, data_dir))
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees of separation from the person with the most titles."""
    return network.compute_bfs_distances(
        people.title_credits(read_cleaned_export(spark, data_dir))
    )


def people_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the collaboration graph, for ranking search results."""
    return network.compute_pagerank(
        people.title_credits(read_cleaned_export(spark, data_dir))
    )


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to a community in the collaboration graph."""
    return communities(people.title_credits(read_cleaned_export(spark, data_dir)))


def approx_people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable sketches and estimate distinct people per country; the '' row is the overall total."""
    return estimate_distinct_people(
        update_people_sketches(
            read_cleaned_export(spark, data_dir), create_scratch_store(spark)
        )[PEOPLE_SKETCHES]
    )


def approx_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs, such as sequels, with at least three actors each and cast Jaccard similarity >= 0.6."""
    cast_credits = people.title_credits(read_cleaned_export(spark, data_dir), [CAST])
    return find_similar_owners(cast_credits, threshold=0.6, min_size=3).toDF(
        "show_key_a", "show_key_b", "n_shared", "similarity"
    )


def same_cast_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles with identical casts of three or more actors, with one row per title regardless of group size."""
    groups = group_identical_sets(
        people.title_credits(read_cleaned_export(spark, data_dir), [CAST]), min_size=3
    )
    return groups.filter("n_owners > 1").toDF(
        "group_key", "show_key", "n_actors", "n_titles"
    )
