"""Find near-duplicate names and titles that were loaded as separate records because of a typo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from catalogkit.functions.text import normalize_text
from catalogkit.operators.components import connected_components
from catalogkit.operators.dimensions import join_dimension
from catalogkit.operators.edit_distance import one_edit_links
from catalogkit.operators.joins import with_group_aggregates
from catalogkit.operators.ordering import max_by_weight
from catalogkit.scratch import materialize, spool
from catalogkit.spec import ListSpec


def cluster_names(
    dimension: DataFrame, links: DataFrame, list_spec: ListSpec
) -> DataFrame:
    """Transitively cluster names within edit distance 1, using the id with the most links as ``canonical_id``."""
    edges = one_edit_links(
        dimension.select("id", normalize_text("name").alias("name_key")),
        "id",
        "name_key",
    )
    link_counts = links.groupBy(col(list_spec.id_column).alias("id")).agg(
        count("*").alias("n_links")
    )
    members = materialize(
        dimension.join(
            connected_components(edges).toDF("id", "component"), "id", "left"
        )
        .join(link_counts, "id", "left")
        .withColumn("component", coalesce("component", "id"))
        .fillna(0, "n_links")
    )
    clusters = with_group_aggregates(
        members,
        ["component"],
        max_by_weight("id", "n_links").alias("canonical_id"),
        count("*").alias("cluster_size"),
    )
    return spool(clusters.select("id", "name", "canonical_id", "cluster_size"))


def canonicalize_links(
    links: DataFrame, clusters: DataFrame, list_spec: ListSpec
) -> DataFrame:
    """Remap links to their canonical ids and deduplicate them. Orphaned links are preserved."""
    clustered = join_dimension(
        links, clusters.select("id", "canonical_id"), list_spec, "left"
    )
    remapped = clustered.withColumn(
        list_spec.id_column, coalesce("canonical_id", list_spec.id_column)
    )
    return remapped.select(*links.columns).distinct()


def find_duplicate_titles(titles: DataFrame, director_links: DataFrame) -> DataFrame:
    """Cluster titles that share a release year and a director and are within edit distance 1."""
    candidates = (
        titles.filter(col("release_year").isNotNull())
        .select("show_id", "release_year", normalize_text("title").alias("title_key"))
        .join(director_links, "show_id")
    )
    edges = one_edit_links(
        candidates, "show_id", "title_key", block=["release_year", "director_id"]
    )
    clusters = with_group_aggregates(
        connected_components(edges).toDF("show_id", "component"),
        ["component"],
        F.min("show_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    return titles.join(clusters, "show_id").select(
        "show_id", "title", "cluster_id", "cluster_size"
    )
