"""Incremental updates and cleanup of a stored catalog between full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from catalogkit.operators import duplicates
from catalogkit.operators.cleaning import nullify_missing
from catalogkit.operators.differences import diff_entities
from catalogkit.operators.frames import union_with_label
from catalogkit.operators.nesting import build_nested_entities
from catalogkit.operators.triage import loadable_rows
from catalogkit.operators.updates import build_revision_history
from catalogkit.plans import incremental
from catalogkit.queries.workspace import (
    read_cleaned_export,
    create_scratch_store,
    publish_and_read,
    create_seeded_store,
)
from catalogkit.sources.tables import TableFolder
from catalogkit.spec import DIRECTORS, TITLE_CATALOG


def titles_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's new titles to a copy of the table, twice to check idempotency; ``appended`` flags new rows."""
    store = create_seeded_store(spark, data_dir, ["titles"])
    export_df = read_cleaned_export(spark, data_dir)
    existing_df = store.snapshot()["titles"].select(
        "show_id", lit(False).alias("appended")
    )
    incremental.append_new_entities(export_df, store)
    incremental.append_new_entities(export_df, store)
    return (
        store.snapshot()["titles"]
        .join(existing_df, "show_id", "left")
        .fillna(True, "appended")
    )


def dimension_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new export names into copies of the dimensions, twice to check idempotency; ``kept_id`` is the prior id."""
    dimension_names = [item.dimension for item in TITLE_CATALOG.lists]
    store = create_seeded_store(spark, data_dir, dimension_names)
    export_df = read_cleaned_export(spark, data_dir)
    before = store.snapshot()
    incremental.insert_new_names(export_df, store)
    after = incremental.insert_new_names(export_df, store)
    updated_dimensions = {
        name: after[name].join(
            before[name].withColumnRenamed("id", "kept_id"), "name", "left"
        )
        for name in dimension_names
    }
    return union_with_label("dimension", updated_dimensions).withColumn(
        "is_new", isnull("kept_id")
    )


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that a refresh from the export would add, remove or change, with the changed fields."""
    return diff_entities(
        loadable_rows(read_cleaned_export(spark, data_dir)),
        TableFolder(spark, data_dir),
    )


def link_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the links in a copy of the catalog with the export; return the inserts and deletes."""
    store = create_seeded_store(spark, data_dir, TITLE_CATALOG.tables)
    return incremental.sync_links(read_cleaned_export(spark, data_dir), store)[
        incremental.LINK_CHANGES
    ]


def catalog_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into a copy of the catalog; return each title with its lists and last update id."""
    store = create_seeded_store(spark, data_dir, TITLE_CATALOG.tables)
    merged_catalog = incremental.merge_updates(
        nullify_missing(TableFolder(spark, data_dir)["catalog_updates"]), store
    )
    applied_df = merged_catalog[incremental.APPLIED_UPDATES].select(
        "show_id", col("update_id").alias("last_update_id")
    )
    return build_nested_entities(merged_catalog).join(applied_df, "show_id", "left")


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revision history of every title in the update feed, with validity intervals (SCD Type 2)."""
    return publish_and_read(
        "title_history",
        build_revision_history(
            nullify_missing(TableFolder(spark, data_dir)["catalog_updates"])
        ),
    )


def prune_unused_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop orphaned links and unreferenced names from a copy of the catalog; return the dropped names."""
    return incremental.prune_orphans(
        create_seeded_store(spark, data_dir, TITLE_CATALOG.tables)
    )[incremental.PRUNED_NAMES]


def director_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled director names and publish the links remapped to each cluster's canonical name."""
    catalog = TableFolder(spark, data_dir)
    links_df = catalog[DIRECTORS.link_table]
    clusters_df = duplicates.cluster_names(
        catalog[DIRECTORS.dimension], links_df, DIRECTORS
    )
    tables = {
        "director_clusters": clusters_df,
        DIRECTORS.link_table: duplicates.canonicalize_links(
            links_df, clusters_df, DIRECTORS
        ),
    }
    return create_scratch_store(spark).publish(tables)["director_clusters"]


def duplicate_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles listed under multiple keys, using fuzzy matching to tolerate a typo in the title."""
    catalog = TableFolder(spark, data_dir)
    return duplicates.find_duplicate_titles(
        catalog["titles"], catalog[DIRECTORS.link_table]
    )
