"""Idempotent jobs that incrementally update a published catalog without a full reload."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from catalogkit.functions.text import normalize_text
from catalogkit.operators.cleaning import to_entity_rows
from catalogkit.operators.differences import diff_links, resolve_stored_keys
from catalogkit.operators.dimensions import (
    build_links,
    build_dimension_inserts,
    explode_tokens,
    join_dimension,
)
from catalogkit.operators.frames import union_with_label
from catalogkit.operators.sketches import merge_people_sketches, build_people_sketches
from catalogkit.operators.triage import loadable_rows
from catalogkit.operators.updates import is_upsert, unusable_updates, get_latest_updates
from catalogkit.scratch import spool
from catalogkit.session import run_concurrently
from catalogkit.sources.store import Snapshot, Store
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, ListSpec

UNUSABLE_UPDATES = "unusable_updates"
APPLIED_UPDATES = "applied_updates"
LINK_CHANGES = "link_changes"
PRUNED_NAMES = "pruned_names"
PEOPLE_SKETCHES = "people_sketches"


def append_new_entities(
    df: DataFrame, store: Store, spec: CatalogSpec = TITLE_CATALOG
) -> Snapshot:
    """Append loadable rows whose normalized key is not in the entity table. Existing rows are not rewritten."""
    catalog = store.snapshot()
    existing_df = catalog[spec.entity]
    incoming_df = loadable_rows(df, spec).withColumn(
        "show_key", normalize_text(spec.key)
    )
    new_df = to_entity_rows(
        incoming_df.join(
            existing_df.select(normalize_text(spec.key).alias("show_key")),
            "show_key",
            "left_anti",
        ),
        spec,
    )
    # Tables loaded from files also record row lineage, which is left null for new rows.
    return catalog.publish(append={spec.entity: new_df.to(existing_df.schema)})


def insert_new_names(
    df: DataFrame, store: Store, spec: CatalogSpec = TITLE_CATALOG
) -> Snapshot:
    """Append new names from ``df`` to each dimension. Existing names keep their spelling and id."""
    catalog = store.snapshot()
    dimension_inserts = run_concurrently(
        store.spark,
        lambda item: build_dimension_inserts(
            explode_tokens(df, item), catalog[item.dimension], item
        ),
        spec.lists,
    )
    return catalog.publish(
        append={
            item.dimension: new_names_df
            for item, new_names_df in zip(spec.lists, dimension_inserts)
        }
    )


def _build_dimension_and_link_rows(
    tokens_df: DataFrame, catalog: Snapshot, item: ListSpec, key: str
) -> tuple[DataFrame, DataFrame]:
    """Build the dimension and link rows to insert for the given tokens. New ids are not in use in either table."""
    dimension_df = catalog[item.dimension]
    new_names_df = spool(
        build_dimension_inserts(tokens_df, dimension_df, item, catalog[item.link_table])
    )
    return new_names_df, build_links(
        tokens_df, dimension_df.unionByName(new_names_df), item, key
    )


def merge_updates(
    updates_df: DataFrame, store: Store, spec: CatalogSpec = TITLE_CATALOG
) -> Snapshot:
    """Merge a batch of updates, already cleaned by ``nullify_missing``, into all normalized tables in one commit.

    The latest valid update for each normalized key is applied. An upsert replaces the entity and all its links;
    a delete removes them. Only files containing an updated key are rewritten; other files have only their key
    column read. Applied updates are published as ``applied_updates`` and invalid ones as ``unusable_updates``.
    """
    catalog = store.snapshot()
    latest_updates_df = spool(get_latest_updates(updates_df, spec))
    upserts_df = latest_updates_df.filter(is_upsert())

    def join_updated_keys(how: str, df: DataFrame) -> DataFrame:
        return df.join(
            latest_updates_df.select("show_key"),
            normalize_text(spec.key) == col("show_key"),
            how,
        )

    list_inserts = run_concurrently(
        store.spark,
        lambda item: _build_dimension_and_link_rows(
            explode_tokens(upserts_df, item, spec.key), catalog, item, spec.key
        ),
        spec.lists,
    )
    to_append = {}
    upserts_by_table = {spec.entity: to_entity_rows(upserts_df, spec)}
    for item, (new_names_df, new_links_df) in zip(spec.lists, list_inserts):
        to_append[item.dimension], upserts_by_table[item.link_table] = (
            new_names_df,
            new_links_df,
        )
    for table_name, new_df in upserts_by_table.items():
        catalog, detached_df = catalog.detach_files(
            table_name, partial(join_updated_keys, "left_semi")
        )
        to_append[table_name] = join_updated_keys("left_anti", detached_df).unionByName(
            new_df, allowMissingColumns=True
        )
    reports = {
        APPLIED_UPDATES: latest_updates_df.select(
            spec.key, "change_kind", "changed_at", "update_id"
        ),
        UNUSABLE_UPDATES: unusable_updates(updates_df, spec),
    }
    return catalog.publish(reports, to_append)


def sync_links(
    df: DataFrame, store: Store, spec: CatalogSpec = TITLE_CATALOG
) -> Snapshot:
    """Sync the links of existing entities with the loadable rows, using a minimal set of inserts and deletes.

    The changes are published as ``link_changes``.
    """
    catalog = store.snapshot()
    incoming_df = spool(resolve_stored_keys(loadable_rows(df, spec), catalog, spec))

    def sync_link_table(item: ListSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
        changes_df = spool(diff_links(incoming_df, catalog, item, spec.key))
        inserts_df = changes_df.filter("change_kind = 'insert'").select(
            spec.key, "token", "name_key"
        )
        deletes_df = changes_df.filter("change_kind = 'delete'")
        new_names_df, new_links_df = _build_dimension_and_link_rows(
            inserts_df, catalog, item, spec.key
        )
        retained_links_df = catalog[item.link_table].join(
            deletes_df, [spec.key, item.id_column], "left_anti"
        )
        return (
            changes_df.select(spec.key, "name_key", "change_kind"),
            new_names_df,
            retained_links_df.unionByName(new_links_df),
        )

    changes_by_table = {}
    to_append = {}
    to_replace = {}
    for item, result in zip(
        spec.lists, run_concurrently(store.spark, sync_link_table, spec.lists)
    ):
        (
            changes_by_table[item.link_table],
            to_append[item.dimension],
            to_replace[item.link_table],
        ) = result
    return catalog.publish(
        {**to_replace, LINK_CHANGES: union_with_label("link_table", changes_by_table)},
        to_append,
    )


def prune_orphans(store: Store, spec: CatalogSpec = TITLE_CATALOG) -> Snapshot:
    """Drop orphaned links, then unreferenced names. The dropped names are published as ``pruned_names``."""
    catalog = store.snapshot()
    entity_keys_df = catalog[spec.entity].select(
        spec.key, lit(True).alias("has_entity")
    )

    def count_links(item: ListSpec) -> DataFrame:
        link_counts_df = (
            catalog[item.link_table]
            .join(entity_keys_df, spec.key, "left")
            .groupBy(col(item.id_column).alias("id"))
            .agg(
                count("has_entity").alias("n_kept"),
                count_if(isnull("has_entity")).alias("n_dropped_links"),
            )
        )
        return spool(
            catalog[item.dimension]
            .join(link_counts_df, "id", "left")
            .fillna(0, ["n_kept", "n_dropped_links"])
        )

    to_replace, pruned_by_dimension = {}, {}
    for item, names_df in zip(
        spec.lists, run_concurrently(store.spark, count_links, spec.lists)
    ):
        referenced_df = names_df.filter("n_kept > 0").select("id", "name")
        links_df = join_dimension(
            catalog[item.link_table], referenced_df, item, "left_semi"
        )
        to_replace |= {
            item.dimension: referenced_df,
            item.link_table: links_df.join(entity_keys_df, spec.key, "left_semi"),
        }
        pruned_by_dimension[item.dimension] = names_df.filter("n_kept = 0").drop(
            "n_kept"
        )
    return catalog.publish(
        {**to_replace, PRUNED_NAMES: union_with_label("dimension", pruned_by_dimension)}
    )


def update_people_sketches(df: DataFrame, store: Store) -> Snapshot:
    """Merge the people in a load into the stored per-country sketches without rereading earlier loads."""
    snapshot = store.snapshot()
    sketches_df = build_people_sketches(df)
    if PEOPLE_SKETCHES in snapshot:
        sketches_df = sketches_df.unionByName(snapshot[PEOPLE_SKETCHES])
    return snapshot.publish({PEOPLE_SKETCHES: merge_people_sketches(sketches_df)})
