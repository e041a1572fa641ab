from datetime import datetime

import pytest

from catalogkit.functions.times import timestamp_literal
from catalogkit.operators.cleaning import nullify_missing
from catalogkit.operators.constraints import find_orphaned_links
from catalogkit.operators.duplicates import cluster_names, canonicalize_links
from catalogkit.operators.nesting import build_nested_entities
from catalogkit.operators.updates import as_of, build_revision_history
from catalogkit.plans import incremental
from catalogkit.spec import DIRECTORS, TITLE_CATALOG
from tests.samples import collect_sorted_rows


@pytest.fixture
def before(awkward, store):
    return store.publish({name: awkward[name] for name in TITLE_CATALOG.tables})


def collect_catalog_tables(catalog):
    return {name: collect_sorted_rows(catalog[name]) for name in TITLE_CATALOG.tables}


def assert_new_names_have_unused_ids(before, after):
    for list_spec in TITLE_CATALOG.lists:
        old_rows, new_rows = set(before[list_spec.dimension]), set(
            after[list_spec.dimension]
        )
        used_ids = {name_id for name_id, _ in old_rows} | {
            name_id for _, name_id in before[list_spec.link_table]
        }
        assert old_rows < new_rows
        assert len({name_id for name_id, _ in new_rows}) == len(
            after[list_spec.dimension]
        )
        assert not used_ids & {name_id for name_id, _ in new_rows - old_rows}


def test_merge_updates_is_idempotent(awkward, store, before):
    updates_df = nullify_missing(awkward["catalog_updates"])
    merged = incremental.merge_updates(updates_df, store)
    assert collect_catalog_tables(
        incremental.merge_updates(updates_df, store)
    ) == collect_catalog_tables(merged)
    assert_new_names_have_unused_ids(
        collect_catalog_tables(before), collect_catalog_tables(merged)
    )
    reasons = [row.reasons for row in merged[incremental.UNUSABLE_UPDATES].collect()]
    assert all(reasons)
    assert {"unknown_kind", "too_long", "missing_title"} <= {
        reason for row_reasons in reasons for reason in row_reasons
    }


def test_sync_links_is_idempotent_and_preserves_orphaned_links(awkward, store, before):
    export_df = nullify_missing(awkward["catalog_export"])
    synced = incremental.sync_links(export_df, store)
    assert not synced[incremental.LINK_CHANGES].isEmpty()
    assert incremental.sync_links(export_df, store)[incremental.LINK_CHANGES].isEmpty()
    assert collect_sorted_rows(find_orphaned_links(synced)) == collect_sorted_rows(
        find_orphaned_links(before)
    )
    assert_new_names_have_unused_ids(
        collect_catalog_tables(before), collect_catalog_tables(synced)
    )


def test_prune_orphans_preserves_referenced_names(store, before):
    pruned = incremental.prune_orphans(store)
    assert find_orphaned_links(pruned).isEmpty()
    assert collect_sorted_rows(build_nested_entities(pruned)) == collect_sorted_rows(
        build_nested_entities(before)
    )
    assert incremental.prune_orphans(store)[incremental.PRUNED_NAMES].isEmpty()


def test_canonicalize_links_remaps_ids_and_deduplicates(spark):
    names_df = spark.createDataFrame(
        [(1, "Ana Ruiz"), (2, "ANA RUIS"), (3, "Bo")], "id bigint, name string"
    )
    links_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 2), ("c", 3), ("d", 9)], ["show_id", "director_id"]
    )
    canonical_df = canonicalize_links(
        links_df, cluster_names(names_df, links_df, DIRECTORS), DIRECTORS
    )
    assert collect_sorted_rows(canonical_df) == [("a", 2), ("b", 2), ("c", 3), ("d", 9)]


def test_as_of_returns_one_revision_per_title(awkward):
    history_df = build_revision_history(nullify_missing(awkward["catalog_updates"]))
    keys = [
        row.show_id.lower()
        for row in as_of(
            history_df, timestamp_literal(datetime(2024, 3, 10, 4))
        ).collect()
    ]
    assert keys
    assert len(keys) == len(set(keys))
