"""Change feed processing: update validation, last-write-wins resolution and revision history.

All functions expect a feed that has been preprocessed with ``nullify_missing``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

from catalogkit.functions.cells import row_hash
from catalogkit.functions.lists import matching_labels
from catalogkit.functions.text import normalize_text
from catalogkit.operators.cleaning import typed_columns
from catalogkit.operators.constraints import is_valid, row_faults
from catalogkit.operators.ordering import SlicedWindow
from catalogkit.scratch import materialize, spool
from catalogkit.spec import TITLE_CATALOG, CatalogSpec

FEED_ORDER = ("changed_at", "update_id")


def is_upsert() -> Column:
    return col("change_kind").eqNullSafe("upsert")


def is_delete() -> Column:
    return col("change_kind").eqNullSafe("delete")


@cache
def is_usable(spec: CatalogSpec = TITLE_CATALOG) -> Column:
    """Return whether an update is an upsert with a valid row or a delete with a non-null key."""
    return (is_upsert() & is_valid(spec)) | (is_delete() & col(spec.key).isNotNull())


def filter_valid_updates(
    updates: DataFrame, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the valid updates, adding the normalized entity key as ``show_key``."""
    return updates.filter(is_usable(spec)).withColumn(
        "show_key", normalize_text(spec.key)
    )


def unusable_updates(
    updates: DataFrame, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the invalid updates with their rejection ``reasons``."""
    violations = {
        reason: is_upsert() & condition
        for reason, condition in row_faults(spec).items()
    }
    violations |= {
        "missing_id": col(spec.key).isNull(),
        "unknown_kind": ~(is_upsert() | is_delete()),
    }
    return updates.filter(~is_usable(spec)).withColumn(
        "reasons", matching_labels(violations)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls first). Uses an aggregation so hot keys combine map-side."""
    row = struct(*(column for column in df.columns if column not in keys))
    latest = df.groupBy(*keys).agg(max_by(row, struct(*order_by)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*df.columns)


def get_latest_updates(
    updates: DataFrame, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the latest valid update per ``show_key`` in feed order, regardless of arrival time."""
    return get_latest_per_key(filter_valid_updates(updates, spec), ["show_key"])


def build_revision_history(
    updates: DataFrame, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Build an SCD Type 2 history of each entity's typed columns, with revision numbers and validity periods.

    An upsert opens a revision unless it duplicates the upsert just before it. The next revision or delete closes it.
    The window operations run on a hash of each update; the value columns are joined back at the end.
    """
    value_cols = [name for name in spec.field_names if name != spec.key]
    valid_updates = filter_valid_updates(updates, spec).select(
        "show_key", *FEED_ORDER, "change_kind", *typed_columns(spec)
    )
    deduplicated = spool(valid_updates.distinct())
    window = SlicedWindow(["show_key"], FEED_ORDER)
    events = deduplicated.select(
        "show_key",
        *FEED_ORDER,
        "change_kind",
        row_hash("change_kind", *value_cols).alias("content"),
    )
    lagged = window.with_previous(window.slice(events), "content", "previous")
    changes = materialize(
        lagged.filter(~col("content").eqNullSafe(col("previous"))).drop(
            "content", "previous"
        )
    )
    revisions = materialize(
        window.with_next(changes, "changed_at", "valid_to").filter(is_upsert())
    )
    periods = window.with_row_number(revisions, "revision_no").select(
        "update_id", "revision_no", col("changed_at").alias("valid_from"), "valid_to"
    )
    return deduplicated.select("update_id", *spec.field_names).join(
        periods, "update_id"
    )


def as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the revisions from ``build_revision_history`` that were valid at ``timestamp``."""
    return history.filter(
        (col("valid_from") <= timestamp)
        & (isnull("valid_to") | (col("valid_to") > timestamp))
    )
