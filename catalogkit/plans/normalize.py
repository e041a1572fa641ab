"""Normalize a single list column of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from catalogkit.operators.dimensions import (
    explode_billed_tokens,
    build_dimension,
    build_links,
    explode_tokens,
)
from catalogkit.sources.store import Snapshot, Store
from catalogkit.spec import ListSpec


def normalize_list(
    df: DataFrame, key: str, item: ListSpec, store: Store, billing: bool = False
) -> Snapshot:
    """Publish the dimension and link tables for one list column.

    Rows with a null key are dropped, and tokens from rows with the same key are combined. With ``billing``, each
    link also records the name's earliest billing position across the entity's lists.
    """
    keyed_df = df.filter(col(key).isNotNull())
    tokens_df = (
        explode_billed_tokens(keyed_df, item, key)
        if billing
        else explode_tokens(keyed_df, item, key)
    )
    staged_dimension = store.write(item.dimension, build_dimension(tokens_df))
    staged_links = store.write(
        item.link_table, build_links(tokens_df, store.read(staged_dimension), item, key)
    )
    return store.snapshot().commit(
        {item.dimension: staged_dimension, item.link_table: staged_links}
    )
