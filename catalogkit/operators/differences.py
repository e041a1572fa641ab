"""Detect changes between the loadable rows of a new export and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from catalogkit.functions.lists import matching_labels, name_keys, array_or_empty
from catalogkit.functions.text import normalize_text
from catalogkit.operators.cleaning import typed_columns
from catalogkit.operators.dimensions import explode_tokens
from catalogkit.operators.nesting import resolve_link_names, with_name_lists
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, ListSpec, Tables


def diff_entities(
    loadable: DataFrame, catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the normalized keys that a refresh would add, remove or change, with their ``changed_fields``.

    Lists are compared as sets of name keys, so token order and spelling variants do not count as changes.
    """
    compare_cols = [name for name in spec.field_names if name != spec.key] + [
        list_spec.dimension for list_spec in spec.lists
    ]

    def to_keyed_struct(records: DataFrame, name: str) -> DataFrame:
        return records.select(
            normalize_text(spec.key).alias("show_key"),
            struct(*compare_cols).alias(name),
        )

    incoming = loadable.select(
        *typed_columns(spec),
        *(name_keys(list_spec).alias(list_spec.dimension) for list_spec in spec.lists),
    )
    existing = with_name_lists(
        catalog[spec.entity], catalog, spec.lists, spec.key, value="name_key"
    )
    new, old = col("new"), col("old")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = matching_labels(
        {name: ~new[name].eqNullSafe(old[name]) for name in compare_cols}
    )
    return (
        to_keyed_struct(incoming, "new")
        .join(to_keyed_struct(existing, "old"), "show_key", "full")
        .filter(~new.eqNullSafe(old))
        .select(
            "show_key",
            change_kind.alias("change_kind"),
            array_or_empty(when(change_kind == "changed", changed_fields)).alias(
                "changed_fields"
            ),
        )
    )


def resolve_stored_keys(
    loadable: DataFrame, catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the stored key and incoming list columns for rows that already exist in the catalog."""
    existing_keys = catalog[spec.entity].select(
        spec.key, normalize_text(spec.key).alias("show_key")
    )
    incoming_lists = loadable.select(
        normalize_text(spec.key).alias("show_key"),
        *(list_spec.column for list_spec in spec.lists),
    )
    return existing_keys.join(incoming_lists, "show_key").drop("show_key")


def diff_links(
    updates: DataFrame, catalog: Tables, list_spec: ListSpec, key: str
) -> DataFrame:
    """Return the inserts and deletes that sync the links of the entities in ``updates`` with their list column.

    Inserts carry the ``token`` to link and deletes carry the id to unlink. Orphaned links are ignored.
    """
    incoming = explode_tokens(updates, list_spec, key).drop("token_position")
    existing = (
        resolve_link_names(catalog, list_spec, key)
        .join(updates, key, "left_semi")
        .drop("name")
    )
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(key, "name_key")
        .agg(
            F.min("token").alias("token"),
            F.min(list_spec.id_column).alias(list_spec.id_column),
        )
        .filter(isnull("token") | isnull(list_spec.id_column))
        .withColumn("change_kind", when(isnull("token"), "delete").otherwise("insert"))
    )
