"""Denormalize the catalog tables into nested or flat entity records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from catalogkit.functions.lists import name_key, array_or_empty
from catalogkit.operators.dimensions import join_dimension
from catalogkit.operators.frames import union_with_label
from catalogkit.operators.joins import materialize_lookup_table
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, ListSpec, Tables

# Column headers for the browse table, in display order.
DISPLAY_LABELS = {
    "show_id": "Show ID",
    "type": "Tipo",
    "title": "Título",
    "directors": "Director",
    "release_year": "Año de Lanzamiento",
    "rating": "Rating",
    "duration": "Duración",
    "date_added": "Año Añadido",
    "countries": "País",
    "categories": "Listado en",
    "description": "Descripción",
}

EMPTY_CELL = "-"


def resolve_link_names(
    catalog: Tables, list_spec: ListSpec, key: str = TITLE_CATALOG.key
) -> DataFrame:
    """Join a list's link table to its dimension, returning (key, id column, name, name_key) for matched links."""
    named_links = join_dimension(
        catalog[list_spec.link_table], catalog[list_spec.dimension], list_spec
    )
    return named_links.select(
        key, list_spec.id_column, "name", name_key("name", list_spec).alias("name_key")
    )


def with_name_lists(
    entities: DataFrame,
    catalog: Tables,
    list_specs: Sequence[ListSpec] = TITLE_CATALOG.lists,
    key: str = TITLE_CATALOG.key,
    *,
    selective: bool = False,
    value: str = "name",
) -> DataFrame:
    """Add a sorted, non-null array of linked names for each list, in a column named after its dimension.

    Links for all lists are aggregated in one shuffle before the join to the entities, which avoids fan-out
    between lists. If ``entities`` is a small subset of the table, set ``selective`` to filter out unrelated
    links first. ``value`` selects the stored ``name`` or its normalized form, ``name_key``.
    """
    if selective:
        entity_keys = materialize_lookup_table(entities.select(key))
        catalog = {
            **{
                list_spec.dimension: catalog[list_spec.dimension]
                for list_spec in list_specs
            },
            **{
                list_spec.link_table: catalog[list_spec.link_table].join(
                    entity_keys, key, "left_semi"
                )
                for list_spec in list_specs
            },
        }
    list_columns = [list_spec.dimension for list_spec in list_specs]
    names = union_with_label(
        "list",
        {
            list_spec.dimension: resolve_link_names(catalog, list_spec, key).select(
                key, value
            )
            for list_spec in list_specs
        },
    )
    # Repartition first: map-side aggregation would not remove any names and would build an entity's sets once per list.
    by_entity = names.repartition(key).groupBy(key)
    name_arrays = by_entity.agg(
        *(
            sort_array(collect_set(when(col("list") == column, col(value)))).alias(
                column
            )
            for column in list_columns
        )
    )
    return entities.join(name_arrays, key, "left").select(
        *entities.columns,
        *(array_or_empty(column).alias(column) for column in list_columns),
    )


def build_nested_entities(
    catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the full entity table with an array column per list, keeping values exactly as stored."""
    return with_name_lists(catalog[spec.entity], catalog, spec.lists, spec.key)


def with_link_counts(catalog: Tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Return the entity table with ``n_<dimension>`` columns counting each entity's rows in each link table."""
    links = {
        f"n_{list_spec.dimension}": catalog[list_spec.link_table].select(spec.key)
        for list_spec in spec.lists
    }
    counts = (
        union_with_label("list", links)
        .groupBy(spec.key)
        .agg(*(count_if(col("list") == column).alias(column) for column in links))
    )
    return catalog[spec.entity].join(counts, spec.key, "left").fillna(0, list(links))


def flatten_links(catalog: Tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Return one row per combination of an entity's links, taking one link from each list.

    Each list adds its ID column and a name column named after its dimension. Entities without links and
    orphaned links are preserved. Dimensions are joined to the links first, so the three remaining joins
    use the same join key and share one partitioning.
    """
    flat_df = catalog[spec.entity]
    for list_spec in spec.lists:
        named_links = join_dimension(
            catalog[list_spec.link_table],
            catalog[list_spec.dimension],
            list_spec,
            "left",
        )
        flat_df = flat_df.join(
            named_links.withColumnRenamed("name", list_spec.dimension), spec.key, "left"
        )
    return flat_df


def with_concatenated_names(
    catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the entity table with each list as a delimited string of sorted, distinct names, or null if empty."""

    def concat_names(list_spec: ListSpec) -> Column:
        return when(
            size(list_spec.dimension) > 0,
            array_join(list_spec.dimension, list_spec.separator),
        )

    return build_nested_entities(catalog, spec).withColumns(
        {list_spec.dimension: concat_names(list_spec) for list_spec in spec.lists}
    )


def build_export_records(
    catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return one row per entity in the export schema, with each list concatenated into its raw column."""
    list_columns = (
        col(list_spec.dimension).alias(list_spec.column) for list_spec in spec.lists
    )
    return with_concatenated_names(catalog, spec).select(
        *spec.field_names, *list_columns
    )


def format_for_display(
    results: DataFrame, labels: Mapping[str, str] = DISPLAY_LABELS
) -> DataFrame:
    """Format search results as display strings, replacing null or empty values with a dash.

    Labelled columns come first and store their header in ``label`` metadata. Other columns follow unchanged.
    """

    def format_column(column: str, label: str) -> Column:
        is_array = isinstance(results.schema[column].dataType, ArrayType)
        text = array_join(column, ",") if is_array else col(column).cast("string")
        return (
            when(text != "", text)
            .otherwise(EMPTY_CELL)
            .alias(column, metadata={"label": label})
        )

    other_columns = (column for column in results.columns if column not in labels)
    return results.select(
        *(format_column(column, label) for column, label in labels.items()),
        *other_columns,
    )


def with_display_headers(formatted_df: DataFrame) -> DataFrame:
    """Select the labelled columns produced by ``format_for_display`` and rename them to their headers."""
    labelled_fields = (
        field for field in formatted_df.schema if "label" in field.metadata
    )
    return formatted_df.select(
        *(col(field.name).alias(field.metadata["label"]) for field in labelled_fields)
    )
