"""Queries that tokenize list columns and normalize them into dimension and link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from catalogkit.operators import dimensions
from catalogkit.operators.cleaning import filter_nonblank
from catalogkit.operators.frames import union_with_label
from catalogkit.operators.people import people_tokens
from catalogkit.plans.normalize import normalize_list
from catalogkit.queries.workspace import read_cleaned_export, create_scratch_store
from catalogkit.sources.tables import TableFolder
from catalogkit.spec import (
    CAST,
    CATEGORIES,
    COUNTRIES,
    DIRECTORS,
    TITLE_CATALOG,
    ListSpec,
)

PART_WORDS = ListSpec(
    "p_name", "part_words", "parts_words", "name_id", separator=" ", folded=False
)


def _normalize_and_read_links(
    df: DataFrame, key: str, item: ListSpec, billing: bool = False
) -> DataFrame:
    """Publish a list column's dimension and link tables, and return the stored links joined to their names."""
    tables = normalize_list(
        df, key, item, create_scratch_store(df.sparkSession), billing
    )
    joined_df = dimensions.join_dimension(
        tables[item.link_table], tables[item.dimension], item
    )
    return joined_df.select(
        key, "name", *(["billing"] if billing else []), item.id_column
    )


def normalize_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize directors and return their links to titles. Empty tokens are dropped."""
    return _normalize_and_read_links(
        read_cleaned_export(spark, data_dir), "show_id", DIRECTORS
    )


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize categories and return their links to titles. Empty tokens are kept as names."""
    return _normalize_and_read_links(
        read_cleaned_export(spark, data_dir), "show_id", CATEGORIES
    )


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize countries and return their links to titles. Empty tokens are kept as names."""
    return _normalize_and_read_links(
        read_cleaned_export(spark, data_dir), "show_id", COUNTRIES
    )


def normalize_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize actors and return their links to titles, with each actor's billing position."""
    return _normalize_and_read_links(
        read_cleaned_export(spark, data_dir), "show_id", CAST, billing=True
    )


def normalize_configured_list(
    spark: SparkSession,
    data_dir: str,
    table: str = "part",
    key: str = "p_partkey",
    item: ListSpec = PART_WORDS,
) -> DataFrame:
    """Normalize a list column of any table. Defaults to the words in part names, compared by exact match."""
    return _normalize_and_read_links(
        filter_nonblank(TableFolder(spark, data_dir)[table], item.column), key, item
    )


def split_list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's three list columns into one row per token, with its position in the list."""
    export_df = read_cleaned_export(spark, data_dir)
    tokens_by_column = {
        item.column: dimensions.explode_tokens(export_df, item, "show_id")
        for item in TITLE_CATALOG.lists
    }
    return union_with_label("column_name", tokens_by_column).select(
        "show_id", "column_name", "token_position", "token"
    )


def nonblank_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list column values that are non-empty after trimming spaces, and so can yield a non-empty name."""
    export_df = read_cleaned_export(spark, data_dir)
    values_by_column = {
        item.column: filter_nonblank(export_df, item.column, trim=True).select(
            "show_id", col(item.column).alias("cell")
        )
        for item in TITLE_CATALOG.lists
    }
    return union_with_label("column_name", values_by_column)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's distinct names per dimension, using the lexicographically smallest spelling of each."""
    export_df = read_cleaned_export(spark, data_dir)
    names_by_dimension = {
        item.dimension: dimensions.distinct_names(
            dimensions.explode_tokens(export_df, item)
        )
        for item in TITLE_CATALOG.lists
    }
    return union_with_label("dimension", names_by_dimension)


def people_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every director and actor a dense surrogate key that is stable across reloads of the export."""
    return dimensions.build_dimension(
        people_tokens(read_cleaned_export(spark, data_dir))
    )


def name_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the export's tokens to stored dimension ids and return distinct link rows."""
    catalog = TableFolder(spark, data_dir)
    export_df = read_cleaned_export(spark, data_dir).dropna(subset="show_id")

    def resolve_links(item: ListSpec) -> DataFrame:
        tokens_df = dimensions.explode_tokens(export_df, item, "show_id")
        return dimensions.build_links(
            tokens_df, catalog[item.dimension], item, "show_id"
        ).toDF("show_id", "id")

    return union_with_label(
        "dimension",
        {item.dimension: resolve_links(item) for item in TITLE_CATALOG.lists},
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that differ under binary comparison but are merged into one name by the load."""
    export_df = read_cleaned_export(spark, data_dir)
    variants_by_column = {
        item.column: dimensions.find_spelling_variants(export_df, item)
        for item in (*TITLE_CATALOG.lists, CAST)
    }
    return union_with_label("column_name", variants_by_column)
