"""Normalize a list column into a name dimension and a link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    posexplode,
    size,
    sort_array,
    trim,
)

from catalogkit.functions.lists import name_key, split_cell, tokens
from catalogkit.operators.cleaning import filter_nonblank
from catalogkit.operators.joins import lookup_join
from catalogkit.operators.ordering import max_by_weight, with_position
from catalogkit.spec import ListSpec


def explode_tokens(
    rows: DataFrame, list_spec: ListSpec, *extra_cols: Column | str
) -> DataFrame:
    """Explode a list column to one row per token: ``extra_cols``, ``token_position``, ``token`` and ``name_key``.

    Positions are 1-based and assigned before filtering, so a dropped empty token leaves a gap.
    """
    token_arrays = rows.select(
        *extra_cols, split_cell(list_spec.column, list_spec.separator).alias("_pieces")
    )
    token_rows = (
        token_arrays.select("*", posexplode("_pieces").alias("token_position", "token"))
        .drop("_pieces")
        .withColumns(
            {"token_position": col("token_position") + 1, "token": trim("token")}
        )
        .withColumn("name_key", name_key("token", list_spec))
    )
    return token_rows if list_spec.keep_empty else filter_nonblank(token_rows, "token")


def explode_billed_tokens(rows: DataFrame, list_spec: ListSpec, key: str) -> DataFrame:
    """Like ``explode_tokens``, but the ``billing`` position is assigned after filtering, so it has no gaps."""
    token_rows = rows.select(
        key, posexplode(tokens(list_spec)).alias("billing", "token")
    )
    return token_rows.withColumns(
        {"billing": col("billing") + 1, "name_key": name_key("token", list_spec)}
    )


def distinct_names(token_rows: DataFrame) -> DataFrame:
    """Deduplicate tokens by ``name_key``, keeping the lexicographically smallest spelling as ``name``."""
    return token_rows.groupBy("name_key").agg(F.min("token").alias("name"))


def assign_surrogate_keys(names: DataFrame, start: int = 1) -> DataFrame:
    """Assign consecutive ids to names in code point order, so the same input always gets the same ids."""
    return with_position(names.select("name"), ["name"], "id", start).select(
        "id", "name"
    )


def build_dimension(token_rows: DataFrame) -> DataFrame:
    """Build an (id, name) dimension from exploded tokens."""
    return assign_surrogate_keys(distinct_names(token_rows))


def build_name_lookup(dimension: DataFrame, list_spec: ListSpec) -> DataFrame:
    """Project a dimension to a (name_key, id column) lookup table for joining with tokens."""
    return dimension.select(
        name_key("name", list_spec).alias("name_key"),
        col("id").alias(list_spec.id_column),
    )


def lookup_ids(
    token_rows: DataFrame, dimension: DataFrame, list_spec: ListSpec
) -> DataFrame:
    """Add the dimension id to each token, dropping unmatched tokens."""
    return lookup_join(
        token_rows, build_name_lookup(dimension, list_spec), ["name_key"]
    )


def join_dimension(
    links: DataFrame, dimension: DataFrame, list_spec: ListSpec, how: str = "inner"
) -> DataFrame:
    """Join links to the stored dimension rows that they reference."""
    return lookup_join(
        links,
        dimension.withColumnRenamed("id", list_spec.id_column),
        [list_spec.id_column],
        how,
    )


def build_links(
    token_rows: DataFrame, dimension: DataFrame, list_spec: ListSpec, key: str
) -> DataFrame:
    """Build distinct (key, id) links from exploded tokens, keeping the lowest ``billing`` if that column is present."""
    matched = lookup_ids(token_rows, dimension, list_spec)
    if "billing" in token_rows.columns:
        return matched.groupBy(key, list_spec.id_column).agg(
            F.min("billing").alias("billing")
        )
    return matched.select(key, list_spec.id_column).distinct()


def get_max_id(
    dimension: DataFrame, list_spec: ListSpec, links: DataFrame | None = None
) -> int:
    """Return the highest id in use, at least 0. Pass ``links`` so new names do not reuse the ids of orphaned links."""
    ids = dimension.select("id")
    if links is not None:
        ids = ids.union(links.select(list_spec.id_column))
    return max(ids.agg(F.max("id")).first()[0] or 0, 0)


def candidate_names(token_rows: DataFrame, list_spec: ListSpec) -> DataFrame:
    """Return the ``distinct_names`` of the tokens within the dimension's length limit."""
    return distinct_names(
        token_rows
        if list_spec.max_length is None
        else token_rows.filter(length("token") <= list_spec.max_length)
    )


def find_unmatched_names(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming names whose ``name_key`` is not in ``existing``."""
    # Semi-joining first lets Spark broadcast a small incoming batch instead of shuffling a large dimension.
    return incoming.join(
        existing.join(incoming, "name_key", "left_semi"), "name_key", "left_anti"
    )


def build_dimension_inserts(
    token_rows: DataFrame,
    dimension: DataFrame,
    list_spec: ListSpec,
    links: DataFrame | None = None,
) -> DataFrame:
    """Build the dimension rows to append for new tokens within the length limit. Existing ids are unchanged."""
    new_names = find_unmatched_names(
        candidate_names(token_rows, list_spec), build_name_lookup(dimension, list_spec)
    )
    return assign_surrogate_keys(
        new_names, start=get_max_id(dimension, list_spec, links) + 1
    )


def find_spelling_variants(rows: DataFrame, list_spec: ListSpec) -> DataFrame:
    """Return the names in a list column that have multiple spellings, with all their variants."""
    spelling_counts = explode_tokens(rows, list_spec).groupBy("token").count()
    return (
        spelling_counts.groupBy(name_key("token", list_spec).alias("name_key"))
        .agg(
            sort_array(collect_list("token")).alias("spellings"),
            max_by_weight("token", "count").alias("commonest"),
            F.sum("count").alias("n_tokens"),
        )
        .filter(size("spellings") > 1)
    )
