"""Primary key, not-null, size and foreign key checks. Parquet enforces none of these, so each returns its violations."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    length,
    lit,
    octet_length,
    trim,
    when,
)

from catalogkit.functions.cells import null_if_missing
from catalogkit.functions.lists import split_cell
from catalogkit.functions.text import normalize_text
from catalogkit.operators.cleaning import typed
from catalogkit.operators.dimensions import explode_tokens, join_dimension
from catalogkit.operators.frames import union_with_label, union_all
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, Field, ListSpec, Tables


def _any(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def _size_limits(field: Field) -> list[tuple[Column, int]]:
    """Return a (size expression, limit) pair for each character or byte limit on the field."""
    checks = ((length, field.max_length), (octet_length, field.max_bytes))
    return [
        (size_fn(field.name), limit) for size_fn, limit in checks if limit is not None
    ]


def _is_unparseable(field: Field) -> Column:
    return col(field.name).isNotNull() & typed(field).isNull()


def _has_long_token(list_spec: ListSpec) -> Column:
    any_too_long = exists(
        split_cell(list_spec.column, list_spec.separator),
        lambda token: length(trim(token)) > list_spec.max_length,
    )
    return (length(list_spec.column) > list_spec.max_length) & any_too_long


@cache
def row_faults(spec: CatalogSpec = TITLE_CATALOG) -> dict[str, Column]:
    """Map each row-level validation rule to a condition that is true when a row violates it."""
    too_long = [
        size > limit for field in spec.fields for size, limit in _size_limits(field)
    ]
    too_long += [
        _has_long_token(list_spec)
        for list_spec in spec.lists
        if list_spec.max_length is not None
    ]
    required = (
        field.name for field in spec.fields if field.required and field.name != spec.key
    )
    return {
        "missing_id": col(spec.key).isNull(),
        **{f"missing_{name}": col(name).isNull() for name in required},
        "not_integer": _any(
            [_is_unparseable(field) for field in spec.fields if field.is_integer]
        ),
        "too_long": _any(too_long),
    }


@cache
def is_valid(spec: CatalogSpec = TITLE_CATALOG) -> Column:
    """Return whether a row passes all row-level validation rules."""
    return ~_any(list(row_faults(spec).values()))


def has_unparseable_date(spec: CatalogSpec = TITLE_CATALOG) -> Column:
    """Return whether any non-null date fails to parse. This is informational and does not invalidate the row."""
    return _any([_is_unparseable(field) for field in spec.date_fields])


def find_duplicate_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the duplicated values of a single or composite key, with their row counts in ``n_offered``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_offered"))
        .filter(col("n_offered") > 1)
    )


def find_key_violations(
    rows: DataFrame, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the primary key violations that the entity and link tables would have without deduplication."""
    keyed = rows.filter(col(spec.key).isNotNull()).withColumn(
        "show_key", normalize_text(spec.key)
    )
    keys_by_table = {spec.entity: keyed.select("show_key", lit("").alias("name_key"))}
    for list_spec in spec.lists:
        keys_by_table[list_spec.link_table] = explode_tokens(
            keyed, list_spec, "show_key"
        ).select("show_key", "name_key")
    return find_duplicate_keys(
        union_with_label("table_name", keys_by_table),
        ["table_name", "show_key", "name_key"],
    )


def find_missing_values(raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Return one row per missing required value in ``raw``, with its cause: null, empty or a missing-value marker."""
    required = [field.name for field in spec.fields if field.required]

    def find_missing_in_column(name: str) -> DataFrame:
        cause = (
            when(col(name).isNull(), "null")
            .when(col(name) == "", "empty")
            .otherwise("marker")
        )
        return raw.filter(null_if_missing(name).isNull()).select(
            cause.alias("cause"), *required
        )

    return union_with_label(
        "column_name", {name: find_missing_in_column(name) for name in required}
    )


def find_limit_violations(
    rows: DataFrame, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return one row per value or token that does not fit its target column. Each check reads only its own column."""

    def build_report(
        invalid_rows: DataFrame,
        column: str,
        value_col: str,
        size: Column | None = None,
        limit: int | None = None,
    ):
        return invalid_rows.select(
            spec.key,
            lit(column).alias("column_name"),
            lit("not_integer" if limit is None else "too_long").alias("problem"),
            col(value_col).alias("bad_value"),
            lit(size).cast("int").alias("actual_size"),
            lit(limit).cast("int").alias("allowed_size"),
        )

    reports = []
    for field in spec.fields:
        for size, limit in _size_limits(field):
            reports.append(
                build_report(
                    rows.filter(size > limit), field.name, field.name, size, limit
                )
            )
        if field.is_integer:
            reports.append(
                build_report(
                    rows.filter(_is_unparseable(field)), field.name, field.name
                )
            )
    for list_spec in spec.lists:
        if list_spec.max_length is not None:
            token_rows = explode_tokens(
                rows.filter(length(list_spec.column) > list_spec.max_length),
                list_spec,
                spec.key,
            )
            size = length("token")
            reports.append(
                build_report(
                    token_rows.filter(size > list_spec.max_length),
                    list_spec.column,
                    "token",
                    size,
                    list_spec.max_length,
                )
            )
    return union_all(reports)


def find_orphaned_links(
    catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the links that reference a missing entity or dimension row, with flags for which is missing."""
    entities = catalog[spec.entity].select(spec.key, lit(True).alias("has_title"))

    def flag_dimension_matches(list_spec: ListSpec) -> DataFrame:
        names = catalog[list_spec.dimension].select("id", lit(True).alias("has_name"))
        return join_dimension(
            catalog[list_spec.link_table], names, list_spec, "left"
        ).withColumnRenamed(list_spec.id_column, "name_id")

    return (
        union_with_label(
            "link_table",
            {
                list_spec.link_table: flag_dimension_matches(list_spec)
                for list_spec in spec.lists
            },
        )
        .join(entities, spec.key, "left")
        .select(
            "link_table",
            spec.key,
            "name_id",
            col("has_title").isNull().alias("title_missing"),
            col("has_name").isNull().alias("name_missing"),
        )
        .filter(col("title_missing") | col("name_missing"))
    )
