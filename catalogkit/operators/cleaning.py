"""Convert raw string columns to staging rows and typed entity columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from catalogkit.functions.cells import MISSING_MARKERS, parse_integer, null_if_missing
from catalogkit.functions.dates import parse_date
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, Field


@cache
def _null_normalized_columns(
    spec: CatalogSpec, markers: tuple[str, ...]
) -> dict[str, Column]:
    return {column: null_if_missing(column, markers) for column in spec.raw_columns}


def nullify_missing(
    raw: DataFrame,
    spec: CatalogSpec = TITLE_CATALOG,
    markers: tuple[str, ...] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers in the raw columns with null.

    By convention, ``raw`` refers to a DataFrame before this step and ``rows`` to one after it.
    """
    return raw.withColumns(_null_normalized_columns(spec, markers))


def filter_nonblank(df: DataFrame, column: str, trim: bool = False) -> DataFrame:
    """Drop rows where ``column`` is null or empty. With ``trim``, also drop those where it contains only spaces."""
    return df.filter((F.trim(column) if trim else col(column)) != "")


@cache
def typed(field: Field) -> Column:
    """Parse a raw column as the field's type, returning null for unparseable values."""
    if field.type == "date":
        return parse_date(field.name)
    return (
        parse_integer(field.name, field.type) if field.is_integer else col(field.name)
    )


def typed_columns(spec: CatalogSpec = TITLE_CATALOG) -> list[Column]:
    return [typed(field).alias(field.name) for field in spec.fields]


def to_entity_rows(
    rows: DataFrame,
    spec: CatalogSpec = TITLE_CATALOG,
    extra_cols: Sequence[str] = (),
    parsed_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the entity table's typed columns, followed by ``extra_cols``. Rows are not deduplicated.

    ``parsed_cols`` maps field names to columns that already hold their typed values.
    """
    columns = dict(zip(spec.field_names, typed_columns(spec)))
    columns |= {
        name: col(column).alias(name) for name, column in (parsed_cols or {}).items()
    }
    return rows.select(*columns.values(), *extra_cols)


def to_staging_rows(
    rows: DataFrame, spec: CatalogSpec = TITLE_CATALOG, reversible: bool = False
) -> DataFrame:
    """Convert rows to the staging schema: parse dates and leave all other columns as strings.

    With ``reversible``, each date's raw text is kept in an extra column so ``from_staging_rows`` can restore it.
    """
    if reversible:
        rows = rows.withColumns(
            {
                _raw_text_column_name(field): col(field.name)
                for field in spec.date_fields
            }
        )
    return rows.withColumns({field.name: typed(field) for field in spec.date_fields})


def from_staging_rows(
    staged: DataFrame, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Restore the raw date strings of reversible staging rows. Parsed dates are kept in ``parsed_date_columns``."""
    raw_text_renames = {
        _raw_text_column_name(field): field.name for field in spec.date_fields
    }
    return staged.withColumnsRenamed(parsed_date_columns(spec)).withColumnsRenamed(
        raw_text_renames
    )


def parsed_date_columns(spec: CatalogSpec = TITLE_CATALOG) -> dict[str, str]:
    """Map each date field to the ``from_staging_rows`` output column that holds its parsed value."""
    return {field.name: f"{field.name}_as_day" for field in spec.date_fields}


def _raw_text_column_name(field: Field) -> str:
    return f"{field.name}_as_written"
