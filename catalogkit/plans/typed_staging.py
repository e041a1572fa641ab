"""Stage CSV objects that have no declared schema, inferring column names and types from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from catalogkit.functions.text import quoted_column
from catalogkit.operators import csv_objects
from catalogkit.scratch import spool, spool_scope
from catalogkit.sources.store import Snapshot, Store
from catalogkit.spec import TITLE_CATALOG, CatalogSpec

TYPED_STAGING = "typed_staging"

STORED_TYPES = ("bigint", "double", "date", "string")


def stage_typed(
    headers_df: DataFrame,
    records_df: DataFrame,
    store: Store,
    spec: CatalogSpec = TITLE_CATALOG,
) -> Snapshot:
    """Overwrite the ``typed_staging`` table with the well-formed, numbered records from complete objects.

    The schema is the union of their headers. The spec's date columns are typed as dates; every other column gets the
    narrowest type that fits its values across all files. The first column is a struct of object_key and record_no
    named ``_source``, with extra leading underscores if that collides with a header. Header names that differ only
    in case require a session with ``spark.sql.caseSensitive`` enabled.
    """
    is_complete = csv_objects.is_complete(spec)
    column_names = csv_objects.header_names(headers_df.filter(is_complete))
    source_column = "_source"
    while source_column in map(str.lower, column_names):
        source_column = f"_{source_column}"
    valid_df = records_df.filter(is_complete & ~csv_objects.is_malformed())
    with spool_scope(store.spark):
        untyped_df = spool(
            valid_df.select(
                struct("object_key", "record_no").alias(source_column),
                *csv_objects.named_cells(column_names),
            )
        )
        date_columns = [spec.headers[field.name] for field in spec.date_fields]
        return store.publish(
            {TYPED_STAGING: csv_objects.with_inferred_types(untyped_df, date_columns)}
        )


def unpivot_typed_table(df: DataFrame) -> DataFrame:
    """Unpivot a ``stage_typed`` table to one row per non-null cell, with its source, column name and typed value.

    The output schema does not depend on the input files, so loads can be compared.
    """
    (source_column, _), *column_types = df.dtypes
    value_columns = {f"{dtype}_value": dtype for dtype in STORED_TYPES}
    cell_type = f"struct<column_name string, stored_type string, {', '.join(map(' '.join, value_columns.items()))}>"

    def build_cell_struct(name: str, dtype: str) -> Column:
        value_exprs = (
            quoted_column(name) if stored_type == dtype else lit(None)
            for stored_type in STORED_TYPES
        )
        return struct(lit(name), lit(dtype), *value_exprs).cast(cell_type)

    cell_array = array(
        *(build_cell_struct(name, dtype) for name, dtype in column_types)
    ).cast(f"array<{cell_type}>")
    return df.select(f"{source_column}.*", inline(cell_array)).dropna(
        "all", subset=list(value_columns)
    )
