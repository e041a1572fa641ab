"""File exports of the normalized catalog for downstream systems. Each export atomically replaces the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catalogkit.operators.nesting import build_export_records
from catalogkit.operators.search import documents, title_order
from catalogkit.sources.store import Store
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, Tables

JSON_EXPORT = "json_export"
CSV_EXPORT = "csv_export"


def _publish_files(store: Store, name: str, df: DataFrame, file_format: str) -> str:
    write_result = store.write(name, df, file_format)
    (output_dir,) = store.snapshot().commit({name: write_result}).folders(name)
    return output_dir


def export_json(
    catalog: Tables,
    store: Store,
    term: str | None = None,
    spec: CatalogSpec = TITLE_CATALOG,
) -> str:
    """Publish search results as JSON Lines, globally sorted by title, and return the output directory."""
    sorted_documents = documents(catalog, term, spec).orderBy(*title_order(spec))
    return _publish_files(store, JSON_EXPORT, sorted_documents, "json")


def export_csv(catalog: Tables, store: Store, spec: CatalogSpec = TITLE_CATALOG) -> str:
    """Publish the catalog as flat CSV with delimited lists, one record per entity, and return the output directory."""
    return _publish_files(store, CSV_EXPORT, build_export_records(catalog, spec), "csv")
