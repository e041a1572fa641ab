"""Load, validate, search and analyse catalog data with Spark.

A flat export with comma-separated list columns is normalized into an entity table, a dimension per list
and a link table per dimension. Search joins them back into one nested record per entity.
"""

from catalogkit.session import build_session
from catalogkit.sources.store import Store
from catalogkit.sources.tables import open_tables
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, Field, ListSpec

__all__ = [
    "TITLE_CATALOG",
    "CatalogSpec",
    "Field",
    "ListSpec",
    "Store",
    "build_session",
    "open_tables",
]
