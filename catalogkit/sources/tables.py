"""Read catalog tables from a store or a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalogkit.files import HadoopFileSystem, require_readable
from catalogkit.sources.store import Store
from catalogkit.spec import TITLE_CATALOG, Tables

SUFFIX = ".parquet"

SCHEMAS = {
    **TITLE_CATALOG.schemas,
    "catalog_export": TITLE_CATALOG.raw_schema,
    "export_files": "object_key string, fetched_at timestamp_ntz, error_code string, csv_text string",
    "catalog_updates": (
        "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, change_kind string, "
        + TITLE_CATALOG.raw_schema
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, visitor_id bigint, term string"
    ),
    "search_keystrokes": (
        "keystroke_id bigint, typed_at timestamp_ntz, received_at timestamp_ntz, session_id bigint, term string"
    ),
}


class TableFolder(Mapping[str, DataFrame]):
    """A folder of ``<name>.parquet`` tables. Known tables are read with their declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}{SUFFIX}")

    def __contains__(self, name: object) -> bool:
        return name in self._names()

    def __iter__(self) -> Iterator[str]:
        return iter(self._names())

    def __len__(self) -> int:
        return len(self._names())

    def _names(self) -> list[str]:
        entries = HadoopFileSystem(self.spark, self.folder).names(self.folder)
        return [
            entry.removesuffix(SUFFIX) for entry in entries if entry.endswith(SUFFIX)
        ]


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the latest store snapshot at ``location``, falling back to a plain folder of Parquet tables."""
    require_readable(spark, location)
    return Store(spark, location).snapshot() or TableFolder(spark, location)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest files first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(folder)
