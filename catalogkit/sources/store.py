"""Versioned storage for Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a versioned manifest, written last, lists the folders that make
up each table. Readers use the latest manifest, so they never see a partial commit, and a failed job
leaves the previous version intact. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from catalogkit.files import HadoopFileSystem
from catalogkit.session import run_concurrently
from catalogkit.sources import csv, json_lines
from catalogkit.spec import Tables

FORMAT_OPTIONS = {"parquet": {}, "json": json_lines.OPTIONS, "csv": csv.OPTIONS}


class TableFiles(TypedDict):
    """A table's manifest entry. Paths are relative to the store root; partially used folders are listed by file."""

    schema: dict[str, Any]
    folders: list[str]
    format: NotRequired[str]


class ConcurrentPublish(RuntimeError):
    """Raised when another job commits the same version first. The tables are intact; retry on the latest snapshot."""


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one store version, keyed by name and unaffected by later commits."""

    def __init__(
        self,
        store: Store,
        version: int,
        tables: dict[str, TableFiles],
        notes: dict[str, Any],
    ):
        self.store = store
        self.version = version
        self.files = tables
        self.notes = notes

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.files:
            raise KeyError(
                f"version {self.version} of {self.store.root} has no table {name}"
            )
        return self.store.read(self.files[name])

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def folders(self, name: str) -> list[str]:
        return self.store.locate(self.files[name])

    def detach(self, name: str, n_folders: int) -> tuple[Snapshot, DataFrame]:
        """Return a snapshot without a table's latest ``n_folders`` folders, and their rows for re-appending."""
        folders = self.files[name]["folders"]
        return self._split(name, folders[:-n_folders], folders[-n_folders:])

    def detach_files(
        self, name: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> tuple[Snapshot, DataFrame]:
        """Return a snapshot without the files that have a row matching ``filter_rows``, and all rows in those files."""
        df = self[name].withColumn(
            "_file", substring_index("_metadata.file_path", "/", -2)
        )
        matched_files = {
            f"{name}/{file}"
            for (file,) in filter_rows(df).select("_file").distinct().collect()
        }
        matched_folders, paths = {file.rpartition("/")[0] for file in matched_files}, []
        for path in self.files[name]["folders"]:
            if path in matched_folders:
                entries = self.store.files.names(f"{self.store.root}/{path}")
                paths += (
                    f"{path}/{entry}" for entry in entries if entry.startswith("part-")
                )
            else:
                paths.append(path)
        return self._split(
            name,
            [path for path in paths if path not in matched_files],
            sorted(matched_files),
        )

    def _split(
        self, name: str, retained_paths: list[str], detached_paths: list[str]
    ) -> tuple[Snapshot, DataFrame]:
        tables = {**self.files, name: self.files[name] | {"folders": retained_paths}}
        detached_df = self.store.read(self.files[name] | {"folders": detached_paths})
        return Snapshot(self.store, self.version, tables, self.notes), detached_df

    def without(self, *names: str) -> Snapshot:
        """Return a snapshot without the named tables, so that its next commit drops them."""
        tables = {
            name: files for name, files in self.files.items() if name not in names
        }
        return Snapshot(self.store, self.version, tables, self.notes)

    def commit(
        self,
        replace: Mapping[str, TableFiles],
        append: Mapping[str, TableFiles] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit already written files as the next version. Other tables and notes carry over unchanged."""
        tables = {**self.files, **replace}
        for name, added in (append or {}).items():
            existing = tables.get(name, TableFiles(schema=added["schema"], folders=[]))
            tables[name] = TableFiles(
                schema=existing["schema"],
                folders=existing["folders"] + added["folders"],
            )
        return self.store.add_manifest(
            self.version + 1,
            {"tables": tables, "notes": {**self.notes, **(notes or {})}},
        )

    def publish(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Write DataFrames and commit them atomically.

        ``replace`` overwrites a table's schema and rows. ``append`` adds rows, matching columns by name,
        without rewriting existing data.
        """
        replace, append = replace or {}, append or {}
        conformed = {name: self._conform(name, df) for name, df in append.items()}
        written = self.store.write_all({**replace, **conformed})
        return self.commit(
            {name: written[name] for name in replace},
            {name: written[name] for name in append},
            notes,
        )

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.files:
            return df
        schema = StructType.fromJson(self.files[name]["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"cannot append {df.schema.simpleString()} to {name}, a {schema.simpleString()}"
            )
        return df.select(*schema.names)


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest by default. Version 0 has no tables."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, version, **json.loads(self.files.read_text(self._manifest(version)))
        )

    def publish(self, tables: Tables) -> Snapshot:
        """Atomically replace the given tables."""
        return self.snapshot().publish(replace=tables)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> TableFiles:
        """Write a DataFrame to a new folder, which is not visible to readers until committed."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(
            f"{self.root}/{folder}"
        )
        return TableFiles(
            schema=df.schema.jsonValue(), folders=[folder], format=file_format
        )

    def write_all(self, tables: Tables) -> dict[str, TableFiles]:
        """Write several DataFrames concurrently without committing them."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.write(name, tables[name]), tables
                ),
            )
        )

    def locate(self, table: TableFiles) -> list[str]:
        return [f"{self.root}/{folder}" for folder in table["folders"]]

    def read(self, table: TableFiles) -> DataFrame:
        file_format = table.get("format", "parquet")
        reader = self.spark.read.format(file_format).options(
            **FORMAT_OPTIONS[file_format]
        )
        return reader.schema(StructType.fromJson(table["schema"])).load(
            self.locate(table)
        )

    def add_manifest(self, version: int, manifest: dict[str, Any]) -> Snapshot:
        try:
            self.files.create_text(self._manifest(version), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentPublish(
                f"version {version} of {self.root} already exists"
            ) from error
        return Snapshot(self, version, **manifest)

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this needs few probes even after many streaming commits.
        """
        version, step = 0, 1
        while step:
            if self.files.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
