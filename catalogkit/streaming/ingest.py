"""Streaming ingestion of CSV exports into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catalogkit.operators.cleaning import to_staging_rows
from catalogkit.operators.constraints import is_valid
from catalogkit.operators.csv_objects import is_complete, sound_rows, unsound_records
from catalogkit.plans.refresh import STAGING, UNSOUND_RECORDS
from catalogkit.sources.csv_folder import number_lines, parse_lines, stream_lines
from catalogkit.sources.store import Snapshot, Store
from catalogkit.spec import TITLE_CATALOG, CatalogSpec
from catalogkit.streaming.job import MAX_BATCH_BYTES, Changes, StreamJob

INCOMPLETE_OBJECTS = "incomplete_objects"


class FileIngest(StreamJob):
    """Watch a directory and append each new file's cleaned records to ``staging`` with an ``is_valid`` flag.

    Files whose header is missing a column are recorded in ``incomplete_objects``. Their records, along with all
    malformed records, are quarantined in ``unsound_records``.
    """

    def __init__(self, store: Store, folder: str, spec: CatalogSpec = TITLE_CATALOG):
        super().__init__(store)
        self.folder = folder
        self.spec = spec

    def stream(self) -> DataFrame:
        return stream_lines(self.store.spark, self.folder, MAX_BATCH_BYTES)

    def capture(self, batch_df: DataFrame) -> DataFrame:
        return number_lines(batch_df)

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        headers_df, records_df = parse_lines(batch_df, self.folder)
        return Changes(
            append={
                STAGING: self._staged(sound_rows(records_df, self.spec)),
                UNSOUND_RECORDS: unsound_records(records_df, self.spec),
                INCOMPLETE_OBJECTS: headers_df.filter(~is_complete(self.spec)),
            }
        )

    def result(self) -> DataFrame:
        tables = self.store.snapshot()
        if STAGING in tables:
            return tables[STAGING]
        return self._staged(
            self.store.spark.createDataFrame(
                [], f"object_key string, {self.spec.raw_schema}"
            )
        )

    def _staged(self, df: DataFrame) -> DataFrame:
        return to_staging_rows(
            df.withColumn("is_valid", is_valid(self.spec)), self.spec
        )
