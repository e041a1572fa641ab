"""Scratch stores for queries that write, so that the input tables are never modified."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators.cleaning import nullify_missing
from catalogkit.scratch import new_scratch_path
from catalogkit.sources.store import Store
from catalogkit.sources.tables import TableFolder


def read_cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat export and convert missing values to null."""
    return nullify_missing(TableFolder(spark, data_dir)["catalog_export"])


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_seeded_store(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> Store:
    """Create a scratch store whose first version is a copy of the named tables."""
    tables = TableFolder(spark, data_dir)
    store = create_scratch_store(spark)
    store.publish({name: tables[name] for name in table_names})
    return store


def publish_and_read(name: str, df: DataFrame) -> DataFrame:
    """Publish a DataFrame as a table in a new scratch store and read it back."""
    return create_scratch_store(df.sparkSession).publish({name: df})[name]
