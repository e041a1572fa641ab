"""Queries that profile source objects and exports before loading, and check constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from catalogkit.functions.dates import parse_date
from catalogkit.learning.record_repair import repair_records
from catalogkit.operators import constraints, csv_objects, dependencies, profiling
from catalogkit.operators.frames import ensure_min_partitions
from catalogkit.operators.free_dates import with_inferred_date
from catalogkit.queries.workspace import read_cleaned_export, publish_and_read
from catalogkit.scratch import new_scratch_path
from catalogkit.sources.csv_folder import read_objects, write_objects
from catalogkit.sources.tables import TableFolder

log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetched objects to files and read them into the raw schema, flagging malformed records.

    Objects that could not be fetched are published as ``fetch_failures``, and their counts by status are logged.
    """
    objects_df = TableFolder(spark, data_dir)["export_files"]
    objects_dir = new_scratch_path(spark, "objects")
    failures_df = publish_and_read(
        "fetch_failures", csv_objects.fetch_failures(objects_df)
    )
    if counts_by_status := dict(failures_df.groupBy("status").count().collect()):
        log.warning("objects that could not be fetched: %s", counts_by_status)
    write_objects(objects_df.filter(csv_objects.is_fetched()), objects_dir)
    _, records_df = read_objects(spark, objects_dir)
    return csv_objects.record_rows(records_df)


def csv_object_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, access-denied, empty and incomplete source objects, and the shape of each readable one."""
    objects_df = TableFolder(spark, data_dir)["export_files"]
    return csv_objects.audit(*csv_objects.parse_objects(objects_df), objects_df)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each fetched object from all of its values."""
    return csv_objects.infer_types(
        *csv_objects.parse_objects(TableFolder(spark, data_dir)["export_files"])
    )


def csv_repair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the fetched objects, realigning those with extra, missing or shifted fields."""
    _, records_df = csv_objects.parse_objects(
        ensure_min_partitions(TableFolder(spark, data_dir)["export_files"])
    )
    return repair_records(records_df)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row and column counts."""
    return profiling.shape(TableFolder(spark, data_dir)["catalog_export"])


def export_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's first five rows in a deterministic order, with its row and column counts."""
    return profiling.preview(read_cleaned_export(spark, data_dir))


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: missing count, distinct count, maximum length and most frequent value."""
    return profiling.profile_columns(TableFolder(spark, data_dir)["catalog_export"])


def export_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependency strength for each ordered pair of export columns."""
    return dependencies.profile_functional_dependencies(
        ensure_min_partitions(read_cleaned_export(spark, data_dir))
    )


def approx_cell_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of value length per export column, for sizing text columns."""
    return profiling.compute_length_quantiles(read_cleaned_export(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date in the export with its parsed value, which is null if no known format matches."""
    raw_df = TableFolder(spark, data_dir)["catalog_export"].select(
        "show_id", col("date_added").alias("raw_date")
    )
    return raw_df.withColumn("date_added", parse_date("raw_date"))


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``parse_mixed_dates``, with heuristics for two-digit years, weekdays, ordinals, time zones and missing days."""
    raw_df = TableFolder(spark, data_dir)["catalog_export"].select(
        "show_id", col("date_added").alias("raw_date")
    )
    return with_inferred_date(raw_df, "raw_date", "date_added")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate title keys and link keys in the export."""
    return constraints.find_key_violations(read_cleaned_export(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export rows with a missing key or title."""
    return constraints.find_missing_values(
        TableFolder(spark, data_dir)["catalog_export"]
    )


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export values and tokens that exceed their column's length limit or do not match its type."""
    return constraints.find_limit_violations(read_cleaned_export(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored links that reference a missing title or name."""
    return constraints.find_orphaned_links(TableFolder(spark, data_dir))
