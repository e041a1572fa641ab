"""Replay stored feeds through the streaming jobs in micro-batches, restarting the job before each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators.csv_objects import is_fetched
from catalogkit.queries.workspace import create_scratch_store
from catalogkit.scratch import new_scratch_path
from catalogkit.sources.csv_folder import write_objects
from catalogkit.sources.tables import TableFolder
from catalogkit.spec import CATEGORIES
from catalogkit.streaming.ingest import FileIngest
from catalogkit.streaming.replay import replay, split_by_arrival
from catalogkit.streaming.searches import Debounce, SearchResults, TrendingTerms, Visits
from catalogkit.streaming.updates import (
    DimensionGrowth,
    EntityUpserts,
    NameCounts,
    SearchIndex,
    UpdateQuality,
)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetched CSV objects through a watched directory and return the staging table."""
    job = FileIngest(create_scratch_store(spark), new_scratch_path(spark, "inbox"))
    fetched_objects = TableFolder(spark, data_dir)["export_files"].filter(is_fetched())
    for batch_path in split_by_arrival(fetched_objects, "fetched_at"):
        write_objects(
            spark.read.schema(fetched_objects.schema).parquet(batch_path), job.folder
        )
        job.catch_up(job.stream())
    return job.result()


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed upserts and deletes and return the titles table, with tombstones for deleted keys."""
    tables = TableFolder(spark, data_dir)
    return replay(
        EntityUpserts(create_scratch_store(spark), tables["titles"]),
        tables["catalog_updates"],
    )


def stream_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in the update stream with their existing or newly assigned dimension IDs."""
    tables = TableFolder(spark, data_dir)
    return replay(
        DimensionGrowth(create_scratch_store(spark), tables), tables["catalog_updates"]
    )


def stream_update_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of duplicate, late and invalid updates and of unparseable dates."""
    return replay(
        UpdateQuality(create_scratch_store(spark)),
        TableFolder(spark, data_dir)["catalog_updates"],
    )


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per category before and after applying the update stream."""
    tables = TableFolder(spark, data_dir)
    counts = replay(
        NameCounts(create_scratch_store(spark), tables, CATEGORIES),
        tables["catalog_updates"],
    )
    return counts.withColumnRenamed("name_key", "category_key")


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update stream to the stored title substring index and summarize the changes per trigram."""
    tables = TableFolder(spark, data_dir)
    return replay(
        SearchIndex(create_scratch_store(spark), tables["titles"]),
        tables["catalog_updates"],
    )


def stream_search_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches triggered by the keystroke stream after a one-second debounce."""
    return replay(
        Debounce(create_scratch_store(spark)),
        TableFolder(spark, data_dir)["search_keystrokes"],
    )


def stream_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first ten matches for each streamed search request."""
    tables = TableFolder(spark, data_dir)
    return replay(
        SearchResults(create_scratch_store(spark), tables["titles"]),
        tables["search_requests"],
    )


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by visitor count over a one-day window that slides every six hours."""
    return replay(
        TrendingTerms(create_scratch_store(spark)),
        TableFolder(spark, data_dir)["search_requests"],
    )


def stream_search_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed search requests into visits using a 30-minute inactivity gap."""
    return replay(
        Visits(create_scratch_store(spark)),
        TableFolder(spark, data_dir)["search_requests"],
    )
