"""Load, search, export and maintain a catalog. Locations are paths or URIs that Spark can reach."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from catalogkit.files import SourceUnavailable, require_readable
from catalogkit.operators.cleaning import nullify_missing
from catalogkit.operators.nesting import format_for_display, with_display_headers
from catalogkit.operators.search import search_page
from catalogkit.plans import incremental
from catalogkit.plans.database import fetch_for_search, write_catalog
from catalogkit.plans.exports import export_csv, export_json
from catalogkit.plans.migration import Migration
from catalogkit.plans.refresh import (
    LoadRefused,
    load_typed_table,
    refresh_from_csv,
    refresh_from_folder,
)
from catalogkit.queries import (
    inspection,
    learned,
    loads,
    maintenance,
    normalization,
    people,
    reporting,
    searching,
    streams,
)
from catalogkit.scratch import spool_scope
from catalogkit.session import build_session
from catalogkit.sources import json_lines
from catalogkit.sources.csv import UnsoundExport
from catalogkit.sources.jdbc import (
    DatabaseNotConfigured,
    DatabaseWriteError,
    get_configured_database,
)
from catalogkit.sources.store import ConcurrentPublish, Snapshot, Store
from catalogkit.sources.tables import SCHEMAS, open_tables, stream_parquet
from catalogkit.spec import CATEGORIES, TITLE_CATALOG, Tables
from catalogkit.streaming.ingest import FileIngest
from catalogkit.streaming.job import MAX_BATCH_BYTES, FeedOutOfOrder, StreamJob
from catalogkit.streaming.searches import Debounce, SearchResults, TrendingTerms, Visits
from catalogkit.streaming.updates import (
    DimensionGrowth,
    EntityUpserts,
    NameCounts,
    SearchIndex,
    UpdateQuality,
)

# Input and configuration errors. These are reported as a one-line message instead of a traceback.
EXPECTED_ERRORS = (
    ConcurrentPublish,
    DatabaseNotConfigured,
    DatabaseWriteError,
    FeedOutOfOrder,
    LoadRefused,
    SourceUnavailable,
    UnsoundExport,
)

# Streaming jobs that only need an input feed: job name -> (feed name, job factory).
FEED_JOBS: dict[str, tuple[str, Callable[[Store], StreamJob]]] = {
    "update-quality": ("catalog_updates", UpdateQuality),
    "debounce": ("search_keystrokes", Debounce),
    "trending": ("search_requests", TrendingTerms),
    "visits": ("search_requests", Visits),
}

# Streaming jobs that also need an initial catalog.
CATALOG_JOBS: dict[str, tuple[str, Callable[[Store, Tables], StreamJob]]] = {
    "upserts": (
        "catalog_updates",
        lambda store, catalog: EntityUpserts(store, catalog["titles"]),
    ),
    "dimensions": ("catalog_updates", DimensionGrowth),
    "category-counts": (
        "catalog_updates",
        lambda store, catalog: NameCounts(store, catalog, CATEGORIES),
    ),
    "search-index": (
        "catalog_updates",
        lambda store, catalog: SearchIndex(store, catalog["titles"]),
    ),
    "answers": (
        "search_requests",
        lambda store, catalog: SearchResults(store, catalog["titles"]),
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            inspection,
            normalization,
            searching,
            maintenance,
            reporting,
            people,
            learned,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _print_publish_result(snapshot: Snapshot) -> None:
    print(json.dumps({"version": snapshot.version, **snapshot.notes}))


def _print_page(catalog: Tables, options: argparse.Namespace) -> None:
    page_df = search_page(catalog, options.term, options.page, options.page_size)
    if options.table:
        with_display_headers(format_for_display(page_df)).show(
            options.page_size, truncate=False
        )
    else:
        for (json_line,) in page_df.select(
            to_json(struct("*"), json_lines.OPTIONS)
        ).collect():
            print(json_line)


def _run_stream_job(
    job: StreamJob, stream_df: DataFrame, options: argparse.Namespace
) -> None:
    if options.every:
        job.follow(stream_df, options.every)
    else:
        job.catch_up(stream_df)


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a CSV export into a store, replacing the previous load."""
    database = get_configured_database(spark) if options.database else None
    snapshot = refresh_from_csv(
        options.source,
        Store(spark, options.target),
        strict=options.strict,
        run_id=options.run_id,
    )
    _print_publish_result(snapshot)
    if database:
        write_catalog(snapshot, database)
    if options.term is not None:
        _print_page(snapshot, options)


def load_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files with inconsistent headers into a store, quarantining invalid files and records."""
    _print_publish_result(
        refresh_from_folder(options.source, Store(spark, options.target))
    )


def load_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load any CSV source into one table of a store, with column types inferred from all its values."""
    snapshot = load_typed_table(
        options.source, Store(spark, options.target), options.name
    )
    print(
        json.dumps(
            {
                "version": snapshot.version,
                "columns": dict(snapshot[options.name].dtypes),
            }
        )
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy an existing catalog into a store, so that it can be maintained there."""
    catalog = open_tables(spark, options.catalog)
    _print_publish_result(
        Store(spark, options.target).publish(
            {name: catalog[name] for name in TITLE_CATALOG.tables}
        )
    )


def load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Atomically replace the tables in the configured database with those of a catalog."""
    write_catalog(open_tables(spark, options.catalog), get_configured_database(spark))


def migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate a CSV file or folder into the configured database. Rejects are quarantined in the store, with reasons."""
    migration = Migration(
        options.source, get_configured_database(spark), Store(spark, options.target)
    )
    print(json.dumps(asdict(migration.run())))


def search_titles(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a page of the titles that match a term. Without --catalog, search the configured database."""
    if options.catalog:
        _print_page(open_tables(spark, options.catalog), options)
    else:
        _print_page(
            fetch_for_search(get_configured_database(spark), options.term), options
        )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a catalog as sorted JSON lines or flat CSV, and print the output folder."""
    export_fn = export_json if options.format == "json" else export_csv
    print(export_fn(open_tables(spark, options.catalog), Store(spark, options.target)))


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet table of upserts and deletes into the catalog of a store."""
    require_readable(spark, options.source)
    require_readable(spark, options.target)
    updates_df = spark.read.schema(SCHEMAS["catalog_updates"]).parquet(options.source)
    _print_publish_result(
        incremental.merge_updates(
            nullify_missing(updates_df), Store(spark, options.target)
        )
    )


def prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop orphaned links and unreferenced dimension rows from the catalog of a store."""
    require_readable(spark, options.target)
    _print_publish_result(incremental.prune_orphans(Store(spark, options.target)))


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new CSV files from a folder to a store's staging table."""
    require_readable(spark, options.source)
    job = FileIngest(Store(spark, options.target), options.source)
    _run_stream_job(job, job.stream(), options)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over new Parquet files in a folder."""
    require_readable(spark, options.source)
    store = Store(spark, options.target)
    if options.job in FEED_JOBS:
        feed, create_feed_job = FEED_JOBS[options.job]
        job = create_feed_job(store)
    else:
        feed, create_catalog_job = CATALOG_JOBS[options.job]
        job = create_catalog_job(store, open_tables(spark, options.catalog))
    _run_stream_job(
        job,
        stream_parquet(spark, options.source, SCHEMAS[feed], MAX_BATCH_BYTES),
        options,
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables; show the first rows or write all rows to --output."""
    require_readable(spark, options.source)
    result_df = discover_queries()[options.name](spark, options.source)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="catalogkit", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    refresh_parser = add_command("refresh", refresh, "source", "target")
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse the whole export if any row is bad",
    )
    refresh_parser.add_argument(
        "--run-id", help="names the export; run again with the same id to resume"
    )
    refresh_parser.add_argument(
        "--database",
        action="store_true",
        help="then copy the load into the configured database",
    )
    add_command("load-folder", load_folder, "source", "target")
    add_command("load-table", load_table, "source", "target", "name")
    add_command("publish", publish, "catalog", "target")
    add_command("load-database", load_database, "catalog")
    add_command("migrate", migrate, "source", "target")

    search_parser = add_command("search", search_titles)
    search_parser.add_argument("--catalog")
    for subparser in (refresh_parser, search_parser):
        subparser.add_argument(
            "--term", help="%% and _ are wildcards, and a backslash escapes them"
        )
        subparser.add_argument("--page", type=int, default=1)
        subparser.add_argument("--page-size", type=int, default=50)
        subparser.add_argument(
            "--table", action="store_true", help="print a table instead of JSON lines"
        )

    add_command("export", export, "catalog", "target").add_argument(
        "--format", choices=["json", "csv"], default="json"
    )
    add_command("merge", merge, "source", "target")
    add_command("prune", prune, "target")

    ingest_parser = add_command("ingest", ingest, "source", "target")
    stream_parser = add_command("stream", stream, "source", "target")
    stream_parser.add_argument("job", choices=[*FEED_JOBS, *CATALOG_JOBS])
    stream_parser.add_argument(
        "--catalog", help=f"the catalog to start from, for {', '.join(CATALOG_JOBS)}"
    )
    for subparser in (ingest_parser, stream_parser):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for instance every '30 seconds'",
        )

    query_parser = add_command("query", query, "source")
    query_parser.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.run is stream and options.job in CATALOG_JOBS and not options.catalog:
        parser.error(f"the job {options.job} needs --catalog")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("catalogkit").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        with spool_scope(spark):
            options.run(spark, options)
    except EXPECTED_ERRORS as error:
        print(f"catalogkit: {error}", file=sys.stderr)
        return 1
    return 0
