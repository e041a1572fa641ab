"""Denormalized views and reports over the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.functions import lists
from catalogkit.operators import nesting, reports
from catalogkit.plans.exports import export_csv
from catalogkit.queries.workspace import create_scratch_store
from catalogkit.sources.csv import read_csv
from catalogkit.sources.tables import TableFolder
from catalogkit.spec import TITLE_CATALOG

LIST_NAMES = [item.dimension for item in TITLE_CATALOG.lists]


def catalog_flat_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles, directors, countries and categories into one wide table for reporting tools."""
    singular_names = {
        "directors": "director",
        "countries": "country",
        "categories": "category",
    }
    flat_df = nesting.flatten_links(TableFolder(spark, data_dir)).withColumnsRenamed(
        singular_names
    )
    return flat_df.select(
        "show_id",
        "title",
        *(
            column
            for name in singular_names.values()
            for column in (f"{name}_id", name)
        ),
    )


def group_concat_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's linked names as comma-separated strings (null if none), for clients without array support."""
    return nesting.with_concatenated_names(TableFolder(spark, data_dir)).select(
        "show_id", "title", *LIST_NAMES
    )


def list_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the comma-separated names from ``group_concat_distinct`` back into arrays, as a client would."""
    return group_concat_distinct(spark, data_dir).withColumns(
        {name: lists.split_names(name) for name in LIST_NAMES}
    )


def catalog_flatten_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as flat CSV with comma-separated lists, and read the records back."""
    return read_csv(
        spark,
        export_csv(TableFolder(spark, data_dir), create_scratch_store(spark)),
        TITLE_CATALOG.flat_schema,
    )


def director_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per director, with all their titles and first and last release years."""
    return reports.build_filmographies(TableFolder(spark, data_dir))


def director_filmography_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each director's titles, 50 per page, to bound row size for directors with many titles."""
    return reports.paginate_filmographies(TableFolder(spark, data_dir), page_size=50)


def category_country_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles by category, country and type, with all subtotals."""
    return reports.build_category_country_cube(TableFolder(spark, data_dir))


def catalog_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly title additions and running totals per category."""
    return reports.compute_monthly_growth(TableFolder(spark, data_dir))


def top_directors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors by title count for each production country."""
    return reports.top_directors_by_country(TableFolder(spark, data_dir))


def country_coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared title count and lift for each pair of co-producing countries."""
    return reports.compute_coproduction_lift(TableFolder(spark, data_dir))


def duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize running times and season counts per category."""
    return reports.compute_duration_stats(TableFolder(spark, data_dir))


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a country for each title that has none, based on its directors' other titles."""
    return reports.infer_missing_countries(TableFolder(spark, data_dir))
