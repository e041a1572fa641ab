"""Queries for searching, sorting and serving the stored catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import (
    search,
    search_log,
    sketches,
    staleness,
    substring_index,
)
from catalogkit.operators.cleaning import nullify_missing
from catalogkit.operators.nesting import format_for_display
from catalogkit.plans.database import fetch_for_search, normalized_tables, private_copy
from catalogkit.plans.exports import export_json
from catalogkit.queries.workspace import create_scratch_store, publish_and_read
from catalogkit.sources.jdbc import trial_database
from catalogkit.sources.json_lines import read_json_lines
from catalogkit.sources.tables import TableFolder
from catalogkit.spec import TITLE_CATALOG

# Covers each LIKE wildcard and escape sequence, two terms with regex-only metacharacters, and the empty term.
WILDCARD_TERMS = (
    "r_d",
    "the%of",
    "100%",
    r"100\%",
    r"\_",
    r"\\",
    r"\red",
    "(",
    ".*",
    "",
)


def catalog_search(
    spark: SparkSession, data_dir: str, term: str | None = "red"
) -> DataFrame:
    """Return matching titles with their directors, countries and categories, sorted by title."""
    return search.search(TableFolder(spark, data_dir), term)


def catalog_database_search(
    spark: SparkSession, data_dir: str, term: str | None = "r_d"
) -> DataFrame:
    """Copy the stored catalog unchanged into isolated tables in a relational database, and search the copy."""
    tables = normalized_tables(TableFolder(spark, data_dir))
    with trial_database(spark) as database, private_copy(
        tables, database
    ) as catalog_copy:
        return search.search(fetch_for_search(catalog_copy, term), term)


def catalog_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalog as sorted JSON Lines and read the documents back."""
    export_dir = export_json(TableFolder(spark, data_dir), create_scratch_store(spark))
    return read_json_lines(spark, export_dir, TITLE_CATALOG.document_schema)


def catalog_browse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default browse view: all titles, with values formatted as display strings."""
    return format_for_display(search.search(TableFolder(spark, data_dir)))


def title_search_wildcards(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = WILDCARD_TERMS
) -> DataFrame:
    """Return the titles matching each term, with support for LIKE wildcards and escapes."""
    return search.match_each_term(
        TableFolder(spark, data_dir)["titles"].select("show_id", "title"),
        "title",
        terms,
    )


def title_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's sort position under dictionary and binary collation."""
    return search.sort_positions(TableFolder(spark, data_dir)["titles"])


def search_any_field(
    spark: SparkSession, data_dir: str, term: str = "tal"
) -> DataFrame:
    """Search title, description and linked names for a term, and flag which fields match."""
    return search.search_any_field(TableFolder(spark, data_dir), term)


def search_facets(
    spark: SparkSession, data_dir: str, term: str | None = "red"
) -> DataFrame:
    """Count search results by facet: type, rating, year, director, country and category."""
    return search.facets(TableFolder(spark, data_dir), term)


def search_ranked(
    spark: SparkSession, data_dir: str, query: str = "red river lighthouse"
) -> DataFrame:
    """Compute BM25 relevance scores for a multi-word query over title and description."""
    return search.rank_by_relevance(TableFolder(spark, data_dir)["titles"], query)


def search_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each title's page number (50 titles per page), and return the first and last title of each page."""
    return search.page_index(
        publish_and_read(
            "title_pages", search.paginate(TableFolder(spark, data_dir)["titles"])
        )
    )


def title_substring_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a trigram index of the titles, and return statistics per trigram."""
    index = publish_and_read(
        "title_grams",
        substring_index.build_index(TableFolder(spark, data_dir)["titles"]),
    )
    return substring_index.summarize_index(index)


def title_search_indexed(
    spark: SparkSession, data_dir: str, term: str = "red%river"
) -> DataFrame:
    """Store and search the trigram index, checking only the titles that contain all of the term's trigrams."""
    titles = TableFolder(spark, data_dir)["titles"].select("show_id", "title")
    return substring_index.search_index(
        publish_and_read("title_grams", substring_index.build_index(titles)),
        titles,
        term,
    )


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every logged search term against the full catalog, keeping terms with no matches."""
    tables = TableFolder(spark, data_dir)
    return search_log.match_logged_terms(tables["search_requests"], tables["titles"])


def search_replay_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure staleness by replaying each logged search against the stored titles and the titles as of request time."""
    tables = TableFolder(spark, data_dir)
    updates = nullify_missing(tables["catalog_updates"])
    return staleness.replay_searches(
        tables["search_requests"], updates, tables["titles"]
    )


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest title word by edit distance for each out-of-vocabulary search word."""
    tables = TableFolder(spark, data_dir)
    return search_log.suggest_spelling_corrections(
        tables["search_requests"], tables["titles"]
    )


def search_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the five most popular completions for each search prefix."""
    return publish_and_read(
        "completions",
        search_log.rank_completions(TableFolder(spark, data_dir)["search_requests"]),
    )


def search_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each typing session: keystroke and search counts, the final term and its match count."""
    tables = TableFolder(spark, data_dir)
    return search_log.summarize_sessions(tables["search_keystrokes"], tables["titles"])


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter search terms as candidates for result caching."""
    return sketches.find_frequent_terms(TableFolder(spark, data_dir)["search_requests"])
