"""Reports over the normalized title catalog. Orphaned links and empty names are excluded from all counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    isnull,
    lead,
    lit,
    month,
    percentile,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from catalogkit.functions.cells import duration_amount, duration_unit
from catalogkit.functions.lists import array_or_empty
from catalogkit.operators.cleaning import filter_nonblank
from catalogkit.operators.joins import lookup_join
from catalogkit.operators.nesting import resolve_link_names, with_name_lists
from catalogkit.operators.ordering import SlicedWindow, max_by_weight, top_n_per_group
from catalogkit.scratch import materialize, spool
from catalogkit.spec import CATEGORIES, COUNTRIES, ListSpec, Tables

NO_VALUE = "(none)"


def _named_links(catalog: Tables, list_spec: ListSpec, output_col: str) -> DataFrame:
    """Return (show_id, ``output_col``) for links that resolve to a non-empty name."""
    return filter_nonblank(resolve_link_names(catalog, list_spec), "name").select(
        "show_id", col("name").alias(output_col)
    )


def _join_distinct_links(titles: DataFrame, *link_tables: DataFrame) -> DataFrame:
    """Join titles to each link table and deduplicate the result.

    The joins leave the rows partitioned by title, so deduplication needs no extra shuffle.
    """
    for link_table in link_tables:
        titles = titles.join(link_table, "show_id")
    return titles.distinct()


def paginate_filmographies(catalog: Tables, page_size: int = 1000) -> DataFrame:
    """Split each director's titles into pages of ``show_ids``, ordered by release year (nulls last) and key.

    No row or task holds more than one page, regardless of how many titles a director has. ``first_year`` and
    ``last_year`` give the range of known release years in the page.
    """
    director_titles = _join_distinct_links(
        catalog["titles"].select("show_id", "release_year"), catalog["titles_directors"]
    )
    window = SlicedWindow(["director_id"], ["undated", "release_year", "show_id"])
    numbered = window.with_row_number(
        window.slice(director_titles.withColumn("undated", isnull("release_year"))),
        "place",
    )
    known_year = when(col("release_year") > 0, col("release_year"))
    page_no = call_function("div", col("place") - 1, lit(page_size)) + 1
    pages = numbered.groupBy("director_id", page_no.alias("page_no")).agg(
        F.min(known_year).alias("first_year"),
        F.max(known_year).alias("last_year"),
        sort_array(collect_list(struct("place", "show_id")))["show_id"].alias(
            "show_ids"
        ),
    )
    return pages.join(
        catalog["directors"].select(col("id").alias("director_id")),
        "director_id",
        "left_semi",
    )


def build_filmographies(catalog: Tables) -> DataFrame:
    """Build one record per director with their ordered titles, release year range and categories.

    Each record holds the director's full title list. Sorting is done per page, so only the concatenation runs
    in a single task. Use ``paginate_filmographies`` if a list could be too large for one row.
    """
    filmographies = (
        paginate_filmographies(catalog)
        .groupBy("director_id")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            flatten(
                sort_array(collect_list(struct("page_no", "show_ids")))["show_ids"]
            ).alias("show_ids"),
        )
    )
    categories = (
        catalog["titles_directors"]
        .join(catalog["titles"], "show_id", "left_semi")
        .join(_named_links(catalog, CATEGORIES, "category"), "show_id")
        .groupBy("director_id")
        .agg(sort_array(collect_set("category")).alias("categories"))
    )
    return (
        catalog["directors"]
        .withColumnRenamed("id", "director_id")
        .join(filmographies, "director_id", "left")
        .join(categories, "director_id", "left")
        .withColumns(
            {
                "show_ids": array_or_empty("show_ids"),
                "categories": array_or_empty("categories"),
            }
        )
        .withColumn("n_titles", size("show_ids").cast("bigint"))
        .select(
            "director_id",
            "name",
            "n_titles",
            "first_year",
            "last_year",
            "show_ids",
            "categories",
        )
    )


def build_category_country_cube(catalog: Tables) -> DataFrame:
    """Count distinct titles by category, country and type, with all subtotals. Null marks a subtotal.

    In each dimension, a title is counted once per value and once in the subtotal. Plain sums are therefore exact
    without a distinct count, and titles with identical dimension values can be pre-aggregated before exploding.
    """

    def explode_with_subtotal(column: str) -> Column:
        names = array_remove(column, "")
        values = when(size(names) > 0, names).otherwise(array(lit(NO_VALUE)))
        return explode(concat(values, array(lit(None))))

    titles = catalog["titles"].select(
        "show_id", coalesce("type", lit(NO_VALUE)).alias("type")
    )
    return (
        with_name_lists(titles, catalog, [CATEGORIES, COUNTRIES])
        .groupBy("categories", "countries", "type")
        .count()
        .withColumn("category", explode_with_subtotal("categories"))
        .withColumn("country", explode_with_subtotal("countries"))
        .withColumn("type", explode(array("type", lit(None))))
        .groupBy("category", "country", "type")
        .agg(F.sum("count").alias("n_titles"))
    )


def compute_monthly_growth(catalog: Tables) -> DataFrame:
    """Count titles added per category and month, with a running total. Gaps between months are zero-filled."""
    dated = (
        catalog["titles"]
        .select("show_id", trunc("date_added", "month").alias("month"))
        .dropna()
    )
    monthly = (
        _join_distinct_links(dated, _named_links(catalog, CATEGORIES, "category"))
        .groupBy("category", "month")
        .count()
    )
    window = Window.partitionBy("category").orderBy("month")
    month_index = year("month") * 12 + month("month")
    n_gap_months = coalesce(lead(month_index).over(window) - month_index - 1, lit(0))
    return (
        monthly.withColumns(
            {"n_total": F.sum("count").over(window), "n_empty_after": n_gap_months}
        )
        .withColumn("offset", explode(sequence(lit(0), "n_empty_after")))
        .select(
            "category",
            add_months("month", "offset").alias("month_start"),
            when(col("offset") == 0, col("count")).otherwise(0).alias("n_added"),
            "n_total",
        )
    )


def _count_titles_by_director_and_country(catalog: Tables) -> DataFrame:
    """Return (director_id, director, country, n_titles). Director names are joined after counting to avoid skew."""
    directors = (
        filter_nonblank(catalog["directors"], "name")
        .select("id", "name")
        .toDF("director_id", "director")
    )
    titles = catalog["titles"].select("show_id")
    return (
        _join_distinct_links(
            titles,
            catalog["titles_directors"],
            _named_links(catalog, COUNTRIES, "country"),
        )
        .groupBy("director_id", "country")
        .agg(count("*").alias("n_titles"))
        .join(directors, "director_id")
    )


def top_directors_by_country(catalog: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` directors per country by title count, breaking ties by ascending name."""
    counts = _count_titles_by_director_and_country(catalog)
    ranked = top_n_per_group(counts, ["country"], [desc("n_titles"), "director"], n)
    return ranked.select("country", "place", "director", "n_titles")


def infer_missing_countries(catalog: Tables) -> DataFrame:
    """Infer a title's missing country as the most frequent country among its directors' other titles."""
    titles_without_country = spool(
        catalog["titles"]
        .select("show_id")
        .join(_named_links(catalog, COUNTRIES, "country"), "show_id", "left_anti")
    )
    votes = spool(_count_titles_by_director_and_country(catalog).drop("director"))
    inferred_countries = (
        lookup_join(
            _join_distinct_links(titles_without_country, catalog["titles_directors"]),
            votes,
            ["director_id"],
        )
        .groupBy("show_id", "country")
        .agg(F.sum("n_titles").alias("votes"))
        .groupBy("show_id")
        .agg(
            max_by_weight("country", "votes").alias("country"),
            F.max("votes").alias("n_votes"),
            F.sum("votes").alias("total_votes"),
        )
    )
    return titles_without_country.join(inferred_countries, "show_id", "left").fillna(
        0, ["n_votes", "total_votes"]
    )


def compute_coproduction_lift(catalog: Tables) -> DataFrame:
    """Compute ``lift`` (observed over expected co-occurrence) for each pair of countries that share titles.

    Titles are pre-aggregated by country set, so pairs are generated once per distinct set.
    Set size is bounded by the number of countries.
    """
    country_sets = materialize(
        _named_links(catalog, COUNTRIES, "country")
        .join(catalog["titles"], "show_id", "left_semi")
        .groupBy("show_id")
        .agg(sort_array(collect_set("country")).alias("countries"))
        .groupBy("countries")
        .count()
    )
    exploded = country_sets.select(
        "*", posexplode("countries").alias("position", "country_a")
    )
    country_totals = exploded.groupBy("country_a").agg(F.sum("count").alias("n_a"))
    n_titles = country_sets.agg(F.sum("count")).scalar()
    marginal_product = col("n_a").cast("double") * col("n_b")
    return (
        exploded.withColumn(
            "country_b",
            explode(F.slice("countries", col("position") + 2, size("countries"))),
        )
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("n_shared"))
        .join(country_totals, "country_a")
        .join(country_totals.toDF("country_b", "n_b"), "country_b")
        .withColumn(
            "lift", col("n_shared").cast("double") * n_titles / marginal_product
        )
        .select("country_a", "country_b", "n_shared", "n_a", "n_b", "lift")
    )


def compute_duration_stats(catalog: Tables) -> DataFrame:
    """Compute the count, min, max, mean and exact median of durations per category and unit.

    Amounts have at most four digits, so the statistics are computed from a histogram of bounded size.
    """
    durations = catalog["titles"].select(
        "show_id",
        duration_unit("duration").alias("unit"),
        duration_amount("duration").alias("amount"),
    )
    return (
        _join_distinct_links(durations, _named_links(catalog, CATEGORIES, "category"))
        .groupBy("category", "unit", "amount")
        .count()
        .groupBy("category", "unit")
        .agg(
            F.sum("count").alias("n_titles"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            (F.sum(col("amount") * col("count")) / F.sum("count")).alias("mean_amount"),
            percentile("amount", 0.5, col("count")).alias("median_amount"),
        )
    )
