from pyspark.sql import functions as F
from pyspark.sql.functions import length

from catalogkit.operators.cleaning import nullify_missing
from catalogkit.operators.sketches import (
    estimate_distinct_people,
    find_frequent_terms,
    build_people_sketches,
)
from catalogkit.plans.incremental import PEOPLE_SKETCHES, update_people_sketches
from catalogkit.queries.people import approx_people_by_country
from catalogkit.queries.searching import approx_frequent_terms
from tests.samples import folded, collect_sorted_rows


def test_distinct_people_estimate_is_exact_at_low_cardinality(
    spark, awkward, awkward_dir
):
    def parse_names(*cells):
        return {
            folded(name.strip(" "))
            for cell in cells
            for name in (cell or "").split(",")
        } - {""}

    people_by_country = {}
    for row in nullify_missing(awkward["catalog_export"]).collect():
        for country in parse_names(row.country) | {""}:
            people_by_country.setdefault(country, set()).update(
                parse_names(row.director, row.cast_names)
            )
    expected = {
        country: len(people) for country, people in people_by_country.items() if people
    }
    assert dict(approx_people_by_country(spark, awkward_dir).collect()) == expected


def test_merged_sketches_of_overlapping_loads_match_full_load_estimate(spark, store):
    def make_batch(start, end):
        column_exprs = (
            "'Peru' as country",
            "'Star' as director",
            "string(id) as cast_names",
        )
        return spark.range(start, end).selectExpr(*column_exprs)

    update_people_sketches(make_batch(0, 150_000), store)
    merged_df = update_people_sketches(make_batch(50_000, 200_000), store)[
        PEOPLE_SKETCHES
    ]
    assert collect_sorted_rows(
        estimate_distinct_people(merged_df)
    ) == collect_sorted_rows(
        estimate_distinct_people(build_people_sketches(make_batch(0, 200_000)))
    )
    assert (
        abs(estimate_distinct_people(merged_df).first().approx_people - 200_001) < 6_000
    )
    assert merged_df.agg(F.max(length("sketch"))).first()[0] < 140_000


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = """case when id % 3 = 0 then null when id % 1000 < 3 then 'Két'
        when id % 1000 = 7 then 'rare' else string(id) end"""
    requests_df = spark.range(1_500_000).selectExpr(f"{term_expr} as term")
    rows_by_term = {row.term: row for row in find_frequent_terms(requests_df).collect()}
    assert set(rows_by_term) == {"", "ket"}
    assert abs(rows_by_term[""].approx_count - 500_000) <= 1_500
    assert abs(rows_by_term["ket"].approx_count - 3_000) <= 1_500
    assert rows_by_term["ket"].n_rows == 1_500_000


def test_term_counts_are_exact_for_small_input(spark, awkward, awkward_dir):
    terms = [folded(row.term or "") for row in awkward["search_requests"].collect()]
    expected = {(term, terms.count(term), len(terms)) for term in terms}
    assert (
        set(collect_sorted_rows(approx_frequent_terms(spark, awkward_dir))) == expected
    )
