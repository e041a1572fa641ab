"""Tests for physical plan properties that affect scalability."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64
from catalogkit.operators import reports, search_log
from catalogkit.operators.cleaning import nullify_missing
from catalogkit.operators.constraints import find_limit_violations
from catalogkit.operators.dimensions import lookup_ids, explode_tokens
from catalogkit.operators.frames import push_down_key_filter
from catalogkit.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_lookup_table,
    with_group_aggregates,
)
from catalogkit.operators.ordering import SLICE, SlicedWindow
from catalogkit.operators.set_similarity import generate_candidate_pairs
from catalogkit.scratch import spool
from catalogkit.session import session_settings
from catalogkit.spec import DIRECTORS, TITLE_CATALOG
from tests.samples import collect_sorted_rows


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot_export(spark):
    """Yield a skewed export with one key and one director in a third of the rows, with AQE skew handling disabled."""
    exprs = dict.fromkeys(TITLE_CATALOG.raw_columns, "string(id)")
    exprs |= dict.fromkeys(["show_id", "director"], "if(id % 3 = 0, 'hot', string(id))")
    export_df = spool(
        spark.range(0, 60_000, 1, 8).selectExpr(
            *(f"{expr} as {name}" for name, expr in exprs.items())
        )
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, settings):
        yield export_df


def assert_partitions_balanced(df, n_rows):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 12


def test_id_lookup_balances_partitions_with_hot_key(hot_export):
    dimension_df = spool(
        hot_export.select(
            xxhash64("director").alias("id"), col("director").alias("name")
        ).distinct()
    )
    assert_partitions_balanced(
        lookup_ids(
            explode_tokens(hot_export, DIRECTORS, "title"), dimension_df, DIRECTORS
        ),
        60_000,
    )


def test_group_aggregates_balance_partitions_with_hot_key(hot_export):
    assert_partitions_balanced(
        with_group_aggregates(hot_export, ["show_id"], count("*").alias("n")), 60_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, hot_export, how):
    facts_df = spark.range(3000).selectExpr(
        "id", "case id % 4 when 0 then 7 when 1 then -7 when 2 then id end as key"
    )
    lookup_df = spark.range(100).selectExpr("id as key", "-id as value")
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_candidate_pair_generation_balances_partitions_with_hot_member(
    spark, hot_export
):
    sets_df = spark.range(300).selectExpr(
        "'star' as member", "id as set_id", "1 as size", "1 as n_owners"
    )
    assert_partitions_balanced(
        generate_candidate_pairs(sets_df, Fraction(1, 2), pairs_per_task=100),
        300 * 299 // 2,
    )


def test_fits_broadcast_uses_uncompressed_size(spark):
    df = spool(
        spark.range(0, 5_000, 1, 1).selectExpr("id", "repeat('header', 200) as text")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(spool(df.select("id")))


def test_key_filter_is_pushed_down_only_for_small_batches(spark):
    stored_df = spool(spark.range(5_000))
    assert "PushedFilters: [In(id, [3,4])]" in get_final_plan(
        push_down_key_filter(stored_df, spark.range(3, 5), "id")
    )
    assert push_down_key_filter(stored_df, spark.range(2_000), "id").count() == 5_000


def test_sliced_window_splits_hot_key_evenly(hot_export):
    sliced_df = SlicedWindow(["show_id"], ["title"]).slice(hot_export)
    assert sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 4_000


def test_lookup_is_broadcast_only_if_measured_size_is_below_threshold(spark):
    def get_join_plan(n_rows):
        lookup_df = materialize_lookup_table(
            spark.range(n_rows).select(xxhash64("id").alias("id"))
        )
        return get_final_plan(spark.range(10).join(lookup_df, "id", "left"))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "BroadcastHashJoin" in get_join_plan(100)
        assert "Broadcast" not in get_join_plan(50_000)


def test_explode_tokens_and_limit_checks_prune_columns_and_do_not_shuffle(awkward):
    export_df = nullify_missing(awkward["catalog_export"])
    for df in (
        explode_tokens(export_df, DIRECTORS, "show_id"),
        find_limit_violations(export_df),
    ):
        plan = get_final_plan(df)
        assert "Exchange" not in plan
        assert all(
            columns.count(":") <= 2
            for columns in re.findall(r"ReadSchema: struct<(.*?)>", plan)
        )


def test_rankings_apply_window_group_limit_before_shuffle(awkward, like_a_cluster):
    for df in (
        reports.top_directors_by_country(awkward),
        search_log.rank_completions(awkward["search_requests"]),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(df))
