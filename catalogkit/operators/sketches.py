"""Approximate aggregations that use bounded-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from catalogkit.functions.lists import name_keys
from catalogkit.functions.text import normalize_text, string_or_empty
from catalogkit.operators.people import people_tokens
from catalogkit.scratch import materialize
from catalogkit.spec import COUNTRIES

ALL_COUNTRIES = ""

# A theta sketch keeps the 2**14 smallest hashes: 128 KiB at most, with a standard error of 0.8%.
THETA_LG_ENTRIES = 14

# Each map task emits one sketch per group. Pre-merge them in this many shards so no reducer receives them all.
N_SHARDS = 64


def build_people_sketches(df: DataFrame) -> DataFrame:
    """Build a theta sketch of distinct people per normalized country, plus a global one under ``ALL_COUNTRIES``."""
    country_keys = array_union(name_keys(COUNTRIES), array(lit(ALL_COUNTRIES)))
    return merge_people_sketches(
        people_tokens(df, country_keys.alias("groups"))
        .select(
            explode("groups").alias("country_key"), xxhash64("name_key").alias("person")
        )
        .groupBy("country_key", spark_partition_id() % N_SHARDS)
        .agg(theta_sketch_agg("person", THETA_LG_ENTRIES).alias("sketch"))
    )


def merge_people_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches per country, for example across loads. A person in multiple sketches is counted once."""
    return sketches.groupBy("country_key").agg(
        theta_union_agg("sketch", THETA_LG_ENTRIES).alias("sketch")
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "country_key", theta_sketch_estimate("sketch").alias("approx_people")
    )


def find_frequent_terms(requests: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return all normalized terms with a relative frequency of at least ``min_support``, and none below half of it.

    A frequent-items sketch that tracks m terms has an error of at most 3.5/m of the row count. It is sized to keep
    the error within a quarter of ``min_support``, and the cutoff is set halfway between the two bounds.
    """
    n_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    shards = materialize(
        requests.select(string_or_empty(normalize_text("term")).alias("term"))
        .groupBy(pmod(xxhash64("term"), lit(N_SHARDS)).alias("shard"))
        .agg(
            call_function("approx_top_k", "term", lit(top_k), lit(n_tracked)).alias(
                "top"
            ),
            count("*").alias("n_rows"),
        )
    )
    return (
        shards.select(inline("top").alias("term", "approx_count"))
        .withColumn("n_rows", shards.agg(F.sum("n_rows")).scalar())
        .filter(col("approx_count") >= 0.75 * min_support * col("n_rows"))
    )
