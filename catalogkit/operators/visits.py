"""Sessionization of each visitor's requests into visits, separated by an inactivity timeout.

A *partial visit* aggregates one term's requests over part of a visit. A single request is a partial visit, and merging
partial visits yields partial visits, so the same code handles a full log and a stream that keeps open visits across batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from catalogkit.functions.text import string_or_empty
from catalogkit.functions.times import interval, window_start
from catalogkit.operators.joins import lookup_join
from catalogkit.operators.search_log import term_key
from catalogkit.scratch import spool

VISIT_TIMEOUT = timedelta(minutes=30)


def to_partial_visits(requests: DataFrame) -> DataFrame:
    """Convert requests to partial visits. Expects deduplicated requests with a non-null ``visitor_id``."""
    return requests.select(
        "visitor_id",
        col("requested_at").alias("started_at"),
        col("requested_at").alias("ended_at"),
        term_key().alias("term_key"),
        lit(1).cast("bigint").alias("n_requests"),
        struct(
            "requested_at", "request_id", string_or_empty("term").alias("term")
        ).alias("last"),
    )


def merge_partial_visits(
    partial_visits: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Merge into one row per visit and term, spanning the whole visit. A gap of exactly ``timeout`` does not end a visit.

    Partial visits that start in the same ``timeout``-wide bucket always belong to the same visit. Window functions
    therefore run only over a visitor's buckets, whose count is bounded by the time range, not the number of requests.
    """
    bucketed = partial_visits.withColumn("slot", window_start("started_at", timeout))
    window = Window.partitionBy("visitor_id").orderBy("slot")
    expires_at = F.max("until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(timeout)
    visit_bounds = (
        bucketed.groupBy("visitor_id", "slot")
        .agg(F.min("started_at").alias("since"), F.max("ended_at").alias("until"))
        .withColumn(
            "opening",
            when(expires_at.isNull() | (col("since") > expires_at), col("since")),
        )
        .withColumn("started_at", F.max("opening").over(window))
        .withColumn(
            "ended_at",
            F.max("until").over(Window.partitionBy("visitor_id", "started_at")),
        )
    )
    return (
        lookup_join(
            bucketed.drop("started_at", "ended_at"),
            spool(visit_bounds),
            ["visitor_id", "slot"],
        )
        .groupBy("visitor_id", "started_at", "ended_at", "term_key")
        .agg(F.sum("n_requests").alias("n_requests"), F.max("last").alias("last"))
    )


def summarize_visits(partial_visits: DataFrame) -> DataFrame:
    """Aggregate merged partial visits into each visit's request count, distinct term count and last raw term."""
    return partial_visits.groupBy("visitor_id", "started_at", "ended_at").agg(
        F.sum("n_requests").alias("n_requests"),
        count("term_key").alias("n_terms"),
        F.max("last")["term"].alias("last_term"),
    )
