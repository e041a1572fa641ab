"""Point-in-time replay of logged searches against the catalog as of each request.

No catalog snapshots are rebuilt. Each update removes one label and adds another, so the distinct terms are matched
against these deltas once, and a request's counts are its term's running totals at the request time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from catalogkit.functions.patterns import covers, term_pattern
from catalogkit.functions.text import normalize_text
from catalogkit.operators.joins import lookup_join
from catalogkit.operators.matching import TitleIndex
from catalogkit.operators.ordering import SlicedWindow, top_n_per_group
from catalogkit.operators.updates import FEED_ORDER, is_upsert, filter_valid_updates
from catalogkit.scratch import spool, spool_result
from catalogkit.session import run_concurrently
from catalogkit.spec import TITLE_CATALOG, CatalogSpec

# Maximum number of request timestamps attached to each pattern. Most patterns have fewer.
MAX_CARRIED_TIMESTAMPS = 32


def _compute_label_deltas(
    updates: DataFrame, entities: DataFrame, spec: CatalogSpec
) -> DataFrame:
    """Compute the entity count delta (``step``) per normalized ``text``, original ``stored_text`` and ``time``.

    Updates that leave the label unchanged net to zero.
    """
    state = struct(when(is_upsert(), normalize_text(spec.label)).alias("text")).alias(
        "state"
    )
    valid_updates = spool(
        filter_valid_updates(updates, spec)
        .select("show_key", *FEED_ORDER, state)
        .distinct()
    )
    stored = entities.select(
        normalize_text(spec.key).alias("show_key"),
        normalize_text(spec.label).alias("stored_text"),
    )
    original_labels = spool(
        stored.join(
            valid_updates.select("show_key").distinct(), "show_key", "left_semi"
        )
    )
    window = SlicedWindow(["show_key"], FEED_ORDER)
    return (
        window.with_previous(
            window.slice(
                lookup_join(valid_updates, original_labels, ["show_key"], "left")
            ),
            "state",
            "previous",
        )
        .withColumn(
            "replaced", expr("if(previous is null, stored_text, previous.text)")
        )
        .selectExpr(
            "stack(2, state.text, 1, replaced, -1) as (text, step)",
            "stored_text",
            "changed_at as time",
        )
        .filter("text is not null")
        .groupBy("text", "stored_text", "time")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )


def _compute_match_deltas(searches: DataFrame, label_deltas: DataFrame) -> DataFrame:
    """Compute the change in ``missed`` and ``outdated`` match counts per pattern and time.

    A delta only becomes visible at its pattern's next request. Up to the last attached timestamp, deltas are therefore
    pre-aggregated per request before any shuffle. Deltas with no later request are dropped; the rest keep their time.
    """
    patterns = (
        top_n_per_group(
            searches.select("pattern", "time").distinct(),
            ["pattern"],
            ["time"],
            MAX_CARRIED_TIMESTAMPS,
        )
        .groupBy("pattern")
        .agg(
            sort_array(collect_list("time")).alias("times"),
            (count("*") == MAX_CARRIED_TIMESTAMPS).alias("has_more"),
        )
    )
    changed_at = col("time")
    request_times = [get("times", i) for i in range(MAX_CARRIED_TIMESTAMPS)]
    visible_at = coalesce(
        *(
            when(changed_at <= requested_at, requested_at)
            for requested_at in request_times
        ),
        changed_at,
    )
    matches_stored = coalesce(covers("plain", "regex", "stored_text"), lit(False))
    return (
        TitleIndex.of_rows(label_deltas)
        .matches(patterns)
        .filter(
            col("has_more") | changed_at.isNull() | (changed_at <= array_max("times"))
        )
        .withColumn("time", visible_at)
        .groupBy("pattern", "time")
        .agg(
            F.sum(when(matches_stored, 0).otherwise(col("step"))).alias("missed"),
            F.sum(when(matches_stored, -col("step")).otherwise(0)).alias("outdated"),
        )
    )


def replay_searches(
    requests: DataFrame,
    updates: DataFrame,
    entities: DataFrame,
    spec: CatalogSpec = TITLE_CATALOG,
) -> DataFrame:
    """Return one row per request_id comparing its matches in the stored ``entities`` with its point-in-time matches.

    ``n_stored`` counts matches in the entities as given. ``n_current`` counts matches after applying the valid
    ``updates`` (preprocessed with ``nullify_missing``) made at or before the request time, regardless of arrival
    time. ``n_missed`` counts keys that match only after those updates, and ``n_outdated`` only before them.
    """
    spark = requests.sparkSession

    def build_result() -> DataFrame:
        deduplicated = requests.select(
            "request_id", col("requested_at").alias("time"), "term"
        ).distinct()
        searches = spool(
            deduplicated.select(
                "request_id", "time", term_pattern("term").alias("pattern")
            )
        )
        patterns = spool(searches.select("pattern").distinct())

        def count_stored_matches() -> DataFrame:
            matches = TitleIndex.build(entities, spec=spec).matches(patterns)
            return matches.groupBy("pattern").agg(F.sum("weight").alias("n_stored"))

        def compute_drift() -> DataFrame:
            match_deltas = spool(
                _compute_match_deltas(
                    searches, _compute_label_deltas(updates, entities, spec)
                )
            )
            # Deltas have a null request_id, so they sort before requests with the same timestamp.
            window = SlicedWindow(["pattern"], ["time", "request_id"])
            events = searches.unionByName(
                match_deltas, allowMissingColumns=True
            ).fillna(0, ["missed", "outdated"])
            totals = window.with_running_total(
                window.slice(events), "missed", "n_missed"
            )
            totals = window.with_running_total(totals, "outdated", "n_outdated")
            return totals.filter("request_id is not null").select(
                "request_id", "pattern", "n_missed", "n_outdated"
            )

        stored_counts, drift = run_concurrently(
            spark, lambda job: spool(job()), [count_stored_matches, compute_drift]
        )
        request_counts = lookup_join(drift, stored_counts, ["pattern"], "left").fillna(
            0, "n_stored"
        )
        n_current = "n_stored + n_missed - n_outdated as n_current"
        return request_counts.selectExpr(
            "request_id", "n_stored", n_current, "n_missed", "n_outdated"
        )

    return spool_result(spark, build_result)
