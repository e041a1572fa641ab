"""Mix data sources to target weights using systematic sampling.

A document's size is the word count of its full text; null and empty texts have size 0. A null source is treated as
a regular source, and a source with no words has target 0 and produces no rows. Every row counts as a document, even
if its doc_id is duplicated or null. The result depends on the rows and the seed, but not on row order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    nullif,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from catalogkit.functions.text import string_or_empty
from catalogkit.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    NON_WHITESPACE_PATTERN,
    LookupTable,
    with_doc_key,
    drop_duplicate_rows,
)
from catalogkit.operators.joins import lookup_join
from catalogkit.operators.ordering import SlicedWindow, with_position
from catalogkit.scratch import spool

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign the weights round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        indexed_df = with_position(
            sources_df, [asc_nulls_last("source")], "place", start=0
        )
        weight = lit([float(value) for value in weights])[
            (col("place") % len(weights)).cast("int")
        ]
        return indexed_df.withColumn("weight", weight).drop("place")

    return assign_weights


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def with_targets(
    sources_df: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` column that allocates ``total_share`` times the total word count across the sources.

    Expects a materialized DataFrame of (source, source_size, weight). Each target is capped at ``max_repeats`` times
    the source size, and the excess is redistributed to the other sources by weight. Each iteration runs one
    aggregation and raises the words per unit of weight, until no more sources reach their cap.
    """
    cap = col("source_size") * float(max_repeats)
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        totals = sources_df.agg(
            (
                F.sum("source_size") * total_share
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
            count_if(~is_capped).alias("n_open"),
        ).first()
        if not totals.weight or totals.n_open == n_uncapped:
            return sources_df.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        n_uncapped = totals.n_open


def _sample_copy_counts(
    keyed_df: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Return the key, source, size, source_size, target and ``copies`` for each row from ``with_doc_key``."""
    size = regexp_count(string_or_empty("row.text"), lit(NON_WHITESPACE_PATTERN)).cast(
        "bigint"
    )
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct("source").alias("stratum")
    sizes_df = spool(
        keyed_df.select(
            *DOC_KEY,
            col("row.source").cast("string").alias("source"),
            size.alias("size"),
        )
    )
    sources_df = spool(
        weights(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    rates_df = with_targets(sources_df, total_share, max_repeats).select(
        stratum,
        "source_size",
        "target",
        coalesce(try_divide("target", "source_size"), lit(0.0)).alias("expected"),
        (pmod(xxhash64(lit(seed), "source"), lit(2**20)) / 2**20).alias("offset"),
    )

    window = SlicedWindow(["stratum"], ["size", *DOC_KEY])
    ranked_df = window.with_row_number(
        window.slice(sizes_df.select("*", stratum)), "place"
    )
    # The expected copy count is constant within a source, so its prefix sum can be computed exactly as a product.
    prev_total, total = (
        floor(col("offset") + col("expected") * (col("place") - lag)) for lag in (1, 0)
    )
    return lookup_join(spool(ranked_df), spool(rates_df), ["stratum"]).withColumn(
        "copies", total - prev_total
    )


def build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document: doc_id, source, size, source_size, target, copies and ``taken`` (words sampled).

    Within each source, expected copy counts are accumulated from a single random offset. A document is sampled once
    per integer in its interval, which is its expected count rounded down or up. Documents are ordered by size, so a
    source's sampled word count differs from its target by less than its longest document. Large sources are split
    across many tasks.
    """
    return _sample_copy_counts(
        with_doc_key(docs), weights, total_share, max_repeats, seed
    ).select(
        nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to the copy counts of ``build_mix_plan``, preserving all columns."""
    keyed_df = with_doc_key(docs)
    plan_df = _sample_copy_counts(
        keyed_df, weights, total_share, max_repeats, seed
    ).filter("copies > 0")
    copy_counts = LookupTable(
        plan_df.groupBy(*DOC_KEY).agg(F.sum("copies").alias("copies"))
    )
    sampled_df = drop_duplicate_rows(copy_counts.join_to(keyed_df, DOC_KEY))
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
