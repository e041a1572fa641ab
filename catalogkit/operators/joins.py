"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from catalogkit.scratch import spool
from catalogkit.session import SHUFFLE_PARTITIONS

# A key is hot if its row count exceeds both the average partition size and this fraction of all rows, which caps
# the number of hot keys at about a hundred. Milder skew is left to adaptive query execution (AQE).
MIN_HOT_KEY_FRACTION = 0.01

# Target size of each salt bucket of a hot key, as a fraction of the average partition size.
SALT_BUCKET_FRACTION = 0.25

# Maximum uncompressed size of a broadcast table, as a multiple of the broadcast threshold.
MAX_EXPANSION = 8

SKETCH_SHARDS = 16
SKETCH_ITEMS = 1024

PAIRS_PER_TASK = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table fits the session's broadcast threshold, or False if its size is unknown.

    A large table of repetitive rows can compress well, so uncompressed size is also checked for all but the smallest files.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    stored_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if not threshold / MAX_EXPANSION < stored_bytes <= threshold:
        return stored_bytes <= threshold
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold * MAX_EXPANSION


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast or sort-merge hint based on its measured size.

    Sort-merge is the fallback because AQE can split skewed partitions in a sort-merge join of two plain shuffles.
    """
    lookup_df = spool(df)
    return lookup_df.hint("broadcast" if fits_broadcast(lookup_df) else "merge")


def salt_count(
    key: Column, hot_key_counts: Mapping[int, int], rows_per_partition: float
) -> Column:
    """Return the number of salt buckets for a numeric key, which is 1 unless the key is hot."""
    bucket_counts = {
        hot_key: math.ceil(n_rows / (SALT_BUCKET_FRACTION * rows_per_partition))
        for hot_key, n_rows in hot_key_counts.items()
    }
    bucket_count_map = create_map(
        *(
            lit(value).cast("bigint")
            for value in chain.from_iterable(bucket_counts.items())
        )
    )
    return when(key.isin(*bucket_counts), bucket_count_map[key]).otherwise(1)


def add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    """Add a retry-stable ``salt`` in ``[0, n_salts)``. The partition ID is hashed in to spread duplicate rows."""
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), n_salts)
    # Make the salt non-nullable, or Spark adds a null filter that prevents two joins from reusing this side's shuffle.
    return df.withColumn("salt", coalesce(salt, lit(0)))


def explode_salts(df: DataFrame, n_salts: Column) -> DataFrame:
    """Replicate each row once per ``salt`` in ``[0, n_salts)``."""
    return df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))


def _estimate_salt_counts(fact_df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate the number of salt buckets per key, or return None if there are no hot keys.

    Uses a frequent-items sketch, which scans the key columns once and does not shuffle the input rows.
    """
    key_hash = xxhash64(*keys)
    top_k = call_function(
        "approx_top_k",
        key_hash,
        lit(math.ceil(1 / MIN_HOT_KEY_FRACTION)),
        lit(SKETCH_ITEMS),
    )
    shards = (
        fact_df.groupBy(pmod(key_hash, lit(SKETCH_SHARDS)))
        .agg(top_k, F.count("*"))
        .collect()
    )
    n_rows = sum(n_shard_rows for _, _, n_shard_rows in shards)
    rows_per_partition = n_rows / int(fact_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    threshold = max(rows_per_partition, MIN_HOT_KEY_FRACTION * n_rows)
    hot_key_counts = {
        value: count
        for _, top_items, _ in shards
        for value, count in top_items
        if count > threshold
    }
    return (
        salt_count(key_hash, hot_key_counts, rows_per_partition)
        if hot_key_counts
        else None
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with few rows per key. ``how`` is inner, left, left_semi or left_anti.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted across several
    tasks, and their lookup rows are replicated for each salt.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    n_salts = _estimate_salt_counts(fact_df, keys)
    if n_salts is None:
        return fact_df.join(lookup_df.hint("merge"), list(keys), how)
    return (
        add_salt(fact_df, n_salts)
        .join(explode_salts(lookup_df, n_salts).hint("merge"), [*keys, "salt"], how)
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Keys must not be null.

    Uses map-side partial aggregation and joins the result back, since a window would sort a whole group in one task.
    """
    return lookup_join(df, spool(df.groupBy(*keys).agg(*aggregates)), keys)


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_pairs_col: str,
    pairs_per_task: int = PAIRS_PER_TASK,
    min_tasks: int = 1,
) -> DataFrame:
    """Run a many-to-many join, salting each key in proportion to its expected output size.

    Input size does not predict join fan-out, so both sides must have the column named by ``n_pairs_col``,
    holding each key's expected output row count. Left rows are salted and right rows are replicated per salt.
    """
    n_salts = greatest(ceil(col(n_pairs_col) / pairs_per_task), lit(1))
    salted_left = add_salt(left, n_salts).drop(n_pairs_col)
    replicated_right = explode_salts(right, n_salts).drop(n_pairs_col)
    # An explicit partition count stops AQE from coalescing the partitions based on their small input size.
    n_partitions = max(int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS)), min_tasks)
    return (
        salted_left.repartition(n_partitions, key, "salt")
        .join(replicated_right, [key, "salt"])
        .drop("salt")
    )
