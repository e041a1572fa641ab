"""Exact deduplication that avoids shuffling large groups of duplicates.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as an empty string. Exactly one
row per group is kept: one with the largest doc_id, or an arbitrary one if all ids are null. Fully identical rows are
treated like any other duplicates. Texts are hashed in full, and no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
    sha2,
    struct,
)

from catalogkit.llm.documents import (
    DOC_KEY,
    LookupTable,
    ascii_lower,
    with_doc_key,
    drop_duplicate_rows,
)
from catalogkit.scratch import spool

N_COUNTERS = 2_000


def find_heavy_hitters(
    digests_df: DataFrame, n_counters: int = N_COUNTERS
) -> DataFrame:
    """Return ``winner`` (the survivor key) and group_size for each digest in over 1 / ``n_counters`` of the rows.

    Expects the columns doc_id, serial and text_sha256. ``freqItems`` builds a Misra-Gries summary per partition and
    merges them. It has no false negatives but may have false positives, so a second pass counts the candidates
    exactly. Both the candidates and the result have at most ``n_counters`` rows.
    """
    candidates_df = digests_df.freqItems(["text_sha256"], 1 / n_counters).toDF(
        "candidates"
    )
    return (
        digests_df.join(
            broadcast(candidates_df.select(explode("candidates").alias("text_sha256"))),
            "text_sha256",
        )
        .groupBy("text_sha256")
        .agg(_survivor_key().alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > max(digests_df.count() / n_counters, 1))
    )


def _survivor_key() -> Column:
    return F.max(struct("doc_id", "serial"))


def _mark_duplicates(digests_df: DataFrame, n_counters: int) -> DataFrame:
    """Add keep_id, group_size and kept to a DataFrame with doc_id and text_sha256 columns.

    The ``serial`` column breaks ties between equal ids. It is materialized so that task retries cannot change it.
    """
    digests_df = spool(digests_df.withColumn("serial", monotonically_increasing_id()))
    heavy_hitters_df = broadcast(spool(find_heavy_hitters(digests_df, n_counters)))
    digest_window = Window.partitionBy("text_sha256")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "text_sha256", "left_anti"
    ).withColumns(
        {
            "winner": _survivor_key().over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return infrequent_df.unionByName(
        digests_df.join(heavy_hitters_df, "text_sha256")
    ).withColumns(
        {"keep_id": col("winner.doc_id"), "kept": col("serial") == col("winner.serial")}
    )


def find_exact_duplicates(docs: DataFrame, n_counters: int = N_COUNTERS) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept, and the text_sha256 of its normalized text.

    Duplicates of frequent texts are resolved map-side by a broadcast join with the heavy hitters. The remaining
    digests are shuffled, and none of their groups has more than 1 / ``n_counters`` of the rows. Spark supports up
    to 10,000 counters.
    """
    digests_df = docs.select(
        "doc_id", sha2(ascii_lower("text"), 256).alias("text_sha256")
    )
    return _mark_duplicates(digests_df, n_counters).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int = N_COUNTERS) -> DataFrame:
    """Deduplicate documents by normalized text, preserving all columns."""
    keyed_df = with_doc_key(docs)
    digests_df = keyed_df.select(
        *DOC_KEY, "row.doc_id", sha2(ascii_lower("row.text"), 256).alias("text_sha256")
    )
    survivor_keys = LookupTable(
        _mark_duplicates(digests_df, n_counters).filter("kept").select(*DOC_KEY)
    )
    return drop_duplicate_rows(
        survivor_keys.join_to(keyed_df, DOC_KEY, "left_semi")
    ).select("row.*")
