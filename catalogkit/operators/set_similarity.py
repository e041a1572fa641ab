"""Exact Jaccard set-similarity self-join using prefix filtering (Xiao et al., WWW 2008).

Sets are represented as distinct (owner, member) rows throughout and are never collected into a single value.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, greatest, least, lit, struct, xxhash64

from catalogkit.operators.joins import (
    PAIRS_PER_TASK,
    lookup_join,
    salted_many_to_many_join,
    with_group_aggregates,
)
from catalogkit.operators.ordering import SlicedWindow
from catalogkit.scratch import spool


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner with its set's ``size``, owner count (``n_owners``) and smallest owner (``set_id``).

    Sets are identified by their size and an order-independent 128-bit fingerprint.
    """
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2)))
    by_owner = members.toDF("owner", "member").groupBy("owner")
    owners = by_owner.agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"))
    grouped = with_group_aggregates(
        spool(owners.filter(col("size") >= min_size)),
        ["size", "fingerprint"],
        F.min("owner").alias("set_id"),
        F.count("*").alias("n_owners"),
    )
    return spool(grouped.select("set_id", "owner", "size", "n_owners"))


def generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Generate set pairs that may meet the threshold, one row per qualifying member, with the smaller set as ``set_a``.

    With each set ordered by ascending member frequency, the first member that two similar sets share must leave
    enough ``remaining`` members on both sides. Only the prefix of each set is therefore joined, and a very
    frequent member, which sorts last, generates no pairs.
    """
    shared_members = with_group_aggregates(
        sets, ["member"], (-F.count("*")).alias("rarity")
    ).filter("rarity < -1")
    frequency_window = SlicedWindow(["set_id"], ["rarity", "member"])
    remaining = col("remaining")
    size = col("size")
    prefixes = spool(
        frequency_window.with_row_number(
            frequency_window.slice(shared_members), "remaining"
        )
        .filter(_meets_threshold(remaining, threshold, size))
        .select("member", "set_id", "size", "n_owners", "remaining")
    )
    prefixes = spool(
        with_group_aggregates(
            prefixes, ["member"], F.pow(F.count("*"), 2).alias("n_pairs")
        )
    )
    index_prefixes = prefixes.filter(
        _meets_threshold(remaining, 2 * threshold / (1 + threshold), size)
    )
    positional_filter = _meets_threshold(
        least("remaining_a", "remaining_b"),
        threshold / (1 + threshold),
        col("size_a") + col("size_b"),
    )
    left = index_prefixes.toDF(
        "member", "set_a", "size_a", "n_owners_a", "remaining_a", "n_pairs"
    )
    right = prefixes.toDF(
        "member", "set_b", "size_b", "n_owners_b", "remaining_b", "n_pairs"
    )
    return (
        salted_many_to_many_join(left, right, "member", "n_pairs", pairs_per_task)
        .filter("size_a < size_b or (size_a = size_b and set_a < set_b)")
        .filter(positional_filter)
        .select("set_a", "size_a", "n_owners_a", "set_b", "size_b")
    )


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    candidates = generate_candidate_pairs(sets, threshold).distinct()
    members = sets.select("set_id", "member")
    n_shared = col("count")
    n_union = col("size_a") + col("size_b") - col("count")
    return (
        candidates.join(members.toDF("set_a", "member"), "set_a")
        .join(members.toDF("set_b", "member"), ["set_b", "member"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
        .filter(_meets_threshold(n_shared, threshold, n_union))
        .select(
            "set_a",
            "n_owners_a",
            "set_b",
            n_shared.alias("n_shared"),
            (n_shared / n_union).alias("similarity"),
        )
    )


def find_similar_owners(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` whose sets meet the threshold, with ``n_shared`` and ``similarity``.

    Identical sets are deduplicated before comparison and expanded back to their owners only for the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = spool(members.toDF("owner", "member"))
    owners = group_identical_sets(members, min_size)
    distinct_sets = spool(
        lookup_join(members, owners.filter("owner = set_id"), ["owner"]).drop("owner")
    )
    self_pairs = owners.filter("owner = set_id and n_owners > 1").select(
        "set_id", "n_owners", "set_id", "size", lit(1.0)
    )
    right = (
        _find_similar_sets(distinct_sets, Fraction(threshold).limit_denominator())
        .union(self_pairs)
        .join(owners.select("set_id", "owner").toDF("set_b", "partner"), "set_b")
        .withColumn("n_pairs", F.pow("n_owners_a", 2))
    )
    left = owners.select(
        col("set_id").alias("set_a"), "owner", F.pow("n_owners", 2).alias("n_pairs")
    )
    return (
        salted_many_to_many_join(left, right, "set_a", "n_pairs")
        .filter("set_a != set_b or owner < partner")
        .select(
            least("owner", "partner").alias("owner_a"),
            greatest("owner", "partner").alias("owner_b"),
            col("n_shared").cast("int"),
            "similarity",
        )
    )
