"""Shared operator utilities: tokenization, document keys, and joining results back to the input rows."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    split,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from catalogkit.functions.text import string_or_empty
from catalogkit.operators.joins import lookup_join
from catalogkit.operators.ordering import top_n_per_group
from catalogkit.scratch import spool

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

# Key columns produced by ``with_doc_key``. Fully identical rows share the same key.
DOC_KEY = ("doc", "variant")

# Replaces a null doc_id in keys, so that null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1

MAX_BROADCAST_BYTES = 32 << 20

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 5% with ten million keys.
SIEVE_WORDS = 1 << 20


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Null becomes an empty string."""
    text = string_or_empty(text)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column, separators: str) -> Column:
    """Split on a regex character class, dropping empty tokens. A negated class is several times slower on the JVM."""
    return array_remove(split(text, f"{separators}+"), "")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``DOC_KEY`` and nest the original columns in a ``row`` struct to avoid clashes with intermediate columns.

    ``variant`` is the constant 0 if all ids are unique. Otherwise it is a non-zero row hash that distinguishes
    different rows with the same id.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    nested_df = docs.select(doc_id.alias("doc"), struct("*").alias("row"))
    ids_are_unique = nested_df.groupBy("doc").count().filter("count > 1").isEmpty()
    variant = (
        lit(0).cast("bigint")
        if ids_are_unique
        else xxhash64(to_json("row")).bitwiseOR(1)
    )
    return nested_df.select("doc", variant.alias("variant"), "row")


def drop_duplicate_rows(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate identical rows from ``with_doc_key``. If ids are unique, the optimizer eliminates the shuffle."""
    deduped_df = top_n_per_group(
        keyed_df.filter("variant != 0"), DOC_KEY, ["doc"], 1
    ).drop("place")
    return keyed_df.filter("variant = 0").union(deduped_df)


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match the materialized ``table`` and rows that cannot.

    Uses a blocked Bloom filter in which each key sets three bits of one word. The filter is broadcast and has at
    most ``SIEVE_WORDS`` rows, regardless of the table size.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = broadcast(
        spool(
            table.groupBy(word_index.alias("sieve_word")).agg(
                bit_or(mask).alias("sieve_bits")
            )
        )
    )
    might_contain = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(col("sieve_bits")) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


class LookupTable:
    """A materialized lookup table for joining against large DataFrames.

    The table is broadcast to avoid a shuffle if its measured in-memory size is at most ``MAX_BROADCAST_BYTES``.
    Larger tables use a shuffle join with salted hot keys. For semi and anti joins, a Bloom filter is applied first
    to keep rows that cannot match out of that shuffle.
    """

    def __init__(self, df: DataFrame):
        self.frame = spool(df)
        string_sizes = [
            octet_length(string_or_empty(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        array_sizes = [
            16 * size(name) for name, dtype in df.dtypes if dtype.startswith("array")
        ]
        n_bytes = self.frame.agg(
            F.sum(sum(string_sizes + array_sizes, lit(16 * len(df.columns))))
        ).first()[0]
        self.is_small = (n_bytes or 0) <= MAX_BROADCAST_BYTES

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self.is_small:
            return df.join(broadcast(self.frame), list(keys), how)
        if how not in ("left_semi", "left_anti"):
            return lookup_join(df, self.frame, keys, how)
        candidates_df, unmatched_df = split_by_bloom_filter(df, self.frame, keys)
        joined_df = lookup_join(candidates_df, self.frame, keys, how)
        return joined_df if how == "left_semi" else joined_df.unionByName(unmatched_df)
