"""Queries that run the operators with production settings, given a session and a directory of ``<table>.parquet``.

They read ``documents``, ``benchmark`` and ``pages`` in full, and return counts and digests instead of large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from catalogkit.llm.decontamination import detect_contamination
from catalogkit.llm.exact_dedup import find_exact_duplicates
from catalogkit.llm.language_id import identify_language, train_language_model
from catalogkit.llm.mixing import cyclic_weights, build_mix_plan
from catalogkit.llm.pii import FINDERS, find_personal_data
from catalogkit.llm.simhash import find_near_duplicate_groups
from catalogkit.llm.suffix_dedup import remove_repeated_passages
from catalogkit.llm.token_files import read_tokens, write_tokens
from catalogkit.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, is_low_quality
from catalogkit.scratch import new_scratch_path
from catalogkit.sources.tables import TableFolder

SOURCE_WEIGHTS = cyclic_weights([3, 1, 2])

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["documents"]


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts by kind and a digest of unobfuscated spans, and all spans as kind:start:end."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, FINDERS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surviving doc_id and the duplicate group size for each document."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def write_and_verify_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and CRC-32 of its token ids.

    ``out_dir`` defaults to a new path in the shared scratch directory, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    out_dir = out_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        out_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_tokens(docs.sparkSession, out_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_binary_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files and summarize the data read back from them."""
    return write_and_verify_tokens(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a mix of 150% of the corpus, with each source capped at 2x."""
    plan_df = build_mix_plan(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training.

    Documents with a null id belong to neither the holdout set nor the training set.
    """
    docs = _read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 4
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(fold != 2))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by word 10-grams from benchmark items, and hash the list of matched items."""
    return detect_contamination(
        _read_documents(spark, data_dir), TableFolder(spark, data_dir)["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for each page's URL. The pages are unlabelled, so labels are derived from their visible text."""
    return filter_urls(
        TableFolder(spark, data_dir)["pages"], is_low_quality("html"), URL_RULES
    )
