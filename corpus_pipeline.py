"""Pipeline from raw documents to token files: language ID, deduplication, decontamination, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, regardless of name. The first stage drops null and empty texts, and the second
removes duplicate rows; when run on its own, a stage handles such rows as documented by its operator. Empty input
produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catalogkit.llm.decontamination import drop_contaminated
from catalogkit.llm.language_id import filter_by_language, train_language_model
from catalogkit.llm.mixing import mix_documents
from catalogkit.llm.queries import SOURCE_WEIGHTS, write_and_verify_tokens
from catalogkit.llm.simhash import drop_near_duplicates
from catalogkit.scratch import spool_result
from catalogkit.sources.tables import TableFolder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus's labeled languages."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(docs, TableFolder(spark, sf_dir)["benchmark"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ``doc_id``."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back and return one row per document."""
    return write_and_verify_tokens(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_binary_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next.

    Only the token files and the final stage's output are retained in the shared directory.
    """

    def run_stages() -> DataFrame:
        docs = TableFolder(spark, sf_dir)["documents"]
        for _, stage in STAGES:
            docs = spool_result(spark, partial(stage, spark, docs, sf_dir))
        return docs

    return spool_result(spark, run_stages)
