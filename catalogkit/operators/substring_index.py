"""A persisted inverted index from trigrams to entities, for substring search without scanning every label."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, length, lit, when

from catalogkit.functions.patterns import LITERAL, matches, term_pattern
from catalogkit.functions.text import normalize_text, char_ngrams
from catalogkit.operators.frames import (
    evaluate_constant,
    ensure_min_partitions,
    estimate_partition_count,
)
from catalogkit.operators.search import filter_by_term
from catalogkit.spec import TITLE_CATALOG, CatalogSpec

GRAM_SIZE = 3


def build_index(entities: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Build an index with one row per ``gram`` and entity key, counting ``occurrences`` in the normalized label.

    Rows are sorted so that readers can use Parquet statistics to skip to a trigram. Including the key in the
    sort order lets a very frequent trigram span multiple files. The partition count scales with the number of
    trigrams, so partition size stays bounded as the table grows.
    """
    (n_characters,) = entities.agg(F.sum(length(spec.label))).first()
    return (
        ensure_min_partitions(entities.select(spec.key, spec.label))
        .select(
            explode(char_ngrams(normalize_text(spec.label), GRAM_SIZE)).alias("gram"),
            spec.key,
        )
        .repartitionByRange(
            estimate_partition_count(entities.sparkSession, n_characters or 0),
            "gram",
            spec.key,
        )
        .groupBy("gram", spec.key)
        .agg(count("*").alias("occurrences"))
        .sortWithinPartitions("gram", spec.key)
    )


def summarize_index(index: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Return the entity count, total occurrences and smallest entity key for each trigram.

    Spark sorts a task's entire input to compute a string minimum, so each Arrow batch is pre-aggregated first.
    """
    aggregates = [([], "count_all"), ("occurrences", "sum"), ("key", "min")]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by("gram", use_threads=False).aggregate(
                aggregates
            ).to_batches()

    key_type = index.schema[spec.key].dataType.simpleString()
    return (
        index.select("gram", "occurrences", col(spec.key).alias("key"))
        .mapInArrow(
            aggregate_batches,
            f"gram string, count_all bigint, occurrences_sum bigint, key_min {key_type}",
        )
        .groupBy("gram")
        .agg(
            F.sum("count_all").alias("n_titles"),
            F.sum("occurrences_sum").alias("n_occurrences"),
            F.min("key_min").alias(f"first_{spec.key}"),
        )
    )


def search_index(
    index: DataFrame, entities: DataFrame, term: str, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return entities matching the term, checking only those with all its trigrams (a full scan if it has none)."""
    trigrams = evaluate_constant(
        index.sparkSession,
        array_distinct(char_ngrams(term_pattern(lit(term)), GRAM_SIZE, LITERAL)),
    )
    if not trigrams:
        return filter_by_term(entities, spec.label, term)
    has_all_trigrams = col("_n_held") == len(trigrams)
    candidates = (
        index.filter(col("gram").isin(trigrams))
        .groupBy(spec.key)
        .agg(count("*").alias("_n_held"))
    )
    # Reference both sides of the join so the optimizer cannot push the predicate down to the full entity scan.
    is_match = matches(when(has_all_trigrams, col(spec.label)), term)
    return (
        entities.join(candidates.filter(has_all_trigrams), spec.key)
        .filter(is_match)
        .select(*entities.columns)
    )
