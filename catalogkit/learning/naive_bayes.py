"""Complement Naive Bayes (Rennie et al., 2003), built on DataFrames to scale to any number of tokens and labels.

A label is scored by how poorly a document fits all *other* labels. Unlike standard Naive Bayes, this is not biased
towards the labels with the most training text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    log1p,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from catalogkit.operators.joins import lookup_join, with_group_aggregates
from catalogkit.operators.ordering import max_by_weight
from catalogkit.scratch import spool
from catalogkit.session import SHUFFLE_PARTITIONS

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents are scored in batches, each of which holds a document-by-label score matrix in memory.
DOCUMENTS_PER_BUNDLE = 20_000
MAX_SCORES_PER_BATCH = 4_000_000


def fit(train_df: DataFrame, path: str) -> None:
    """Train on rows with distinct ``tokens`` and one ``label``, and save the model to a new folder."""
    train_df.groupBy("label").count().write.parquet(f"{path}/labels")
    counts_df = spool(
        train_df.select(explode("tokens").alias("token"), "label")
        .groupBy("token", "label")
        .count()
    )
    (smoothed_total,) = counts_df.agg(F.sum("count") + count_distinct("token")).first()
    counts_df = with_group_aggregates(
        counts_df,
        ["label"],
        log1p(-F.sum("count") / lit(smoothed_total)).alias("per_token"),
    )
    # A token has at most one row per label, so the window partitions are small.
    gain = -log1p(
        -col("count") / (F.sum("count").over(Window.partitionBy("token")) + 1)
    )
    label_weights = collect_list(struct("label", "per_token", "gain")).alias("votes")
    counts_df.withColumn("gain", gain).groupBy("token").agg(
        label_weights
    ).write.parquet(f"{path}/tokens")


def _score_batch(n_labels: int, tokens: pa.Table) -> pa.Table:
    """Return the ``predicted`` label and its ``confidence`` for each document key.

    Each row of ``tokens`` lists the documents containing a token (``holders``) and its per-label weights (``votes``).
    """
    postings = tokens["holders"].combine_chunks()
    label_weights = tokens["votes"].combine_chunks()
    keys, (label_values, per_token, gains) = (
        postings.flatten().dictionary_encode(),
        label_weights.flatten().flatten(),
    )
    labels = label_values.unique().sort()
    doc_indices = keys.indices.to_numpy().astype(np.int64)
    label_indices = pc.index_in(label_values, labels).to_numpy()

    def split_by_token(values: np.ndarray, lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(values, np.cumsum(lists.value_lengths().to_numpy())[:-1])

    scores = np.zeros((len(keys.dictionary), len(labels)))
    is_scored = np.zeros(scores.shape, bool)
    for rows, columns, gain in zip(
        split_by_token(doc_indices, postings),
        split_by_token(label_indices, label_weights),
        split_by_token(gains.to_numpy(), label_weights),
    ):
        flat_indices = (rows[:, None] * len(labels) + columns).ravel()
        np.add.at(scores.ravel(), flat_indices, np.tile(gain, len(rows)))
        is_scored.ravel()[flat_indices] = True
    base_weights = np.zeros(len(labels))
    base_weights[label_indices] = per_token.to_numpy()
    scores += np.outer(np.bincount(doc_indices), base_weights)
    # Round so that floating-point summation order cannot affect tie-breaking.
    scores = np.where(is_scored, scores.round(9), -np.inf)
    max_scores = scores.max(axis=1)
    unscored_mass = (n_labels - is_scored.sum(axis=1)) * np.exp(
        -np.maximum(max_scores, 0)
    )
    normalizer = unscored_mass + np.exp(scores - max_scores[:, None]).sum(axis=1)
    return pa.table(
        {
            "key": keys.dictionary,
            "predicted": labels.take(scores.argmax(axis=1)),
            "confidence": 1 / normalizer,
        }
    )


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted Complement Naive Bayes model.

    Each known token adds ``gain`` to the scores of the labels it co-occurred with, and ``per_token`` to every label.
    """

    tokens: DataFrame
    n_labels: int
    commonest: str | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        labels_df = spark.read.parquet(f"{path}/labels")
        n_labels, most_frequent_label = labels_df.agg(
            count("*"), max_by_weight("label", "count")
        ).first()
        return cls(spark.read.parquet(f"{path}/tokens"), n_labels, most_frequent_label)

    def predict(self, documents_df: DataFrame, key: str) -> DataFrame:
        """Add ``predicted`` and ``confidence`` columns to rows with distinct ``tokens``.

        Documents with no known tokens get the most frequent label. Both columns are null if the model has no labels.
        A common token has a weight for nearly every label, so weights are joined once per batch, not per document.
        """
        spark = documents_df.sparkSession
        key_type = documents_df.schema[key].dataType.simpleString()
        label_type = (
            self.tokens.schema["votes"]
            .dataType.elementType["label"]
            .dataType.simpleString()
        )
        batch_size = min(
            DOCUMENTS_PER_BUNDLE, MAX_SCORES_PER_BATCH // max(self.n_labels, 1) + 1
        )
        n_batches = documents_df.count() // batch_size + 1
        n_partitions = max(int(spark.conf.get(SHUFFLE_PARTITIONS)), n_batches)
        postings_df = (
            documents_df.filter(col(key).isNotNull())
            .select(pmod(xxhash64(key), lit(n_batches)).alias("bundle"), key, "tokens")
            .repartition(n_partitions, "bundle")
            .withColumn("token", explode("tokens"))
            .groupBy("bundle", "token")
            .agg(collect_list(key).alias("holders"))
        )
        n_labels = self.n_labels
        schema = f"key {key_type}, predicted {label_type}, confidence double"
        predictions_df = (
            lookup_join(spool(postings_df), self.tokens, ["token"])
            .repartition(n_partitions, "bundle")
            .groupBy("bundle")
            .applyInArrow(lambda tokens: _score_batch(n_labels, tokens), schema)
            .withColumnRenamed("key", key)
        )
        defaults = {
            "predicted": lit(self.commonest),
            "confidence": try_divide(lit(1.0), lit(self.n_labels)),
        }
        joined_df = documents_df.join(predictions_df, key, "left")
        return joined_df.withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
