"""Word-based language identification with backoff to character n-grams (based on Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known 6-grams, backing off to 5-grams if it has none, and so on. A text's score is the
mean over all its words. The highest-scoring language is predicted, with ties broken alphabetically.

Null texts and texts without letters are labelled ``und`` with score 0, as is every text if the model is empty. Texts
are scored in full. Rows are processed independently, so duplicate rows and null ids pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.types import StructType

from catalogkit.functions.text import string_or_empty
from catalogkit.llm.arrays import (
    binary_array,
    chunk_by_weight,
    flatten_with_offsets,
    lengths_to_offsets,
    concat_ranges,
    with_memory_release,
    split_batches,
)
from catalogkit.llm.documents import DOC_KEY, LookupTable, find_all, with_doc_key
from catalogkit.llm.shipping import SelfContainedBroadcast, limit_arrow_batch_size
from catalogkit.operators.frames import ensure_min_partitions
from catalogkit.scratch import spool, spool_scope

UNDETERMINED = "und"

# Longer runs of letters are split into multiple words, which bounds the n-gram memory per word.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,999}+"
MAX_NGRAM_LENGTH = 6

# Sentinel for whole-word features wherever features are keyed by n-gram length.
WHOLE_WORD = 0

MAX_TRAINING_BYTES = 8 << 20
MIN_SAMPLED_DOCUMENTS = 50
MIN_SCORE = 0.5

MAX_BATCH_WORDS = 500_000
MAX_BATCH_SCORES = 2_000_000
MAX_BATCH_WORD_BYTES = 250_000


@dataclass(frozen=True)
class FeatureFrequencies:
    """A sparse feature-by-language matrix of gains, in CSR layout.

    A gain is the feature's log10 frequency in a language, minus the log10 frequency assumed for unseen features.
    That default frequency is one tenth of the lowest possible one.
    """

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, features: pa.Array, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return each word's mean gain per language over its known features, or a row of zeros if it has none."""
        matches = pc.index_in(features, self.features)
        feature_ids = matches.drop_null().to_numpy()
        word_ids = word_ids[matches.is_valid().to_numpy(zero_copy_only=False)]
        n_languages = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entry_indices = concat_ranges(self.offsets[feature_ids], n_languages)
        flat_indices = (
            np.repeat(word_ids, n_languages) * shape[1] + self.languages[entry_indices]
        )
        totals = np.bincount(
            flat_indices, self.gains[entry_indices], shape[0] * shape[1]
        ).reshape(shape)
        return (
            totals / np.maximum(np.bincount(word_ids, minlength=shape[0]), 1)[:, None]
        )


def _extract_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words, and the source word index of each n-gram."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    data = flatten_with_offsets(padded)[0]
    n_chars = pc.utf8_length(padded).to_numpy()
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ngram_counts = np.maximum(n_chars - n + 1, 0)
    ngram_starts = concat_ranges(lengths_to_offsets(n_chars)[:-1], ngram_counts)
    lengths = char_offsets[ngram_starts + n] - char_offsets[ngram_starts]
    ngrams = binary_array(
        data[concat_ranges(char_offsets[ngram_starts], lengths)],
        lengths_to_offsets(lengths),
    )
    return ngrams.view(pa.string()), np.repeat(np.arange(len(words)), ngram_counts)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted ``languages`` and their ``FeatureFrequencies``, keyed by n-gram length."""

    languages: list[str]
    tables: dict[int, FeatureFrequencies]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        n_languages = len(self.languages)
        scores = self.tables[WHOLE_WORD].mean_gains(
            words, np.arange(len(words)), (len(words), n_languages)
        )
        n_bytes = np.diff(flatten_with_offsets(words)[1])
        for n in range(MAX_NGRAM_LENGTH, 0, -1):
            unscored_ids = np.flatnonzero(~scores.any(axis=1))
            for ids in (
                unscored_ids[chunk]
                for chunk in chunk_by_weight(
                    n_bytes[unscored_ids], MAX_BATCH_WORD_BYTES
                )
            ):
                scores[ids] = self.tables[n].mean_gains(
                    *_extract_ngrams(words.take(ids), n), (len(ids), n_languages)
                )
        return scores

    def predict(self, words_by_text: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's language and confidence: its mean word score as a likelihood normalized over languages."""
        n_words = pc.list_value_length(words_by_text).to_numpy()
        predicted_ids = np.full(len(n_words), len(self.languages))
        confidence = np.zeros(len(n_words))
        if self.languages and n_words.any():
            words = words_by_text.flatten().cast(pa.string()).dictionary_encode()
            scores = self.word_scores(words.dictionary).take(
                words.indices.to_numpy(), axis=0
            )
            means = (
                np.add.reduceat(scores, lengths_to_offsets(n_words)[:-1][n_words > 0])
                / n_words[n_words > 0, None]
            )
            predicted_ids[n_words > 0] = means.argmax(axis=1)
            confidence[n_words > 0] = 1 / (
                10 ** (means - means.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return pa.array([*self.languages, UNDETERMINED]).take(predicted_ids), pa.array(
            confidence
        )


def _words(text_col: str) -> Column:
    return find_all(lower(string_or_empty(text_col)), WORD_PATTERN)


def sample_training_data(
    labelled_df: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> DataFrame:
    """Sample distinct (lang, text) rows in hash order, with an equal byte budget for each language.

    Every language gets at least one text. Texts are not truncated, so the last one may exceed the budget. Most rows
    are filtered out map-side by a threshold on the hash.
    """
    df = labelled_df.select(col("lang").cast("string"), "text").toDF("lang", "text")
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).withColumns(
        {
            "draw": pmod(xxhash64("text"), lit(2**52)) / 2**52,
            "n_bytes": octet_length("text"),
        }
    )
    stats_df = df.groupBy("lang").agg(count("*"), F.sum("n_bytes"), F.min("draw"))
    stats_df = spool(stats_df.toDF("lang", "n_texts", "n_bytes", "lowest_draw"))
    byte_budget = max_training_bytes / max(stats_df.count(), 1)
    threshold = greatest(
        2 * byte_budget / col("n_bytes"),
        MIN_SAMPLED_DOCUMENTS / col("n_texts"),
        "lowest_draw",
    )
    candidates_df = LookupTable(
        stats_df.select("lang", threshold.alias("threshold"))
    ).join_to(df, ["lang"])
    bytes_before = F.sum("n_bytes").over(
        Window.partitionBy("lang").orderBy("draw", "text")
    ) - col("n_bytes")
    return (
        candidates_df.filter("draw <= threshold")
        .distinct()
        .withColumn("bytes_before", bytes_before)
        .filter(col("bytes_before") < byte_budget)
        .select("lang", "text")
    )


def _count_features(df: DataFrame) -> DataFrame:
    """Count all words and character n-grams in the training sample, returning (n, feature, lang, count)."""
    words_df = spool(
        df.select("lang", explode(_words("text")).alias("feature"))
        .groupBy("lang", "feature")
        .count()
    )
    padded = concat(lit(" "), "feature", lit(" "))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?=(.{{{n}}}))."), 1)
        for n in range(1, MAX_NGRAM_LENGTH + 1)
    )
    return (
        ensure_min_partitions(words_df)
        .select(
            "lang",
            "count",
            posexplode(array(array("feature"), *ngrams)).alias("n", "features"),
        )
        .select("n", explode("features").alias("feature"), "lang", "count")
        .filter(col("feature") != " ")
        .groupBy("n", "feature", "lang")
        .agg(F.sum("count").alias("count"))
    )


def _build_frequencies(
    feature_counts: pa.Table, languages: list[str]
) -> FeatureFrequencies:
    features = (
        feature_counts["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
    )
    feature_ids = features.indices.to_numpy()
    counts = feature_counts["count"].to_numpy()
    lang_ids = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    totals = np.bincount(lang_ids, counts)
    order = np.argsort(feature_ids, kind="stable")
    gains = np.log10(counts / totals[lang_ids] * totals.max(initial=1) * 10).astype(
        np.float32
    )
    return FeatureFrequencies(
        features.dictionary,
        lengths_to_offsets(np.bincount(feature_ids)),
        lang_ids[order],
        gains[order],
    )


def train_language_model(
    labelled_df: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> LanguageModel:
    """Train a model on ``text`` for every language in ``lang``. Rows with no label or no letters are ignored.

    ``max_training_bytes`` limits the training sample and therefore the model size, since the model keeps every word
    and n-gram in the sample. Allow about 1 MiB per language.
    """
    with spool_scope(labelled_df.sparkSession):
        counts = _count_features(
            sample_training_data(labelled_df, max_training_bytes)
        ).toArrow()
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    lengths = range(WHOLE_WORD, MAX_NGRAM_LENGTH + 1)
    return LanguageModel(
        languages,
        {
            n: _build_frequencies(counts.filter(pc.field("n") == n), languages)
            for n in lengths
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document: doc_id, ``lang_pred`` and a ``score`` from 0 to 1, based only on the text."""
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("prediction")
    ).select("doc_id", "prediction.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = SelfContainedBroadcast(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.load()
        max_words = min(
            MAX_BATCH_WORDS, MAX_BATCH_SCORES // max(len(local_model.languages), 1)
        )
        for chunk in split_batches(
            (pa.record_batch([words], ["words"]) for words in batches),
            "words",
            max_words,
        ):
            yield pa.StructArray.from_arrays(
                local_model.predict(chunk["words"]), ["lang_pred", "score"]
            )

    @arrow_udf(StructType.fromDDL("lang_pred string, score double"))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_release(score_batches)(batches)

    return predict(_words("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents in one of ``languages`` (default: all of the model's languages), preserving all columns.

    Drops texts without letters and texts whose top score does not exceed ``min_score``, such as those in an unknown
    script. An empty model has no basis for filtering, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = model.languages if languages is None else list(languages)
    is_accepted = col("prediction.lang_pred").isin(allowed_languages) & (
        col("prediction.score") > min_score
    )
    keyed_df = with_doc_key(docs)
    predictions_df = keyed_df.select(*DOC_KEY, "row.text").withColumn(
        "prediction", _predict_language(docs, model)
    )
    with limit_arrow_batch_size(docs.sparkSession):
        rejected_keys = LookupTable(
            predictions_df.filter(~is_accepted).select(*DOC_KEY).distinct()
        )
    return rejected_keys.join_to(keyed_df, DOC_KEY, "left_anti").select("row.*")
