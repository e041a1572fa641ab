"""Predict missing categories, ratings and running times for titles.

Each job builds text and categorical features, fits a linear model on all labelled titles outside the holdout set,
saves it, and predicts with the reloaded model. No labels, categorical features or words are pruned.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    avg,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    transform,
    when,
)

from catalogkit.functions.cells import duration_amount, duration_unit
from catalogkit.functions.text import normalize_text, words
from catalogkit.learning import naive_bayes
from catalogkit.operators.nesting import with_name_lists
from catalogkit.scratch import materialize
from catalogkit.spec import CATEGORIES, Tables

log = logging.getLogger(__name__)

# L2 regularization strength: each coefficient is shrunk as if this many extra movies showed no effect on running time.
RIDGE_PRIOR = 20


@dataclass(frozen=True)
class EvaluationResult:
    """Holdout metric for the model and a constant baseline. Both are None if no labelled titles are held out."""

    metric: str
    n_held_out: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class Prediction:
    """Predictions for held-out and unlabelled titles, with the holdout evaluation result."""

    rows: DataFrame
    quality: EvaluationResult


def is_held_out() -> Column:
    """Flag about 20% of titles as the holdout set. The split is based on the key, so it is stable across reloads."""
    return col("show_id").endswith("0") | col("show_id").endswith("5")


def _feature_tokens(**features: Column) -> Column:
    """Encode features as ``name=value`` tokens. The ``=`` avoids collisions with words; null yields ``name=``."""
    return array(
        *(
            concat_ws("", lit(f"{name}="), value.cast("string"))
            for name, value in features.items()
        )
    )


def _category_tokens() -> Column:
    return transform("categories", lambda name: concat(lit("category="), name))


def _build_examples(
    titles_df: DataFrame, catalog: Tables, **columns: Column
) -> DataFrame:
    with_categories_df = with_name_lists(titles_df, catalog, [CATEGORIES]).withColumn(
        "categories", array_remove("categories", "")
    )
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return materialize(
        with_categories_df.select(
            "show_id", is_held_out().alias("held_out"), *aliased_columns
        )
    )


def _evaluate_model(
    metric: str, holdout_df: DataFrame, model_metric: Column, baseline_metric: Column
) -> EvaluationResult:
    evaluation = EvaluationResult(
        metric, *holdout_df.agg(count("*"), model_metric, baseline_metric).first()
    )
    log.info("held-out quality: %s", evaluation)
    return evaluation


def _classify(examples_df: DataFrame, model_path: str) -> Prediction:
    """Train and apply a classifier that predicts one of a title's ``labels``.

    Adds ``predicted`` and ``confidence``, which are null if there is no labelled training data.
    """
    naive_bayes.fit(
        examples_df.filter("not held_out").select(
            "tokens", explode("labels").alias("label")
        ),
        model_path,
    )
    model = naive_bayes.NaiveBayesModel.load(examples_df.sparkSession, model_path)
    predictions_df = materialize(
        model.predict(
            examples_df.filter("held_out or size(labels) = 0"), "show_id"
        ).drop("tokens")
    )

    def accuracy(prediction: Column) -> Column:
        return avg(array_contains("labels", prediction).cast("int"))

    holdout_df = predictions_df.filter("size(labels) > 0")
    baseline = lit(model.commonest).cast("string")
    return Prediction(
        predictions_df,
        _evaluate_model(
            "accuracy", holdout_df, accuracy(col("predicted")), accuracy(baseline)
        ),
    )


def predict_categories(catalog: Tables, model_path: str) -> Prediction:
    """Predict a category from the words in the title and description using Naive Bayes.

    ``confidence`` is a score for ranking predictions, not a calibrated probability.
    """
    tokens = words(concat_ws(" ", "title", "description"))
    examples_df = _build_examples(
        catalog["titles"],
        catalog,
        tokens=array_distinct(tokens),
        labels=col("categories"),
    )
    result = _classify(examples_df, model_path)
    predictions_df = result.rows.select(
        "show_id",
        "held_out",
        col("predicted").alias("predicted_category"),
        "confidence",
    )
    return Prediction(predictions_df, result.quality)


def predict_ratings(catalog: Tables, model_path: str) -> Prediction:
    """Predict the age rating from categories, type and description using Naive Bayes."""
    tokens = concat(
        _category_tokens(),
        _feature_tokens(type=normalize_text("type")),
        array_distinct(words("description")),
    )
    examples_df = _build_examples(
        catalog["titles"], catalog, tokens=tokens, labels=array_compact(array("rating"))
    )
    result = _classify(examples_df, model_path)
    predictions_df = result.rows.select(
        "show_id",
        "held_out",
        get("labels", 0).alias("rating"),
        col("predicted").alias("predicted_rating"),
    )
    return Prediction(predictions_df, result.quality)


def predict_running_times(
    catalog: Tables, model_path: str, n_word_features: int = 1 << 17
) -> Prediction:
    """Predict movie running times in minutes from categories, rating, decade and description using ridge regression.

    Each categorical value has its own coefficient. Words are hashed into ``n_word_features`` additional features.
    """
    categorical_tokens = concat(
        _category_tokens(),
        _feature_tokens(rating=col("rating"), decade=floor(col("release_year") / 10)),
    )
    minutes = when(duration_unit("duration") == "minutes", duration_amount("duration"))
    movies_df = catalog["titles"].filter(normalize_text("type") == "movie")
    examples_df = _build_examples(
        movies_df,
        catalog,
        facts=categorical_tokens,
        words=words("description"),
        actual_minutes=minutes,
    )
    train_df = examples_df.filter("not held_out and actual_minutes is not null")
    n_train, mean, stddev = train_df.agg(
        count("*"), avg("actual_minutes"), stddev_pop("actual_minutes")
    ).first()

    inference_df = examples_df.filter("held_out or actual_minutes is null")
    if n_train:
        # Spark divides the penalty by the label's standard deviation, so rescale to keep RIDGE_PRIOR unit-independent.
        reg_param = RIDGE_PRIOR * stddev / n_train
        ridge = LinearRegression(
            labelCol="actual_minutes",
            regParam=reg_param,
            standardization=False,
            solver="l-bfgs",
            maxIter=20,
        )
        feature_stages = [
            CountVectorizer(
                inputCol="facts", outputCol="fact_features", vocabSize=2**31 - 1
            ),
            HashingTF(
                inputCol="words",
                outputCol="word_features",
                numFeatures=n_word_features,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["fact_features", "word_features"], outputCol="features"
            ),
        ]
        Pipeline(stages=[*feature_stages, ridge]).fit(train_df).save(model_path)
        scored_df = PipelineModel.load(model_path).transform(inference_df)
        predicted_minutes = greatest("prediction", lit(1.0))
    else:
        scored_df = inference_df
        predicted_minutes = lit(None).cast("double")
    predictions_df = materialize(
        scored_df.select(
            "show_id",
            "held_out",
            "actual_minutes",
            predicted_minutes.alias("predicted_minutes"),
        )
    )

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(col("actual_minutes") - prediction, 2)))

    holdout_df = predictions_df.dropna(subset="actual_minutes")
    return Prediction(
        predictions_df,
        _evaluate_model(
            "rmse", holdout_df, rmse(col("predicted_minutes")), rmse(lit(mean))
        ),
    )
