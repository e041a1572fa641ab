import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from catalogkit.learning import naive_bayes, predictions
from catalogkit.operators.nesting import build_nested_entities
from catalogkit.queries import inspection, people
from catalogkit.sources.tables import TableFolder
from catalogkit.spec import TITLE_CATALOG
from tests.samples import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def titles(spark, data_dir):
    return {
        row.show_id: row
        for row in build_nested_entities(TableFolder(spark, data_dir)).collect()
    }


def get_category_labels(title):
    return set(title.categories) - {""}


def held_out(key):
    return key.endswith(("0", "5"))


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


class TestPredictions:

    def test_held_out_labels_do_not_leak_into_predictions(
        self, spark, data_dir, tmp_path
    ):
        catalog = {
            name: TableFolder(spark, data_dir)[name] for name in TITLE_CATALOG.tables
        }
        tampered_rating = when(predictions.is_held_out(), "LEAK").otherwise(
            col("rating")
        )
        tampered_catalog = {
            **catalog,
            "titles": catalog["titles"].withColumn("rating", tampered_rating),
        }
        original = predictions.predict_ratings(catalog, str(tmp_path / "honest"))
        tampered = predictions.predict_ratings(
            tampered_catalog, str(tmp_path / "misled")
        )
        assert collect_sorted_rows(original.rows.drop("rating")) == collect_sorted_rows(
            tampered.rows.drop("rating")
        )
        assert (
            original.quality.model
            > original.quality.baseline
            > tampered.quality.model
            == 0
        )

    def test_constant_labels_yield_constant_predictions(self, awkward, tmp_path):
        constant_columns = {
            "rating": lit("PG"),
            "duration": lit("90 min"),
            "description": lit(None).cast("string"),
        }
        catalog = {**awkward, "titles": awkward["titles"].withColumns(constant_columns)}
        ratings_df = predictions.predict_ratings(catalog, str(tmp_path / "rating")).rows
        minutes_df = predictions.predict_running_times(
            catalog, str(tmp_path / "minutes")
        ).rows
        assert {row.predicted_rating for row in ratings_df.collect()} == {"PG"}
        assert {row.predicted_minutes for row in minutes_df.collect()} == {90.0}

    def test_predicts_every_label_from_rare_tokens_in_large_vocabulary(
        self, spark, tmp_path
    ):
        filler = (
            "transform(sequence(1, 600), n -> concat('filler', (600 * id + n) % 90000))"
        )
        training_df = spark.range(300).selectExpr(
            f"array_append({filler}, string(id)) as tokens", "string(id) as label"
        )
        naive_bayes.fit(training_df, str(tmp_path))
        documents_df = spark.range(300).selectExpr(
            "id", "array(string(id), 'unseen') as tokens"
        )
        predictions_df = naive_bayes.NaiveBayesModel.load(spark, str(tmp_path)).predict(
            documents_df, "id"
        )
        assert predictions_df.filter("predicted = string(id)").count() == 300

    def test_empty_training_set_yields_null_predictions(self, awkward, tmp_path):
        catalog = {
            **awkward,
            "titles": awkward["titles"].filter(predictions.is_held_out()),
        }
        prediction = predictions.predict_categories(catalog, str(tmp_path / "model"))
        assert {row.predicted_category for row in prediction.rows.collect()} == {None}


class TestRecordRepair:

    def test_moves_misplaced_durations_out_of_rating_column(self, spark, data_dir):
        scanned_df = inspection.csv_scan(spark, data_dir)
        repaired_df = inspection.csv_repair_records(spark, data_dir)
        is_misplaced = col("rating").rlike("min|Season")
        assert (
            scanned_df.filter(is_misplaced).count()
            > repaired_df.filter(is_misplaced).count()
            == 0
        )
        assert repaired_df.count() == scanned_df.count()
        assert (
            repaired_df.filter("repair = 'merged'").count()
            == scanned_df.filter("malformed").count()
        )
        assert (
            repaired_df.filter("repair = 'none'")
            .drop("repair")
            .exceptAll(scanned_df.drop("malformed"))
            .isEmpty()
        )


def test_date_inference_preserves_results_for_known_formats(spark, awkward_dir):
    inferred_df = inspection.parse_free_form_dates(spark, awkward_dir)
    known_df = inferred_df.withColumn(
        "date_added", when(~col("guessed"), col("date_added"))
    ).drop("guessed")
    assert collect_sorted_rows(known_df) == collect_sorted_rows(
        inspection.parse_mixed_dates(spark, awkward_dir)
    )
    assert {row.raw_date for row in inferred_df.filter("guessed").collect()} == {
        "3/4/20",
        "2020-3-4\n",
    }
