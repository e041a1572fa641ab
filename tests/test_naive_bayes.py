import math
from collections import Counter

import pytest

from catalogkit.learning import naive_bayes
from tests.test_plans import get_final_plan


def test_predict_matches_reference_without_exploding_weights_per_document(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(naive_bayes, "DOCUMENTS_PER_BUNDLE", 7)
    df = spark.range(30).selectExpr(
        "id",
        "array('a' || id % 4, 'b' || id % 7) as tokens",
        "string(id % 12) as label",
    )
    naive_bayes.fit(df, str(tmp_path))
    model = naive_bayes.NaiveBayesModel.load(spark, str(tmp_path))
    weights_by_token = dict(model.tokens.collect())
    predictions_df = model.predict(df, "id")
    assert "inline(votes" not in get_final_plan(predictions_df)
    for row in predictions_df.collect():
        weights = [weight for token in row.tokens for weight in weights_by_token[token]]
        scores = Counter(
            {weight.label: len(row.tokens) * weight.per_token for weight in weights}
        )
        for weight in weights:
            scores[weight.label] += weight.gain
        best_label = min(scores, key=lambda label: (-round(scores[label], 9), label))
        normalizer = sum(
            math.exp(score - scores[best_label]) for score in scores.values()
        )
        normalizer += (12 - len(scores)) * math.exp(-max(scores[best_label], 0))
        assert (row.predicted, row.confidence) == (
            best_label,
            pytest.approx(1 / normalizer),
        )
