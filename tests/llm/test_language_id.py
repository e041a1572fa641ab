import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from catalogkit.llm import queries
from catalogkit.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_model,
    sample_training_data,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

# Two synthetic languages.
SYLLABLES = {"aa": ("ka", "lo", "mi", "vé"), "bb": ("sch", "ur", "eg", "lo")}
TRAINING_ROWS = [
    (n, generate_text(n, 40, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "bb", "aa"] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(
            spark, [*TRAINING_ROWS, (50, "unlabelled", None), (51, "123", "cc")]
        )
    )


def features(word, n):
    padded = f" {word} "
    return (
        [
            padded[i : i + n]
            for i in range(len(padded) - n + 1)
            if padded[i : i + n] != " "
        ]
        if n
        else [word]
    )


def expected_scores(word):
    for n in (0, 6, 5, 4, 3, 2, 1):
        counts_by_lang = defaultdict(Counter)
        for _, text, lang in TRAINING_ROWS:
            counts_by_lang[lang].update(
                feature for token in text.split() for feature in features(token, n)
            )
        min_prob = 0.1 / max(counts.total() for counts in counts_by_lang.values())
        if known_features := [
            feature
            for feature in features(word, n)
            if any(feature in counts for counts in counts_by_lang.values())
        ]:
            return [
                sum(
                    math.log10(
                        max(counts[feature] / counts.total(), min_prob) / min_prob
                    )
                    for feature in known_features
                )
                / len(known_features)
                for counts in counts_by_lang.values()
            ]
    return [0, 0]


@pytest.mark.parametrize("word", ["lo", "schur", "kalomivékalo", "ééurégé", "xkx", "ч"])
def test_word_scores_back_off_to_longest_known_ngrams(model, word):
    assert model.word_scores(pa.array(["other", word]))[1] == pytest.approx(
        expected_scores(word), rel=1e-5
    )


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir, stored_rows):
    labels = dict(stored_rows("documents", "doc_id", "lang"))
    rows = queries.language_id(spark, corpus_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        > 0.97 * len(held_out)
        > 0
    )


def test_only_texts_without_letters_are_undetermined(odd_documents, model):
    actual = (
        identify_language(odd_documents, model)
        .selectExpr("doc_id", "lang_pred = 'und'", "score = 0")
        .collect()
    )
    expected_flags = [
        (row[0], not any(map(str.isalpha, row[1] or ""))) for row in EDGE_CASE_ROWS
    ]
    assert model.languages == ["aa", "bb"]
    assert sort_rows(actual) == sort_rows(
        (doc_id, no_letters, no_letters) for doc_id, no_letters in expected_flags
    )


def test_filter_keeps_requested_languages_and_preserves_schema(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (1, "kami véka"),
            (2, "schur egsch"),
            (3, "чужой язык"),
            (4, None),
            (1, "kami véka"),
        ],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 2]
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, languages=["bb"]).collect()
    ] == [2]


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [(n, generate_text(n, 20), "common") for n in range(900)] + [
        (-1, generate_text(0, 3_000), "rare")
    ]
    sample_df = sample_training_data(
        create_documents_df(spark, rows), max_training_bytes=10_000
    )
    bytes_by_lang = dict(
        sample_df.selectExpr("lang", "octet_length(text) as n")
        .groupBy("lang")
        .sum("n")
        .collect()
    )
    assert 5_000 <= bytes_by_lang["common"] < 5_200
    assert bytes_by_lang["rare"] == len(rows[-1][1].encode())


def test_model_trained_on_empty_input_predicts_undetermined(spark, no_documents):
    model = train_language_model(no_documents)
    docs_df = create_documents_df(spark, [(1, "words"), (2, "")])
    assert identify_language(no_documents, model).collect() == []
    assert sort_rows(identify_language(docs_df, model).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [1]
