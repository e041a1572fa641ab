import pytest

from catalogkit.llm import documents as document_helpers
from catalogkit.llm import queries
from catalogkit.llm.decontamination import (
    build_index,
    detect_contamination,
    drop_contaminated,
    find_phrases,
    build_benchmark_phrases,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_PASSAGE,
    create_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

# Synthetic items covering overlapping, short and empty texts, duplicate ids, a duplicate row and a null id.
BENCHMARK_ITEMS = [
    (10, SHARED_PASSAGE[:150].replace(" ", ", ")),
    (9, SHARED_PASSAGE[60:220]),
    (9, SHARED_PASSAGE[60:220]),
    (9, "One!"),
    (None, "bytes and emoji 🙂"),
    (3, generate_text(49, 49)),
    (4, " ".join(generate_text(48, 48).split()[:9]) + " unseen"),
    (5, None),
    (6, "?!"),
]


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_edge_cases_match_brute_force(
    spark, odd_documents, like_a_cluster, monkeypatch, limit
):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_BYTES", limit)
    expected = sort_rows(
        brute_force.compute_contamination(EDGE_CASE_ROWS, BENCHMARK_ITEMS)
    )
    assert {tuple(row[3]) for row in expected} >= {(), ("",), ("10", "9"), ("3",)}
    assert (
        sort_rows(
            detect_contamination(
                odd_documents, create_benchmark_df(spark, BENCHMARK_ITEMS)
            ).collect()
        )
        == expected
    )


def test_generated_corpus_matches_brute_force(spark, corpus_dir, stored_rows):
    tables = stored_rows("documents", "doc_id", "text"), stored_rows(
        "benchmark", "item_id", "text"
    )
    reference = brute_force.compute_contamination(*tables)
    expected = [
        (*counts, len(items), brute_force.sha256(",".join(items)), contaminated)
        for *counts, items, contaminated in reference
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.benchmark_decontamination(spark, corpus_dir).collect()
    ) == sort_rows(expected)


def test_drop_contaminated_keeps_clean_rows_and_preserves_schema(spark, odd_documents):
    clean_df = drop_contaminated(
        odd_documents, create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert clean_df.schema == odd_documents.schema
    expected = [
        row
        for row, result in zip(
            EDGE_CASE_ROWS,
            brute_force.compute_contamination(EDGE_CASE_ROWS, BENCHMARK_ITEMS),
        )
        if not result[-1]
    ]
    assert sort_rows(row[:4] for row in clean_df.collect()) == sort_rows(expected)


def test_proximity_matches_allow_an_inserted_word(spark):
    texts = [
        "so red green blue",
        "red green so blue",
        "red green so so blue",
        "green blue green blue",
    ]
    index = build_index(
        document_helpers.with_doc_key(create_documents_df(spark, enumerate(texts)))
    )
    matches_df = find_phrases(
        index,
        build_benchmark_phrases(create_benchmark_df(spark, [(1, "red green blue")])),
        slop=1,
    )
    actual = sort_rows(matches_df.select("doc", "first", "last", "is_exact").collect())
    assert actual == [(0, 1, 3, True), (1, 0, 3, False)]


def test_empty_inputs_report_no_contamination(spark, no_documents):
    assert (
        detect_contamination(
            no_documents, create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    actual_df = detect_contamination(
        create_documents_df(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert sort_rows(actual_df.collect()) == [(1, 2, 0, [], False)]
