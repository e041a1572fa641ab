import math
from collections import Counter, defaultdict

import pytest

from catalogkit.llm import queries
from catalogkit.llm.mixing import mix_documents, build_mix_plan, named_weights
from catalogkit.llm.queries import SOURCE_WEIGHTS
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, sort_rows


def assert_meets_targets(plan, rows):
    """Assert that the mix plan meets each source's target size. ``rows`` are (doc_id, text, source) tuples."""
    doc_sizes = [
        (doc_id, source, len(brute_force.split_on_whitespace(text)))
        for doc_id, text, source in rows
    ]
    assert sort_rows((row.doc_id, row.source, row.size) for row in plan) == sort_rows(
        doc_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force.compute_mix_targets(source_sizes).items():
        source_rows, expected_copies = rows_by_source[source], target / (
            source_sizes[source] or 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(expected_copies)
                <= row.copies
                <= math.ceil(expected_copies)
                <= 2
            )
            assert row.taken == row.copies * row.size


def test_edge_cases_meet_targets(odd_documents, like_a_cluster):
    plan = build_mix_plan(odd_documents, SOURCE_WEIGHTS).collect()
    assert_meets_targets(
        plan, [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_ROWS]
    )


def test_generated_corpus_meets_targets_regardless_of_row_order(
    spark, corpus_dir, stored_rows
):
    plan = queries.source_mix(spark, corpus_dir).collect()
    assert_meets_targets(plan, stored_rows("documents", "doc_id", "text", "source"))
    shuffled_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(
        5, "text"
    )
    assert {
        row.doc_id: row.copies
        for row in build_mix_plan(shuffled_df, SOURCE_WEIGHTS).collect()
    } == {row.doc_id: row.copies for row in plan}


def test_mixed_row_counts_match_plan(odd_documents):
    mixed_df = mix_documents(odd_documents, SOURCE_WEIGHTS)
    planned_counts = Counter()
    for row in build_mix_plan(odd_documents, SOURCE_WEIGHTS).collect():
        planned_counts[row.doc_id, row.size] += row.copies
    assert mixed_df.schema == odd_documents.schema
    assert (
        Counter(
            (row.doc_id, len(brute_force.split_on_whitespace(row.text)))
            for row in mixed_df.collect()
        )
        == +planned_counts
    )


def test_samples_large_source_across_slices_and_skips_empty_or_zero_weight_sources(
    spark, like_a_cluster
):
    rows = [(n, "word " * 10, None, "large") for n in range(1000)]
    rows += [(-1, "", None, "empty"), (-2, "a " * 10, None, "x")]
    plan_df = build_mix_plan(
        create_documents_df(spark, rows),
        named_weights({"large": 1, "empty": 5}),
        total_share=0.3,
    )
    copies_by_source = dict(plan_df.groupBy("source").sum("copies").collect())
    assert copies_by_source["large"] in (300, 301)
    assert (copies_by_source["empty"], copies_by_source["x"]) == (0, 0)


def test_empty_input_returns_empty_plan(no_documents):
    assert build_mix_plan(no_documents, SOURCE_WEIGHTS).collect() == []
