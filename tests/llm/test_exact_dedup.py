import re
from collections import defaultdict

import pytest

from catalogkit.llm import queries
from catalogkit.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from catalogkit.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.comparison import assert_matches_sql
from tests.llm.brute_force import ascii_lower, sha256
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows


def expected_decisions(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[sha256(ascii_lower(text))].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("n_counters", [2, 25, 2_000])
def test_edge_cases_match_reference_on_broadcast_and_shuffle_paths(
    odd_documents, n_counters
):
    actual = find_exact_duplicates(odd_documents, n_counters).collect()
    assert sort_rows(actual) == sort_rows(expected_decisions(EDGE_CASE_ROWS))


def test_generated_corpus_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, corpus_dir), EXACT_DUPLICATES_SQL, corpus_dir
    )


def test_dedup_keeps_one_row_per_text_and_preserves_schema(odd_documents):
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.schema == odd_documents.schema
    assert sorted(ascii_lower(row.text) for row in deduped_df.collect()) == sorted(
        {ascii_lower(row[1]) for row in EDGE_CASE_ROWS}
    )


def test_finds_all_heavy_hitters_with_exact_counts(spark):
    digest_expr = "if(id % 3 = 0, 'third', if(id % 30 = 1, 'thirtieth', if(id % 90 = 2, 'rare', string(id))))"
    digests_df = spark.range(0, 90_000, 1, 7).selectExpr(
        "id as doc_id", "id as serial", f"{digest_expr} as text_sha256"
    )
    actual_df = find_heavy_hitters(digests_df, n_counters=31).selectExpr(
        "text_sha256", "winner.doc_id", "group_size"
    )
    assert sort_rows(actual_df.collect()) == [
        ("third", 89_997, 30_000),
        ("thirtieth", 89_971, 3_000),
    ]


def test_plan_excludes_heavy_hitters_from_shuffle_and_has_no_python_udfs(odd_documents):
    plan = (
        find_exact_duplicates(odd_documents)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftAnti",
        plan,
    )
    assert not re.search("Python|Arrow", plan)


def test_empty_input_returns_no_rows(no_documents):
    assert find_exact_duplicates(no_documents).collect() == []
