"""Operators that sample, number rows or write files must give the same result when Spark recomputes stages."""

from concurrent.futures import ThreadPoolExecutor

from catalogkit.llm import queries
from tests.llm.corpora import sort_rows

QUERIES = [
    queries.exact_dedup,
    queries.source_mix,
    queries.suffix_array_dedup,
    queries.token_binary_output,
]


def test_results_are_unchanged_after_executor_loss(
    spark, data_root, like_a_cluster, request
):
    def run_queries():
        with ThreadPoolExecutor(len(QUERIES)) as pool:
            return list(
                pool.map(
                    lambda query: sort_rows(
                        query(spark, data_root / "sf0.001").collect()
                    ),
                    QUERIES,
                )
            )

    baseline = run_queries()
    request.getfixturevalue("losing_executors")
    assert run_queries() == baseline
