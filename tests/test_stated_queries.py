"""Compare each query with its DuckDB reference SQL on generated tables and heavily partitioned edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from catalogkit.queries import streams, streams_sql
from catalogkit.session import session_settings
from tests.comparison import assert_matches_sql
from tests.samples import CLUSTER_LIKE_SETTINGS
from tests.stated_queries import SQL_BY_QUERY

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def compare_selected(request, spark, data_dir):
    """Run the selected tests' comparisons concurrently, since a single small query leaves most cores idle."""

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.fixture(scope="module")
def generated_outcomes(request, spark, data_root):
    return compare_selected(request, spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return compare_selected(request, spark, awkward_dir)


@parametrize_queries
def test_query_matches_sql_on_generated_tables(generated_outcomes, query):
    generated_outcomes[query].result()


@parametrize_queries
def test_query_matches_sql_on_edge_case_tables(awkward_outcomes, query):
    awkward_outcomes[query].result()


def test_stream_name_dimensions_matches_sql_ignoring_ids(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        streams.stream_name_dimensions(spark, data_dir).drop("id"),
        streams_sql.REFERENCED_NAMES,
        data_dir,
    )
