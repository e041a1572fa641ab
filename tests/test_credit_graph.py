import pytest
from catalogkit.operators.network import compute_pagerank

# Clusters of four actors and five titles each, plus one hub actor credited in every title.
CASTS = {
    f"t{n}": ["star", *(f"p{n // 5}-{k}" for k in range(4) if k != n % 5)]
    for n in range(400)
}


def create_clustered_credits_df(spark):
    rows = [(title, person) for title, cast in CASTS.items() for person in cast]
    return spark.createDataFrame(rows, "show_key string, person string")


def test_partitioned_pagerank_matches_single_task_pagerank(spark):
    partitioned_df, single_task_df = (
        compute_pagerank(create_clustered_credits_df(spark), 3, max_edges_per_task=size)
        for size in (300, 10_000)
    )
    expected = dict(single_task_df.select("person", "score").collect())
    assert dict(partitioned_df.select("person", "score").collect()) == pytest.approx(
        expected, rel=1e-12
    )
