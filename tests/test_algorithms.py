"""Compare distributed algorithms with brute-force results on multi-partition data with skewed keys."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, least, lit

from catalogkit.operators import network
from catalogkit.operators.components import connected_components
from catalogkit.operators.joins import salted_many_to_many_join
from catalogkit.operators.ordering import SlicedWindow, with_position
from catalogkit.operators.set_similarity import find_similar_owners
from tests.samples import group_by_label, find_connected_components, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def edit_distance(a, b):
    previous_row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
        previous_row = row
    return previous_row[-1]


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "🎬"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def create_credits_df(spark, casts):
    credits = [(key, person) for key, cast in casts.items() for person in cast]
    return spark.createDataFrame(credits, ["show_key", "person"])


def test_positions_are_consecutive_across_partitions(spark):
    numbered_df = with_position(
        spark.range(1000).repartition(7), [desc("id")], "position", start=5
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert list(map(tuple, numbered_df.collect())) == [
        (999 - n, n + 5) for n in range(1000)
    ]


def test_window_functions_span_slices_including_empty_ones(spark):
    window = SlicedWindow(["key"], ["id"])
    sliced_df = window.slice(
        spark.range(600).withColumn("key", expr("if(id < 500, 3, id % 7)"))
    )
    filtered_df = sliced_df.filter("id not between 150 and 400")
    actual_df = window.with_row_number(
        window.with_next(window.with_previous(filtered_df, "id", "lag"), "id", "lead"),
        "place",
    )
    expected = []
    for key in range(7):
        ids = [
            n
            for n in range(600)
            if (3 if n < 500 else n % 7) == key and not 150 <= n <= 400
        ]
        expected += zip(ids, [None, *ids], [*ids[1:], None], itertools.count(1))
    assert collect_sorted_rows(
        actual_df.select("id", "lag", "lead", "place")
    ) == sorted(expected, key=repr)


def test_salted_many_to_many_join_matches_plain_join(spark):
    base_df = spark.range(60).select(least("id", lit(20)).alias("key"), "id")
    base_df = base_df.withColumn("n_pairs", expr("if(key = 20, 1600, 1)"))
    left_df = base_df.withColumnRenamed("id", "a")
    right_df = base_df.withColumnRenamed("id", "b")
    actual_df = salted_many_to_many_join(
        left_df, right_df, "key", "n_pairs", pairs_per_task=100
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        left_df.join(right_df, "key").select("key", "a", "b")
    )


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1000, 1300)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, ["a", "b"]), max_edges_per_task=100
    ).collect()
    assert group_by_label(actual) == find_connected_components(edges)
    assert len(actual) == len({node for node, _ in actual})


@pytest.mark.parametrize("threshold", [0.35, 0.6, 1.0])
def test_jaccard_similarity_with_duplicate_sets_and_hot_member(spark, threshold):
    rng = random.Random(0)
    casts = {
        f"t{n}": {*rng.sample("abcdefghijklmn", rng.randint(1, 9)), *["star"] * (n % 4)}
        for n in range(150)
    }
    casts |= {f"copy{n}": casts["t1"] for n in range(20)}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(sorted(casts.items()), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) / len(x | y) >= threshold
    ]
    assert collect_sorted_rows(
        find_similar_owners(create_credits_df(spark, casts), threshold, min_size=3)
    ) == sorted(expected, key=repr)


def test_running_totals_carry_over_between_slices(spark):
    window = SlicedWindow(["group"], ["id"])
    sliced_df = window.slice(spark.range(100).selectExpr("id", "id div 90 as group"))
    totals_df = window.with_running_total(sliced_df, "id", "total").select(
        "id", "total"
    )
    assert dict(totals_df.collect()) == {
        n: sum(range(n // 90 * 90, n + 1)) for n in range(100)
    }


@pytest.fixture
def casts_with_hubs():
    casts = {f"t{n}": {"star", f"p{n}"} for n in range(30)}
    casts |= {"crowd": {f"p{n}" for n in range(29, 70)}, "apart": {"x", "y"}}
    return casts | {f"chain{n}": {f"p{69 + n}", f"p{70 + n}"} for n in range(4)}


def test_bfs_distances_with_hubs_split_across_tasks(
    spark, casts_with_hubs, monkeypatch
):
    monkeypatch.setattr(network, "DEEP_SEARCH_LEVELS", 2)
    actual_df = network.compute_bfs_distances(
        create_credits_df(spark, casts_with_hubs), max_edges_per_task=20
    )
    expected = {f"p{n}": 1 if n < 30 else max(2, n - 67) for n in range(74)} | {
        "star": 0,
        "x": None,
        "y": None,
    }
    assert collect_sorted_rows(actual_df.select("person", "distance")) == sorted(
        expected.items(), key=repr
    )


def test_bfs_on_long_chains_and_cycles_avoids_one_iteration_per_edge(
    spark, monkeypatch
):
    monkeypatch.setattr(network, "DEEP_SEARCH_LEVELS", 3)
    chain = ["star", *(f"c{n}" for n in range(1, 3000))]
    cycle = ["star", *(f"r{n}" for n in range(1, 501)), "star"]
    casts = {
        f"{a} and {b}": {a, b}
        for path in (chain, cycle, ["x", "y"])
        for a, b in itertools.pairwise(path)
    }
    expected = {person: n for n, person in enumerate(chain)} | {
        f"r{n}": min(n, 501 - n) for n in range(1, 501)
    }
    actual_df = network.compute_bfs_distances(create_credits_df(spark, casts)).select(
        "person", "distance"
    )
    assert collect_sorted_rows(actual_df) == sorted(
        [*expected.items(), ("x", None), ("y", None)], key=repr
    )


def test_pagerank_with_hubs_split_across_tasks(spark, casts_with_hubs):
    n_titles = Counter(person for cast in casts_with_hubs.values() for person in cast)
    scores = dict.fromkeys(n_titles, 1 / len(n_titles))
    for _ in range(3):
        contribs = Counter()
        for cast in casts_with_hubs.values():
            contribs.update(
                dict.fromkeys(
                    cast,
                    sum(scores[person] / n_titles[person] for person in cast)
                    / len(cast),
                )
            )
        scores = {
            person: 0.15 / len(n_titles) + 0.85 * contrib
            for person, contrib in contribs.items()
        }
    actual_df = network.compute_pagerank(
        create_credits_df(spark, casts_with_hubs), iterations=3, max_edges_per_task=20
    )
    assert {row.person: row.score for row in actual_df.collect()} == pytest.approx(
        scores
    )
