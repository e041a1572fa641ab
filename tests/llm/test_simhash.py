import random

import pytest

from catalogkit.llm import queries
from catalogkit.llm.covering import block_codes, choose_codes, find_spanning_edges
from catalogkit.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits)) % 2**64


def signed(value):
    return value - 2**64 * (value >> 63)


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_edge_cases_match_brute_force(odd_documents, like_a_cluster):
    expected = brute_force.near_duplicate_groups(EDGE_CASE_ROWS)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert sort_rows(find_near_duplicate_groups(odd_documents).collect()) == sort_rows(
        expected
    )


def test_generated_corpus_matches_brute_force(spark, corpus_dir, stored_rows):
    expected = brute_force.near_duplicate_groups(
        stored_rows("documents", "doc_id", "text")
    )
    assert sort_rows(
        queries.simhash_near_dedup(spark, corpus_dir).collect()
    ) == sort_rows(expected)


def test_dedup_keeps_exactly_one_row_per_group(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.schema == odd_documents.schema
    canonical_ids = {
        (row[2],) for row in brute_force.near_duplicate_groups(EDGE_CASE_ROWS)
    }
    assert sort_rows(deduped_df.select("doc_id").distinct().collect()) == sort_rows(
        canonical_ids
    )
    groups = brute_force.cluster_by_hamming_distance(
        (brute_force.simhash(row[1]) for row in EDGE_CASE_ROWS), 4
    )
    assert deduped_df.count() == len(groups)


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []


@pytest.mark.parametrize(("max_distance", "n_blocks"), [(4, 2), (4, 3), (0, 2), (7, 4)])
def test_spanning_edges_match_brute_force_components_for_random_bit_flips(
    spark, max_distance, n_blocks
):
    rng = random.Random(max_distance)
    originals = [rng.getrandbits(64) for _ in range(400)]
    perturbed = [
        flip_bits(original, rng.sample(range(64), max_distance + n % 2))
        for n, original in enumerate(originals)
    ]
    fingerprints = set(map(signed, originals + perturbed))
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(
        df, max_distance, block_codes(max_distance, n_blocks)
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == brute_force.cluster_by_hamming_distance(fingerprints, max_distance)


def test_tiled_dense_cluster_is_connected_with_far_fewer_edges_than_pairs(spark):
    rng = random.Random(0)
    fingerprints = {
        flip_bits(12345, rng.sample(range(0, 63, 5), rng.randint(1, 4)))
        for _ in range(3000)
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = (
        find_spanning_edges(df, 4, block_codes(4, 3), tile_size=64).distinct().collect()
    )
    assert find_connected_components(fingerprints, edges) == {frozenset(fingerprints)}
    assert (
        len(edges)
        < sum(
            (a ^ b).bit_count() <= 4
            for a in fingerprints
            for b in fingerprints
            if a < b
        )
        / 5
    )


def test_larger_corpora_use_wider_blocks():
    assert [len(choose_codes(4, n)) for n in (10**5, 10**10)] == [3, 2]
