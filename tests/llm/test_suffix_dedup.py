from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from catalogkit.llm import queries, suffix_dedup
from catalogkit.llm.arrays import lengths_to_offsets
from catalogkit.llm.suffix_bundles import SuffixBundler
from catalogkit.llm.suffix_dedup import (
    remove_repeated_passages,
    build_range_partitioner,
)
from catalogkit.llm.suffix_sort import PADDING, multikey_quicksort
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

# A third of these rows share a passage, which skews the suffixes toward a few prefixes.
SKEWED_ROWS = [
    (
        n,
        f"{generate_text(n, 8)} {'ab' * 40 if n % 3 == 0 else ''} {generate_text(n // 2, 14)}",
    )
    for n in range(600)
]


def assert_matches_brute_force(df, rows, length=50):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.find_repeated_passages(rows, length)
    )


@given(
    st.lists(
        st.lists(st.text("\0a", max_size=18).map(str.encode) | st.binary(max_size=9)),
        max_size=4,
    )
)
def test_multikey_quicksort_sorts_each_partition_and_returns_run_lengths(partitions):
    strings = [string for partition in partitions for string in partition]
    offsets = lengths_to_offsets(np.array(list(map(len, strings)), int))
    buffer = np.frombuffer(b"".join(strings) + b"\xff" * PADDING, np.uint8)
    order, runs = multikey_quicksort(
        buffer, offsets[:-1], offsets[1:], np.array(list(map(len, partitions)), int)
    )
    assert [strings[index] for index in order] == [
        string for partition in partitions for string in sorted(partition)
    ]
    assert list(runs) == [
        len(list(run))
        for partition in partitions
        for _, run in groupby(sorted(partition))
    ]


@pytest.mark.parametrize("length", [1, 7, 50, 500])
def test_edge_cases_match_brute_force(odd_documents, length):
    assert_matches_brute_force(
        remove_repeated_passages(odd_documents, length), EDGE_CASE_ROWS, length
    )


def test_generated_corpus_matches_brute_force(spark, corpus_dir, stored_rows):
    rows = stored_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            brute_force.sha256(deduped_bytes),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force.find_repeated_passages(
            rows, 50
        )
    ]
    assert sort_rows(
        queries.suffix_array_dedup(spark, corpus_dir).collect()
    ) == sort_rows(expected)


def test_handles_sharding_multi_hop_shuffles_and_prefixes_spanning_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 20)
    monkeypatch.setattr(suffix_dedup, "MAX_FAN_OUT", 6)
    assert_matches_brute_force(
        remove_repeated_passages(
            create_documents_df(spark, SKEWED_ROWS), bucket_bytes=1_000
        ),
        SKEWED_ROWS,
    )


def test_bucket_exceeding_buffer_limit_is_sorted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_BUFFERED_BYTES", 1)
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, SKEWED_ROWS)), SKEWED_ROWS
    )


def test_skewed_prefix_gets_proportional_share_of_buckets(spark):
    texts = [
        ("ab" * 300 if n % 3 == 0 else generate_text(n, 200)[:600]).encode()
        for n in range(300)
    ]
    batch = pa.record_batch({"doc": range(300), "variant": [0] * 300, "text": texts})
    bundler = SuffixBundler(50)
    partitioner = build_range_partitioner(
        spark.createDataFrame(pa.table(batch)), bundler, bucket_bytes=3_000
    )
    (bundles,) = bundler.bundles(batch.take(list(range(0, 300, 3))))
    partitioner.assign(bundles, bundler.leads(bundles))
    assert len(set(bundles["bucket"])) > partitioner.n_buckets / 4


def test_empty_input_and_short_texts_are_unchanged(spark, no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
    rows = [(1, "short"), (2, "short"), (3, None)]
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, rows)), rows
    )


def test_oversized_bucket_is_split_by_prefix_without_forwarding_suffixes(monkeypatch):
    doc_ids, texts = zip(*SKEWED_ROWS)
    input_batch = pa.record_batch(
        {
            "doc": doc_ids,
            "variant": [0] * len(doc_ids),
            "text": [text.encode() for text in texts],
        }
    )
    bundler = SuffixBundler(50)
    bundles = np.concatenate(list(bundler.bundles(input_batch)))
    blocks = [
        {"route": 0, **bundler.pack(chunk)} for chunk in np.array_split(bundles, 10)
    ]

    def run_bucket_sort():
        batches = suffix_dedup._sort_buckets(
            bundler, iter([pa.RecordBatch.from_pylist(blocks)])
        )
        return sort_rows(
            [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        )

    unsplit_result = run_bucket_sort()
    monkeypatch.setattr(suffix_dedup, "MAX_BUFFERED_BYTES", bundles.nbytes * 4 // 5)
    assert run_bucket_sort() == unsplit_result


def test_merges_overlapping_and_adjacent_spans_per_document():
    repeats = [
        [60 << 32 | 50, 0 << 32 | 60, 5 << 32 | 50, 111 << 32 | 50],
        [0 << 32 | 50],
    ]
    (merged,) = suffix_dedup._merge_spans(
        iter([pa.record_batch({"doc": [1, 2], "repeats": repeats})])
    )
    assert merged["repeats"].to_pylist() == [
        [0 << 32 | 110, 111 << 32 | 50],
        [0 << 32 | 50],
    ]
