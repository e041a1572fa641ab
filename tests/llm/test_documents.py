import pytest
from pyspark.sql.functions import col

from catalogkit.llm import documents
from catalogkit.llm.documents import (
    DOC_KEY,
    LookupTable,
    with_doc_key,
    split_by_bloom_filter,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(documents, "SIEVE_WORDS", 128)
    df = spark.range(50_000).select(col("id").cast("int"))
    candidates, absent = (
        {key for (key,) in split_df.collect()}
        for split_df in split_by_bloom_filter(df, spark.range(0, 50_000, 50), ["id"])
    )
    assert candidates >= set(range(0, 50_000, 50))
    assert absent == set(range(50_000)) - candidates
    assert len(candidates) < 4_000


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    spark, like_a_cluster, monkeypatch, how
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(documents, "SIEVE_WORDS", 4)
    keys = [*range(300), None, None, *[3] * 100, *[4] * 100]
    df = spark.createDataFrame(
        [(str(key), key) for key in keys], "text string, doc bigint"
    )
    lookup_df = spark.createDataFrame(
        [(key,) for key in [*range(0, 300, 3), 3, None]], "doc bigint"
    )
    actual_df = LookupTable(lookup_df).join_to(df, ["doc"], how)
    assert sort_rows(actual_df.collect()) == sort_rows(
        df.join(lookup_df, "doc", how).collect()
    )


@pytest.mark.parametrize("n_dropped", [0, 1])
def test_bloom_filtered_anti_join_preserves_schema_on_edge_cases(
    odd_documents, monkeypatch, n_dropped
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", -1)
    keyed_df = with_doc_key(odd_documents)
    dropped_ids = [row[0] for row in EDGE_CASE_ROWS if row[0] is not None][:n_dropped]
    lookup = LookupTable(keyed_df.filter(col("doc").isin(dropped_ids)).select(*DOC_KEY))
    unmatched_df = lookup.join_to(keyed_df, DOC_KEY, "left_anti").select("row.*")
    assert unmatched_df.schema == odd_documents.schema
    expected = [row for row in EDGE_CASE_ROWS if row[0] not in dropped_ids]
    assert sort_rows(row[:4] for row in unmatched_df.collect()) == sort_rows(expected)
