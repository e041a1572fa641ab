import pytest

import corpus_pipeline
from catalogkit.scratch import spool
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)

LEAKED_PASSAGE = generate_text(900, 25)
CLEAN_ROWS = [(n, generate_text(n, 400), "xx", f"s{n % 3}") for n in range(100, 130)]
PLANTED_ROWS = [
    (201, "12 34 !!", "xx", "s0"),
    (202, CLEAN_ROWS[0][1], "xx", "s1"),
    (203, replace_random_words(CLEAN_ROWS[1][1], 3), "xx", "s2"),
    (204, f"{generate_text(901, 50)} {LEAKED_PASSAGE}", "xx", "s0"),
]


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes the documents and benchmark tables and returns their directory."""

    def write_tables(rows):
        create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = spark.createDataFrame(
            [(1, LEAKED_PASSAGE)], "item_id bigint, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_expected_rows_and_mix_is_written_to_token_files(
    spark, tables
):
    data_dir = tables(CLEAN_ROWS + PLANTED_ROWS)
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(spool(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    ids_per_stage = (
        sorted(row.doc_id for row in result.collect()) for result in results[1:]
    )
    lang_filtered_ids, deduped_ids, clean_ids, mixed_ids, encoded_ids = ids_per_stage
    assert clean_ids == [row[0] for row in CLEAN_ROWS]
    assert (lang_filtered_ids, deduped_ids) == (
        [*clean_ids, 202, 203, 204],
        [*clean_ids, 204],
    )
    assert len(mixed_ids) == pytest.approx(1.5 * len(clean_ids), abs=2)
    assert encoded_ids == mixed_ids


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_end_to_end_run_handles_edge_cases_and_empty_input(spark, tables, rows):
    actual = sorted(
        corpus_pipeline.run(spark, tables(rows)).collect(), key=lambda row: row.start
    )
    assert bool(actual) == bool(rows)
    assert all(row.n_tokens > 1 for row in actual)
    assert [row.start + row.n_tokens for row in actual[:-1]] == [
        row.start for row in actual[1:]
    ]
