from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from catalogkit.operators import frames
from catalogkit.operators.substring_index import build_index, summarize_index
from tests.samples import collect_sorted_rows
from tests.test_plans import get_final_plan


def test_summarize_index_preaggregates_batches_before_sorting(spark):
    index_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "string(id % 2) gram", "string(id) show_id", "2L occurrences"
    )
    summary_df = summarize_index(index_df)
    assert collect_sorted_rows(summary_df) == [
        ("0", 15_000, 30_000, "0"),
        ("1", 15_000, 30_000, "1"),
    ]
    assert "Sort" not in get_final_plan(summary_df).split("MapInArrow")[-1]


def test_build_index_bounds_ngrams_per_partition(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_ROWS_PER_TASK", 1_000)
    titles_df = spark.range(1_000).selectExpr(
        "string(id) as show_id", "md5(string(id)) as title"
    )
    partition_totals_df = (
        build_index(titles_df).groupBy(spark_partition_id()).agg(F.sum("occurrences"))
    )
    partition_sizes = [size for _, size in partition_totals_df.collect()]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2_000
