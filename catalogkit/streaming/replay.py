"""Replay a stored feed through a streaming job for backfills or testing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, format_string, spark_partition_id

from catalogkit.files import HadoopFileSystem
from catalogkit.scratch import new_scratch_path
from catalogkit.sources.tables import stream_parquet
from catalogkit.streaming.job import StreamJob

# Large feeds produce more batches rather than larger ones, which bounds state size and hot-key skew per batch.
MIN_DELIVERIES = 3
MAX_ROWS_PER_DELIVERY = 50_000_000
ROWS_PER_FILE = 100_000


def split_by_arrival(feed_df: DataFrame, time_col: str = "received_at") -> list[str]:
    """Write a feed as time-ordered chunks of similar size in one pass, and return their paths in order."""
    spark = feed_df.sparkSession
    n_rows = feed_df.count()
    output_dir = new_scratch_path(spark, "outbox")
    if n_rows == 0:
        feed_df.write.parquet(output_dir)
        return [output_dir]
    n_chunks = max(MIN_DELIVERIES, math.ceil(n_rows / MAX_ROWS_PER_DELIVERY))
    files_per_chunk = math.ceil(n_rows / n_chunks / ROWS_PER_FILE)
    chunk_id = format_string("%09d", floor(spark_partition_id() / files_per_chunk))
    partitioned_df = feed_df.repartitionByRange(
        n_chunks * files_per_chunk, time_col, feed_df.columns[0]
    )
    partitioned_df.withColumn("delivery", chunk_id).write.partitionBy(
        "delivery"
    ).parquet(output_dir)
    return [
        f"{output_dir}/{name}"
        for name in HadoopFileSystem(spark, output_dir).names(output_dir)
        if name.startswith("delivery=")
    ]


def replay(job: StreamJob, feed_df: DataFrame) -> DataFrame:
    """Move a feed into a landing directory chunk by chunk, restarting the job from its checkpoint for each."""
    spark = job.store.spark
    landing_dir = new_scratch_path(spark, "inbox")
    fs = HadoopFileSystem(spark, landing_dir)
    fs.make_folder(landing_dir)
    stream_df = stream_parquet(spark, landing_dir, feed_df.schema)
    for chunk_id, chunk_path in enumerate(split_by_arrival(feed_df)):
        fs.move(chunk_path, f"{landing_dir}/{chunk_id}")
        job.catch_up(stream_df)
    return job.result()
