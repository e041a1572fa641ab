"""Base class for streaming jobs. Each micro-batch is committed as exactly one store version."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from catalogkit.scratch import spool, spool_scope
from catalogkit.session import SHUFFLE_PARTITIONS, is_local, session_settings
from catalogkit.sources.store import Snapshot, Store
from catalogkit.spec import Tables

# Tiered compaction merges this many appended directories at a time. This keeps both the number of directories
# per table and the number of rewrites per row logarithmic.
MERGE_FAN_IN = 16

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 8 << 30

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FeedOutOfOrder(RuntimeError):
    """Raised when rows are delivered too long after their ``received_at`` to be processed correctly."""


@dataclass
class Changes:
    """Table changes produced by one micro-batch. Every batch must append to the same tables."""

    append: dict[str, DataFrame] = field(default_factory=dict)
    replace: dict[str, DataFrame] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def count_folders_to_compact(n_batches: int) -> int:
    """Return how many of a table's latest directories the ``n_batches``-th batch compacts with its own rows."""
    n_folders = 0
    while n_batches % MERGE_FAN_IN == 0:
        n_folders = n_folders + MERGE_FAN_IN - 1
        n_batches = n_batches // MERGE_FAN_IN
    return n_folders


def _await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, unwrapping any ``FeedOutOfOrder`` from Spark's query exception."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if error_match := re.search(rf"\.{FeedOutOfOrder.__name__}: (.*)", str(error)):
            raise FeedOutOfOrder(error_match[1]) from error
        raise


class StreamJob(ABC):
    """A job that incrementally updates the tables in its own store from a stream.

    The batch ID is committed together with the batch's changes. If Spark replays a committed batch after a
    failure, it is skipped by ID, giving exactly-once semantics. The checkpoint also lives in the store and job
    instances are stateless, so a new instance resumes where the previous one stopped.
    """

    output_mode = "append"

    def __init__(self, store: Store):
        self.store = store

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations upstream of the sink."""
        return stream_df

    def capture(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch data to materialize. Called while rows are still in their original order."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        """Compute the table changes for a micro-batch."""

    def condense(self, name: str, df: DataFrame) -> DataFrame:
        """Compact an append table's rows into a smaller equivalent set, such as the latest row per key."""
        return df

    def arrange(self, name: str, df: DataFrame) -> DataFrame:
        """Sort rows before they are appended to enable data skipping in later batches."""
        return df

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far, as if the stream ended now."""

    def seed(self, tables: Callable[[], Tables]) -> None:
        """Publish the initial tables if the store has no commits yet."""
        snapshot = self.store.snapshot()
        if snapshot.version == 0:
            snapshot.publish(tables())

    def read(self, name: str) -> DataFrame:
        return self.condense(name, self.store.snapshot()[name])

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .foreachBatch(self.commit_batch)
        )
        spark = stream_df.sparkSession
        # No-data micro-batches only evict state, which the next batch with data does anyway.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if is_local(spark):
            # State partitions are never coalesced, and each writes files in every batch.
            n_cores = spark.sparkContext.defaultParallelism
            settings[SHUFFLE_PARTITIONS] = str(
                min(int(spark.conf.get(SHUFFLE_PARTITIONS)), n_cores)
            )
        with session_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self._run(stream_df, availableNow=True)

    def follow(self, stream_df: DataFrame, every: str) -> None:
        """Run until stopped, with ``every`` as the trigger interval (e.g. ``30 seconds``)."""
        self._run(stream_df, processingTime=every)

    def _run(self, stream_df: DataFrame, **trigger: Any) -> None:
        spark = stream_df.sparkSession
        # Cap file listing parallelism. By default, each batch launches one listing task per file.
        with session_settings(
            spark, {LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
        ):
            _await_termination(self.start(stream_df, **trigger))

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes idempotently. Used as the ``foreachBatch`` sink."""
        with spool_scope(self.store.spark):
            # Materialize first, even on replay: stateful operators must run exactly once per batch. Reading the batch
            # back through the store's session also restores AQE, which is disabled in the streaming session.
            batch_df = spool(self.capture(batch_df), self.store.spark)
            tables = self.store.snapshot()
            if batch_id > tables.notes.get("batch_id", -1):
                self._publish(self.apply(batch_df, tables), tables, batch_id)

    def _publish(self, changes: Changes, tables: Snapshot, batch_id: int) -> None:
        if n_folders := count_folders_to_compact(batch_id + 1):
            for name, df in changes.append.items():
                tables, detached_df = tables.detach(name, n_folders)
                changes.append[name] = self.condense(
                    name, detached_df.unionByName(df)
                ).hint("rebalance")
        sorted_appends = {
            name: self.arrange(name, df) for name, df in changes.append.items()
        }
        tables.publish(
            changes.replace, sorted_appends, {**changes.notes, "batch_id": batch_id}
        )
