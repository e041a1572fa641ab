"""Shared watermarking, deduplication and late-data handling for feeds with a ``received_at`` column."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from catalogkit.functions.times import interval, timestamp_literal, to_instant
from catalogkit.sources.store import Snapshot
from catalogkit.streaming.job import FeedOutOfOrder

# A row is late if it was received more than this long after its event time.
ALLOWED_LATENESS = timedelta(minutes=10)

# How far a row's received_at may lag behind the latest received_at of previous batches.
MAX_OUT_OF_ORDER_DELAY = timedelta(minutes=5)


def is_late(event_time_column: str) -> Column:
    return col("received_at") > col(event_time_column) + interval(ALLOWED_LATENESS)


def with_watermark(
    stream_df: DataFrame, time_column: str, delay: timedelta = MAX_OUT_OF_ORDER_DELAY
) -> DataFrame:
    """Add ``event_time``, a watermarked copy of a ``timestamp_ntz`` column.

    Spark drops rows that are exactly at the watermark, hence the extra second.
    """
    events_df = stream_df.withColumn("event_time", to_instant(time_column))
    return events_df.withWatermark(
        "event_time", f"{int(delay.total_seconds()) + 1} seconds"
    )


def deduplicate_batch(
    batch_df: DataFrame, seen_df: DataFrame | None, id_column: str
) -> DataFrame:
    """Return the batch's distinct rows that are not already in ``seen_df``, regardless of arrival order.

    A duplicate has the same ``received_at`` as its original, so only the batch's time range is read from
    ``seen_df``; Parquet statistics let the scan skip the rest of the history.
    """
    batch_df = batch_df.distinct()
    if seen_df is None:
        return batch_df
    min_ts, max_ts = batch_df.agg(F.min("received_at"), F.max("received_at")).first()
    return batch_df.join(
        seen_df.filter(
            col("received_at").between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
        ),
        id_column,
        "left_anti",
    )


@dataclass(frozen=True)
class ArrivalWatermark:
    """The high-water mark of a feed ordered by ``received_at``, persisted in the snapshot's ``notes``."""

    received_until: datetime

    @classmethod
    def after(cls, batch_df: DataFrame, snapshot: Snapshot) -> ArrivalWatermark:
        """Return the watermark after a batch. An out-of-order batch is rejected before anything is committed."""
        previous_max_ts = datetime.fromisoformat(
            snapshot.notes.get("received_until", datetime.min.isoformat())
        )
        min_ts, max_ts = batch_df.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        if min_ts is not None and previous_max_ts - min_ts > MAX_OUT_OF_ORDER_DELAY:
            raise FeedOutOfOrder(
                f"a row received at {min_ts} was delivered after one received at {previous_max_ts}"
            )
        return cls(max(previous_max_ts, max_ts or previous_max_ts))

    @property
    def horizon(self) -> Column:
        """The lower bound on the event time of any future row that is not late."""
        return timestamp_literal(self.received_until) - interval(
            MAX_OUT_OF_ORDER_DELAY + ALLOWED_LATENESS
        )

    @property
    def notes(self) -> dict[str, str]:
        return {"received_until": self.received_until.isoformat()}
