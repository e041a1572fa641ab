"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from catalogkit.functions.text import as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timestamp_literal(timestamp: datetime | None) -> Column:
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def window_start(timestamp: Column | str, window_duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window. Windows that evenly divide a day align to midnight."""
    origin = timestamp_literal(datetime.min)
    step = interval(window_duration)
    return origin + step * call_function("div", as_column(timestamp) - origin, step)


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware timestamp that watermarks require."""
    return timestamp_micros(
        call_function(
            "div",
            as_column(timestamp) - timestamp_literal(EPOCH),
            interval(MICROSECOND),
        )
    )


def from_instant(instant: Column | str) -> Column:
    return timestamp_literal(EPOCH) + interval(MICROSECOND) * unix_micros(instant)
