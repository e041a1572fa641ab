"""Utilities for sending objects and rows to the Python workers on executors."""

from __future__ import annotations

import pickle
from contextlib import AbstractContextManager
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from catalogkit.session import session_settings

Value = TypeVar("Value")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, as the JVM and Python both hold several copies of each."""
    return session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


class SelfContainedBroadcast(Generic[Value]):
    """A broadcast variable that, unlike a regular one, serializes class definitions along with the value."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Value:
        """Deserialize a copy of the value. Call this once per task."""
        return pickle.loads(self._pickled.value)
