"""Helpers for combining and partitioning DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

MAX_PUSHDOWN_VALUES = 1_000

# A task can easily sort or group this many narrow rows in memory. Below the minimum, task overhead dominates.
MAX_ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 20_000


def evaluate_constant(spark: SparkSession, constant: Column) -> Any:
    """Evaluate a constant expression in Spark, so user input is processed by the same rules as the data."""
    return spark.range(1, numPartitions=1).select(constant).first()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def count_table_rows(
    tables: Mapping[str, DataFrame],
    table_names: Iterable[str],
    count_col: str = "n_rows",
) -> DataFrame:
    """Return ``table_name`` and a row count for each named table, including empty ones."""
    count = F.count("*").alias(count_col)
    return union_with_label(
        "table_name", {name: tables[name].agg(count) for name in table_names}
    )


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a table scan to one partition per core if it has too few splits. Large tables are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() * 2 <= cores else scan


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate partitions from the row count, for data whose compressed file or shuffle size understates memory use."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        min(cores, n_rows // MIN_ROWS_PER_TASK),
        1,
    )


def push_down_key_filter(scan: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Prefilter a table scan, returning a superset of the rows whose ``column`` value appears in ``keys``.

    If ``keys`` has few rows, its values are pushed down as an IN filter, which enables data skipping in files sorted
    by that column. Otherwise the scan is returned unfiltered, since many values would touch most pages anyway.
    """
    values = keys.select(column).take(MAX_PUSHDOWN_VALUES + 1)
    return (
        scan
        if len(values) > MAX_PUSHDOWN_VALUES
        else scan.filter(col(column).isin({value for (value,) in values}))
    )
