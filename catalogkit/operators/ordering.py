"""Row numbers, lag/lead and running totals that avoid moving a whole table or skewed group into a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    named_struct,
    negative,
    shiftright,
    spark_partition_id,
    struct,
)

from catalogkit.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33

SLICE = "_slice"
CARRIED = "_carried"


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort the rows and number them consecutively from ``start``.

    Rows are numbered within their range partition, then offset by the row counts of the preceding partitions.
    Range bounds are sampled, so the sorted rows are materialized first to keep partitioning stable across task retries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    if sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.withColumn(output_col, col(output_col) + start)
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    start_positions = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offsets = [
        position - (index << ROW_BITS) for index, position in enumerate(start_positions)
    ]
    return sorted_df.withColumn(
        output_col,
        col(output_col)
        + from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id],
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit on both sides of the shuffle, so a skewed group shuffles only ``n`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def max_by_weight(value: Column | str, weight: Column | str) -> Column:
    """Return an aggregate that selects the value with the highest weight, breaking ties by smallest value."""
    return F.min(named_struct(lit("lightness"), negative(weight), lit("value"), value))[
        "value"
    ]


class SlicedWindow:
    """Ordered window functions that scale to groups of any size.

    ``slice`` range-partitions the rows by (keys, order_by), so a skewed group spans many tasks. Each function
    runs within a slice and is then adjusted with a carry-over value from the group's other slices, which takes
    at most one row per slice. Keys must not be null, and ``order_by`` must be unique within a group.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        self._inside = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
        self._across = Window.partitionBy(*keys).orderBy(SLICE)

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition a DataFrame and add the slice ID the other methods need. Rows may be filtered out afterwards."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))

    def with_previous(
        self, sliced_df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's value of ``value_col``, which must not contain nulls."""
        last_of_previous_slice = lag(max_by(value_col, struct(*self.order))).over(
            self._across
        )
        return self._combine(
            sliced_df,
            output_col,
            lag(value_col),
            last_of_previous_slice,
            coalesce(output_col, CARRIED),
        )

    def with_next(
        self, sliced_df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the next row's value of ``value_col``, which must not contain nulls."""
        first_of_next_slice = lead(min_by(value_col, struct(*self.order))).over(
            self._across
        )
        return self._combine(
            sliced_df,
            output_col,
            lead(value_col),
            first_of_next_slice,
            coalesce(output_col, CARRIED),
        )

    def with_row_number(self, sliced_df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        preceding_count = F.sum(count("*")).over(
            self._across.rowsBetween(Window.unboundedPreceding, -1)
        )
        row_number = col(output_col) + coalesce(CARRIED, lit(0))
        return self._combine(
            sliced_df, output_col, F.row_number(), preceding_count, row_number
        )

    def with_running_total(
        self, sliced_df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the running total within each group, including the current row. ``value_col`` must not contain nulls."""
        preceding_total = F.sum(F.sum(value_col)).over(
            self._across.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._combine(
            sliced_df,
            output_col,
            F.sum(value_col),
            preceding_total,
            col(output_col) + coalesce(CARRIED, lit(0)),
        )

    def _combine(
        self,
        sliced_df: DataFrame,
        output_col: str,
        window_expr: Column,
        carry_expr: Column,
        result_expr: Column,
    ) -> DataFrame:
        """Evaluate a window function within each slice, then apply the carry-over from the other slices.

        The window and the join share one partitioning, so the rows are shuffled only once.
        """
        carry_df = (
            sliced_df.groupBy(*self.keys, SLICE)
            .agg(carry_expr.alias(CARRIED))
            .filter(isnotnull(CARRIED))
        )
        return (
            sliced_df.withColumn(output_col, window_expr.over(self._inside))
            .join(carry_df, [*self.keys, SLICE], "left")
            .withColumn(output_col, result_expr)
            .drop(CARRIED)
        )
