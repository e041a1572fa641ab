"""Data profiling: table shape, row previews and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    length,
    lit,
    struct,
    when,
)

from catalogkit.functions.cells import null_if_missing
from catalogkit.operators.ordering import with_position


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(F.count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns (nulls last), with the full table's row and column counts."""
    order_by = [asc_nulls_last(column) for column in df.columns]
    first_rows = with_position(
        df.orderBy(*order_by).limit(n), order_by, "sort_position"
    )
    return first_rows.select(
        col("sort_position").cast("int"),
        *df.columns,
        shape(df).select("n_rows").scalar().alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each string column: null and missing counts, plus distinct count, max length and mode of non-missing values."""
    value_counts = (
        raw_df.unpivot([], raw_df.columns, "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    value = null_if_missing("cell")
    count = col("count")
    profile = value_counts.groupBy("column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(col("cell").isNull(), count)).alias("n_null"),
        F.sum(when(value.isNull(), count)).alias("n_missing"),
        F.count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        F.min(when(value.isNotNull(), struct(-count, "cell")))["cell"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count)).alias("top_count"),
    )
    columns_df = raw_df.sparkSession.tvf.explode(lit(raw_df.columns)).toDF(
        "column_name"
    )
    return columns_df.join(profile, "column_name", "left").fillna(
        0, ["n_rows", "n_null", "n_missing", "n_distinct"]
    )


def compute_length_quantiles(
    df: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute length quantiles for each column's non-null values.

    Quantiles come from a length histogram, which merges by addition, has no rank error and stays small:
    a column needs k(k+1)/2 characters to have k distinct lengths.
    """
    lengths = df.select(*(length(column).alias(column) for column in df.columns))
    histogram = (
        lengths.unpivot([], df.columns, "column_name", "length")
        .dropna()
        .groupBy("column_name", "length")
    )
    column_window = Window.partitionBy("column_name")
    return (
        histogram.count()
        .withColumn("n_no_longer", F.sum("count").over(column_window.orderBy("length")))
        .withColumn("n_values", F.sum("count").over(column_window))
        .withColumn("permille", explode(lit(list(permilles))))
        .filter(col("n_no_longer") * 1000 >= col("n_values") * col("permille"))
        .groupBy("column_name", "permille")
        .agg(
            F.min("length").alias("approx_length"), F.max("n_values").alias("n_values")
        )
    )
