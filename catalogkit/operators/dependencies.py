"""Profile functional dependencies between the columns of a flat table to guide schema normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from catalogkit.operators.frames import estimate_partition_count
from catalogkit.operators.joins import lookup_join
from catalogkit.scratch import spool, spool_result
from catalogkit.session import SHUFFLE_PARTITIONS, clone_session

DIGEST_BYTES = 32

# Rows are exploded into cells and then cell pairs, which need many times their on-disk size in memory.
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _compact_value(name: str) -> Column:
    """Encode a value in at most 32 bytes: empty for null, a prefixed copy if short, or a SHA-256 digest if long."""
    prefixed = concat(lit("="), col(name).cast("string")).cast("binary")
    encoded = when(length(prefixed) < DIGEST_BYTES, prefixed).otherwise(
        unhex(sha2(prefixed, 256))
    )
    return coalesce(encoded, lit(b""))


def _unpivot_distinct_rows(rows: DataFrame) -> DataFrame:
    """Unpivot the distinct rows to (version, column, value), identifying columns by index.

    The result belongs to a cloned session whose shuffle partition count is based on the number of cells.
    """
    n_partitions = estimate_partition_count(
        rows.sparkSession, rows.count() * len(rows.columns)
    )
    session = clone_session(
        rows.sparkSession,
        {SHUFFLE_PARTITIONS: str(n_partitions), **SMALL_PARTITION_CONF},
    )
    indexed = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    encoded = indexed.select(
        *(_compact_value(name).alias(name) for name in indexed.columns)
    )
    distinct_rows = encoded.repartition(n_partitions, *encoded.columns).distinct()
    materialized = spool(
        distinct_rows.withColumn("version", monotonically_increasing_id()), session
    )
    return materialized.select(
        "version", posexplode(array(*indexed.columns)).alias("column", "value")
    )


def _count_agreements(cells: DataFrame, value_counts: DataFrame) -> DataFrame:
    """For each column pair, count the multi-row groups with a single dependent value (``n_unanimous``) and the rows
    beyond the first that have their group's most frequent dependent value (``n_seconding``).

    Unique values cannot affect either count, so only repeated values are paired, and each pair in only one order.
    """
    is_present = length("value") > 0
    value_id = monotonically_increasing_id()
    group = struct(
        "column", value_id.alias("code"), when(is_present, col("count")).alias("size")
    )
    repeated_values = spool(
        value_counts.filter("count > 1").select("column", "value", group.alias("group"))
    )
    by_row = lookup_join(cells, repeated_values, ["column", "value"]).groupBy("version")
    value_pairs = (
        by_row.agg(collect_list("group").alias("groups"))
        .select("groups", explode("groups").alias("a"))
        .select("a", explode("groups").alias("b"))
        .filter("a.column < b.column")
        .select("a.*", "b.*")
        .toDF("a_column", "a_code", "a_size", "b_column", "b_code", "b_size")
    )
    both_directions_expr = "stack(2, a_column, b_column, a_code, a_size, b_column, a_column, b_code, b_size)"
    return (
        value_pairs.groupBy(*value_pairs.columns)
        .count()
        .filter("count > 1")
        .selectExpr(f"{both_directions_expr} as (column, other, code, size)", "count")
        .filter("size is not null")
        .groupBy("column", "other", "code", "size")
        .agg(F.max("count").alias("n_kept"))
        .groupBy("column", "other")
        .agg(
            expr("count_if(n_kept = size) as n_unanimous"),
            expr("sum(n_kept - 1) as n_seconding"),
        )
    )


def profile_functional_dependencies(rows: DataFrame) -> DataFrame:
    """Measure the functional dependency ``determinant`` -> ``dependent``, returning one row per ordered column pair.

    Duplicate rows count once. The ``n_versions`` rows with a non-null determinant form ``n_groups`` groups, of which
    ``n_conflicts`` have multiple dependent values (null counts as a value). ``n_excess`` is the minimum number of
    rows to remove for the dependency to hold, and ``strength`` is the fraction remaining, or null if there are no
    rows. A unique key has as many groups as rows.
    """
    spark = rows.sparkSession
    column_names = lit(rows.columns)

    def build_profile() -> DataFrame:
        cells = _unpivot_distinct_rows(rows)
        value_counts = spool(cells.groupBy("column", "value").count())
        column_stats = value_counts.filter("length(value) > 0").groupBy("column")
        column_stats = column_stats.agg(
            F.sum("count"), count("*"), count_if(col("count") > 1)
        )
        return (
            cells.sparkSession.tvf.posexplode(column_names)
            .toDF("column", "determinant")
            .select("*", posexplode(column_names).alias("other", "dependent"))
            .filter("column != other")
            .join(
                column_stats.toDF("column", "n_versions", "n_groups", "n_shared"),
                "column",
                "left",
            )
            .join(_count_agreements(cells, value_counts), ["column", "other"], "left")
            .fillna(0)
            .selectExpr(
                "determinant",
                "dependent",
                "n_versions",
                "n_groups",
                "n_shared - n_unanimous as n_conflicts",
                "n_versions - n_groups - n_seconding as n_excess",
            )
            .withColumn(
                "strength",
                try_divide(col("n_versions") - col("n_excess"), "n_versions"),
            )
        )

    return spool_result(spark, build_profile)
