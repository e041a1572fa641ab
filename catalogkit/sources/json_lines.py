"""JSON Lines support for nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    json_object_keys,
    length,
    monotonically_increasing_id,
    size,
    struct,
)
from pyspark.sql.types import StructType

from catalogkit.operators.ordering import with_position

# Write null fields explicitly so that every document has every key.
OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd", "lineSep": "\n"}


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read documents, adding ``n_keys`` (top-level key count in the raw JSON) and ``sort_position`` (file order)."""
    file_name = col("_metadata.file_name")
    sort_key = struct(
        length(file_name),
        file_name,
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines_df = spark.read.text(folder, lineSep=OPTIONS["lineSep"]).select(
        "value", sort_key.alias("place")
    )
    parsed_df = with_position(lines_df, ["place"], "sort_position").withColumn(
        "document", from_json("value", schema, {**OPTIONS, "mode": "FAILFAST"})
    )
    return parsed_df.select(
        "document.*", size(json_object_keys("value")).alias("n_keys"), "sort_position"
    )
