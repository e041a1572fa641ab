"""Write quoted CSV with a header row and read it back. Use ``csv_folder`` for CSV from other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalogkit.files import require_readable
from catalogkit.spec import TITLE_CATALOG, CatalogSpec

# RFC 4180: a quote is escaped by doubling it, and backslashes and spaces are literal.
OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


class UnsoundExport(ValueError):
    """Raised when an export is empty, is missing a column, or has records that do not match its header."""


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files to a new folder. Nulls and empty strings both become empty fields."""
    df.write.options(**OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output without splitting files. A record that does not match the schema fails the job."""
    require_readable(spark, path)
    return spark.read.options(**OPTIONS).schema(schema).csv(path)


def write_export(
    raw_df: DataFrame, folder: str, spec: CatalogSpec = TITLE_CATALOG
) -> None:
    """Write raw rows as a CSV export, renaming columns to their header names."""
    write_csv(raw_df.select(*spec.raw_columns).toDF(*spec.headers.values()), folder)
