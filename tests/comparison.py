"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _row_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the query result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(query)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(expected.fetchall(), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
