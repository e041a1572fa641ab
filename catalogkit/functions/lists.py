"""Column expressions for delimited strings and arrays."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    lit,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from catalogkit.functions.text import as_column, normalize_text
from catalogkit.spec import ListSpec


def array_or_empty(items: Column | str) -> Column:
    return coalesce(items, array())


def split_cell(column: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, preserving whitespace and empty tokens."""
    return split(column, re.escape(separator))


def name_key(token: Column | str, list_spec: ListSpec) -> Column:
    """Return the comparison key for a token, normalized if the list spec requires it."""
    return normalize_text(token) if list_spec.folded else as_column(token)


def tokens(list_spec: ListSpec) -> Column:
    """Split the list column into trimmed tokens, preserving order and duplicates. Null yields an empty array."""
    trimmed = transform(
        split_cell(list_spec.column, list_spec.separator), lambda token: trim(token)
    )
    return array_or_empty(
        trimmed if list_spec.keep_empty else array_remove(trimmed, "")
    )


def name_keys(list_spec: ListSpec) -> Column:
    """Return the sorted, distinct comparison keys of the names in the list column."""
    return sort_array(
        array_distinct(
            transform(tokens(list_spec), lambda token: name_key(token, list_spec))
        )
    )


def split_names(text: Column | str, separator: str = ",") -> Column:
    """Split delimited names without trimming. Null or an empty string yields an empty array."""
    text = as_column(text)
    return array_or_empty(when(text != "", split_cell(text, separator)))


def display_names(names: Column | str) -> Column:
    """Format names for search results: null and ``[""]`` become ``[]``; empty names in longer arrays are kept."""
    names = as_column(names)
    return array_or_empty(when(names != array(lit("")), names))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the labels whose conditions are true."""
    return array_except(
        array(*(when(conditions[label], label) for label in sorted(conditions))),
        array(lit(None)),
    )
