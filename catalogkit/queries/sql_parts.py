"""Shared DuckDB SQL fragments that implement the catalog's rules.

They are written for clarity and independently of the Spark code, so they can be used to validate it.
The statements expect each table to be registered as a view with the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

from catalogkit.functions.cells import MISSING_MARKERS
from catalogkit.spec import (
    CAST,
    CATEGORIES,
    COUNTRIES,
    DIRECTORS,
    TITLE_CATALOG,
    ListSpec,
)

Item = TypeVar("Item")

LISTS = TITLE_CATALOG.lists
RAW_COLUMNS = ", ".join(TITLE_CATALOG.raw_columns)
TITLE_COLUMNS = ", ".join(TITLE_CATALOG.field_names)


def union_all(items: Iterable[Item], build_select: Callable[[Item], str]) -> str:
    return "\nUNION ALL\n".join(f"({build_select(item)})" for item in items)


def fold(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


def words(expr: str) -> str:
    return rf"regexp_extract_all(coalesce({fold(expr)}, ''), '[\p{{L}}\p{{Nd}}]+')"


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS} THEN {expr} END"


def try_cast_integer(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS {sql_type}) END"


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def date(expr: str) -> str:
    time_pattern = r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    formats_by_pattern = {
        r"[A-Za-z]+ \d\d?, \d{4}": ["%B %d, %Y", "%b %d, %Y"],
        rf"\d{{4}}-\d\d?-\d\d?([ T]{time_pattern})?": [
            "%Y-%m-%d",
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S",
        ],
        r"\d\d?/\d\d?/\d{4}": ["%m/%d/%Y", "%d/%m/%Y"],
        r"\d{4}/\d\d?/\d\d?": ["%Y/%m/%d"],
        r"\d\d? [A-Za-z]+ \d{4}": ["%d %B %Y"],
        r"\d\d?-[A-Za-z]{3}-\d{4}": ["%d-%b-%Y"],
        r"\d{8}": ["%Y%m%d"],
    }
    trimmed = f"trim({expr}, ' ')"
    when_clauses = " ".join(
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_strptime({trimmed}, {formats})"
        for pattern, formats in formats_by_pattern.items()
    )
    return f"CAST(CASE {when_clauses} END AS DATE)"


def tokens(item: ListSpec) -> str:
    trimmed = f"list_transform(string_split({item.column}, ','), lambda piece: trim(piece, ' '))"
    filtered = (
        trimmed
        if item.keep_empty
        else f"list_filter({trimmed}, lambda piece: piece != '')"
    )
    return f"coalesce({filtered}, [])"


def folded_tokens(item: ListSpec) -> str:
    return f"list_transform({tokens(item)}, lambda piece: {fold('piece')})"


def matches(folded_text: str, folded_term: str) -> str:
    return rf"{folded_text} LIKE '%' || {folded_term} || '%' ESCAPE '\'"


def edit_distance(a: str, b: str) -> str:
    """Build a Levenshtein expression. DuckDB counts bytes, so non-ASCII text is remapped to one byte per character."""

    def to_single_byte(expr: str) -> str:
        alphabet = f"list_sort(list_distinct(string_split({a} || {b}, '')))"
        codes = f"list_transform(string_split({expr}, ''), lambda letter: chr(list_position({alphabet}, letter)))"
        return f"array_to_string({codes}, '')"

    is_ascii = f"strlen({a}) = length({a}) AND strlen({b}) = length({b})"
    return f"CASE WHEN {is_ascii} THEN levenshtein({a}, {b}) ELSE levenshtein({to_single_byte(a)}, {to_single_byte(b)}) END"


def select_cleaned(table: str) -> str:
    """Build a SELECT that replaces missing-value markers in the table's raw columns with null."""
    replacements = ", ".join(
        f"{null_if_missing(column)} AS {column}" for column in TITLE_CATALOG.raw_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def linked(item: ListSpec) -> str:
    """Build a subquery of distinct stored links with valid foreign keys, as (show_id, id, name)."""
    return f"""(SELECT DISTINCT show_id, id, name FROM {item.link_table}
        JOIN titles USING (show_id) JOIN {item.dimension} ON id = {item.id_column})"""


def named(item: ListSpec, alias: str) -> str:
    """Build a subquery of valid links to non-empty names, as (show_id, ``alias``)."""
    return f"(SELECT show_id, name AS {alias} FROM {linked(item)} WHERE name != '')"


def loaded_links(item: ListSpec) -> str:
    """Build a subquery of the links created by loading the ``loadable`` CTE, as (show_id, name)."""
    return f"""(SELECT DISTINCT show_id, min(token) OVER (PARTITION BY {fold("token")}) AS name
        FROM (SELECT show_id, unnest({tokens(item)}) AS token FROM loadable))"""


def with_lists(
    titles_relation: str, build_links: Callable[[ListSpec], str] = linked
) -> str:
    """Build a subquery that adds sorted director, country and category name lists to each title."""
    list_columns = ", ".join(
        f"coalesce((SELECT list_sort(list(name)) FROM {build_links(item)} l WHERE l.show_id = t.show_id), []) "
        f"AS {item.dimension}"
        for item in LISTS
    )
    return f"(SELECT t.*, {list_columns} FROM {titles_relation} t)"


def search(nested_titles: str, term: str) -> str:
    """Build a search query over a relation of titles with list columns."""
    list_columns = ", ".join(
        f"if({item.dimension} = [''], [], {item.dimension}) AS {item.dimension}"
        for item in LISTS
    )
    return f"""
        SELECT {TITLE_COLUMNS}, {list_columns}, row_number() OVER (ORDER BY {TITLE_ORDER}) AS sort_position
        FROM {nested_titles} WHERE {matches(fold("title"), fold(repr(term)))}"""


SHOW_KEY = fold("show_id")
TITLE_ORDER = f"{fold('title')}, show_id"

TYPED_COLUMNS = f"""show_id, title, type, {try_cast_integer("release_year")} AS release_year, rating, duration,
    {date("date_added")} AS date_added, description"""

NOT_INTEGER = (
    f"(release_year IS NOT NULL AND {try_cast_integer('release_year')} IS NULL)"
)

TOO_LONG = f"""coalesce(
    length(show_id) > 10 OR length(type) > 10 OR length(title) > 255 OR length(rating) > 10
    OR length(duration) > 20 OR strlen(description) > 65535
    OR list_max(list_transform({tokens(DIRECTORS)}, lambda piece: length(piece))) > 255
    OR list_max(list_transform({tokens(COUNTRIES)} || {tokens(CATEGORIES)}, lambda piece: length(piece))) > 100,
    false)"""

IS_VALID = f"(show_id IS NOT NULL AND title IS NOT NULL AND NOT {NOT_INTEGER} AND NOT {TOO_LONG})"

# Common table expressions. Each group builds on the one before it.
EXPORT_CTE = f"export AS ({select_cleaned('catalog_export')})"

LOADABLE_CTES = f"""
versions AS (
    SELECT *, {SHOW_KEY} AS show_key, show_id IS NOT NULL AND count(*) OVER (PARTITION BY {SHOW_KEY}) > 1 AS conflicts
    FROM (SELECT {RAW_COLUMNS}, count(*) AS n_copies FROM export GROUP BY ALL)),
loadable AS (SELECT * FROM versions WHERE {IS_VALID} AND NOT conflicts),
loaded_titles AS (SELECT {TYPED_COLUMNS} FROM loadable)"""

CREDITS_CTES = f"""
directed AS (SELECT DISTINCT {SHOW_KEY} AS show_key, unnest({folded_tokens(DIRECTORS)}) AS person
    FROM export WHERE show_id IS NOT NULL),
acted AS (SELECT DISTINCT {SHOW_KEY} AS show_key, unnest({folded_tokens(CAST)}) AS person
    FROM export WHERE show_id IS NOT NULL),
credits AS MATERIALIZED (FROM directed UNION FROM acted),
people AS (SELECT person, count(*) AS n_titles FROM credits GROUP BY person)"""

UPDATES_CTES = f"""
updates AS (
    SELECT DISTINCT *, {SHOW_KEY} AS show_key,
        (change_kind = 'upsert' AND {IS_VALID}) OR (change_kind = 'delete' AND show_id IS NOT NULL) AS usable
    FROM ({select_cleaned("catalog_updates")})),
winners AS (
    FROM updates WHERE usable
    QUALIFY row_number() OVER (PARTITION BY show_key ORDER BY changed_at DESC, update_id DESC) = 1)"""

_CELLS_BY_HEADER = ", ".join(
    f"if(malformed, NULL, fields[list_position(header, '{header_name}')]) AS {column}"
    for column, header_name in TITLE_CATALOG.headers.items()
)

CSV_RECORDS_CTES = rf"""
lines AS (
    SELECT object_key, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (
        SELECT object_key,
            regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS texts
        FROM export_files WHERE error_code IS NULL)),
split_lines AS (
    SELECT object_key, place, list_transform(
        regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)) AS fields
    FROM lines),
headers AS (SELECT object_key, fields AS header FROM split_lines WHERE place = 1),
records AS (
    SELECT *, len(fields) > len(header) AS malformed,
        list_has_all(header || ['cast'], {list(TITLE_CATALOG.headers.values())}) AS complete
    FROM split_lines JOIN headers USING (object_key) WHERE place > 1),
scanned AS ({select_cleaned(f"(SELECT object_key, complete, malformed, {_CELLS_BY_HEADER} FROM records)")})"""
