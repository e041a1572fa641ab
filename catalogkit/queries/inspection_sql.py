"""DuckDB reference SQL for the queries in ``inspection``."""

from catalogkit.queries.sql_parts import (
    CSV_RECORDS_CTES,
    EXPORT_CTE,
    LISTS,
    NOT_INTEGER,
    RAW_COLUMNS,
    SHOW_KEY,
    date,
    folded_tokens,
    try_cast_integer,
    is_decimal,
    null_if_missing,
    tokens,
    union_all,
)
from catalogkit.spec import TITLE_CATALOG, ListSpec

SCANNED_RECORDS = (
    f"WITH {CSV_RECORDS_CTES} SELECT object_key, malformed, {RAW_COLUMNS} FROM scanned"
)

OBJECT_STATUSES = f"""
WITH {CSV_RECORDS_CTES},
shapes AS (
    SELECT object_key, CAST(len(h.header) AS INTEGER) AS n_columns, count(place) AS n_records,
        count(*) FILTER (malformed) AS n_malformed,
        list_filter({sorted(TITLE_CATALOG.headers.values())}, lambda name: name NOT IN h.header) AS absent_columns
    FROM headers h LEFT JOIN records USING (object_key) GROUP BY object_key, h.header)
SELECT object_key,
    CASE WHEN error_code = 'NoSuchKey' THEN 'no_object' WHEN error_code = '404' THEN 'no_bucket'
        WHEN error_code = '403' THEN 'denied' WHEN error_code IS NOT NULL OR csv_text IS NULL THEN 'failed'
        WHEN n_columns IS NULL THEN 'empty' WHEN list_has_all(['cast'], absent_columns) THEN 'ok'
        ELSE 'incomplete' END AS status,
    n_columns, n_records, n_malformed, absent_columns
FROM export_files LEFT JOIN shapes USING (object_key)"""

COLUMN_TYPES = f"""
WITH {CSV_RECORDS_CTES},
header_columns AS (
    SELECT object_key, unnest(header) AS column_name, generate_subscripts(header, 1) AS nth FROM headers),
cells AS (
    SELECT object_key, column_name, place, {null_if_missing("fields[nth]")} AS cell
    FROM header_columns LEFT JOIN (FROM records WHERE NOT malformed) USING (object_key))
SELECT object_key, column_name,
    CASE WHEN count(cell) = 0 THEN NULL WHEN count({try_cast_integer("cell", "BIGINT")}) = count(cell) THEN 'bigint'
        WHEN bool_and({is_decimal("cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_present, count(place) - count(cell) AS n_missing
FROM cells GROUP BY object_key, column_name"""

EXPORT_SHAPE = "SELECT count(*) AS n_rows, 12 AS n_columns FROM catalog_export"

FIRST_ROWS = f"""
WITH {EXPORT_CTE}
SELECT CAST(row_number() OVER (ORDER BY {RAW_COLUMNS}) AS INTEGER) AS sort_position, *,
    count(*) OVER () AS n_rows, 12 AS n_columns
FROM export QUALIFY sort_position <= 5"""


def _column_profile_sql(column: str) -> str:
    top_value_sql = f"FROM export WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
        SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
            count(*) - count(cell) AS n_missing, count(DISTINCT cell) AS n_distinct,
            CAST(max(length(cell)) AS INTEGER) AS max_length,
            (SELECT {column} {top_value_sql}) AS top_value, (SELECT count(*) {top_value_sql}) AS top_count
        FROM (SELECT {column}, {null_if_missing(column)} AS cell FROM catalog_export)"""


COLUMN_PROFILES = (
    f"WITH {EXPORT_CTE} {union_all(TITLE_CATALOG.raw_columns, _column_profile_sql)}"
)

LENGTH_QUANTILES = f"""
WITH {EXPORT_CTE},
lengths AS (
    SELECT column_name, list_sort(list(length(cell))) AS sorted, count(*) AS n_values,
        unnest([500, 900, 990, 999]) AS permille
    FROM export UNPIVOT (cell FOR column_name IN ({RAW_COLUMNS})) GROUP BY column_name)
SELECT column_name, permille, CAST(sorted[(n_values * permille + 999) // 1000] AS INTEGER) AS approx_length, n_values
FROM lengths"""

PARSED_DATES = f"SELECT show_id, date_added AS raw_date, {date('date_added')} AS date_added FROM catalog_export"


def _link_keys_sql(item: ListSpec) -> str:
    return f"SELECT '{item.link_table}', {SHOW_KEY}, unnest({folded_tokens(item)}) FROM export"


DUPLICATE_KEYS = f"""
WITH {EXPORT_CTE},
offers(table_name, show_key, name_key) AS (
    SELECT 'titles', {SHOW_KEY}, '' FROM export UNION ALL {union_all(LISTS, _link_keys_sql)})
SELECT *, count(*) AS n_offered FROM offers WHERE show_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def _missing_values_sql(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name,
            CASE WHEN {column} IS NULL THEN 'null' WHEN {column} = '' THEN 'empty' ELSE 'marker' END AS cause,
            show_id, title
        FROM catalog_export WHERE {null_if_missing(column)} IS NULL"""


MISSING_REQUIRED_VALUES = union_all(["show_id", "title"], _missing_values_sql)


def _token_lengths_sql(item: ListSpec) -> str:
    return f"""
        SELECT show_id, '{item.column}', token, length(token), {item.max_length}
        FROM (SELECT show_id, unnest({tokens(item)}) AS token FROM export)"""


VALUES_OVER_LIMITS = f"""
WITH {EXPORT_CTE},
sizes(show_id, column_name, bad_value, actual_size, allowed_size) AS (
    SELECT show_id, 'show_id', show_id, length(show_id), 10 FROM export
    UNION ALL SELECT show_id, 'type', type, length(type), 10 FROM export
    UNION ALL SELECT show_id, 'title', title, length(title), 255 FROM export
    UNION ALL SELECT show_id, 'rating', rating, length(rating), 10 FROM export
    UNION ALL SELECT show_id, 'duration', duration, length(duration), 20 FROM export
    UNION ALL SELECT show_id, 'description', description, strlen(description), 65535 FROM export
    UNION ALL {union_all(LISTS, _token_lengths_sql)})
SELECT show_id, column_name, 'too_long' AS problem, bad_value, CAST(actual_size AS INTEGER) AS actual_size, allowed_size
FROM sizes WHERE actual_size > allowed_size
UNION ALL SELECT show_id, 'release_year', 'not_integer', release_year, NULL, NULL FROM export WHERE {NOT_INTEGER}"""


def _dangling_links_sql(item: ListSpec) -> str:
    return f"""
        SELECT '{item.link_table}' AS link_table, l.show_id, {item.id_column} AS name_id,
            t.show_id IS NULL AS title_missing, id IS NULL AS name_missing
        FROM {item.link_table} l LEFT JOIN titles t ON l.show_id = t.show_id
        LEFT JOIN {item.dimension} ON id = {item.id_column}
        WHERE title_missing OR name_missing"""


DANGLING_LINKS = union_all(LISTS, _dangling_links_sql)

COLUMN_DEPENDENCIES = f"""
WITH {EXPORT_CTE},
versions AS MATERIALIZED (SELECT *, row_number() OVER () AS version FROM (SELECT DISTINCT * FROM export)),
cells AS (FROM versions UNPIVOT INCLUDE NULLS (cell FOR name IN ({RAW_COLUMNS}))),
together AS (
    SELECT a.name AS determinant, b.name AS dependent, a.cell, count(*) AS n
    FROM cells a JOIN cells b USING (version) WHERE a.cell IS NOT NULL GROUP BY a.name, b.name, a.cell, b.cell),
sizes AS (SELECT determinant, dependent, sum(n) AS size, max(n) AS n_kept FROM together GROUP BY 1, 2, cell),
names AS (SELECT unnest({list(TITLE_CATALOG.raw_columns)}) AS name)
SELECT determinant, dependent, CAST(coalesce(sum(size), 0) AS BIGINT) AS n_versions, count(size) AS n_groups,
    count(*) FILTER (n_kept < size) AS n_conflicts, CAST(coalesce(sum(size - n_kept), 0) AS BIGINT) AS n_excess,
    sum(n_kept) / sum(size) AS strength
FROM (SELECT a.name AS determinant, b.name AS dependent FROM names a JOIN names b ON a.name != b.name)
LEFT JOIN sizes USING (determinant, dependent) GROUP BY determinant, dependent"""
