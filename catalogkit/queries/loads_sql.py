"""DuckDB reference SQL for the queries in ``loads``."""

from catalogkit.queries.sql_parts import (
    CSV_RECORDS_CTES,
    EXPORT_CTE,
    LISTS,
    LOADABLE_CTES,
    NOT_INTEGER,
    RAW_COLUMNS,
    SHOW_KEY,
    TITLE_COLUMNS,
    TOO_LONG,
    TYPED_COLUMNS,
    IS_VALID,
    date,
    try_cast_integer,
    is_decimal,
    loaded_links,
    null_if_missing,
    search,
    tokens,
    union_all,
    with_lists,
)
from catalogkit.spec import TITLE_CATALOG, ListSpec

_LOADED_TITLES = with_lists("loaded_titles", loaded_links)


def _loaded_row_counts_sql(item: ListSpec) -> str:
    return f"""
        SELECT '{item.dimension}', count(DISTINCT name) FROM {loaded_links(item)}
        UNION ALL SELECT '{item.link_table}', count(*) FROM {loaded_links(item)}"""


_TABLE_ROW_COUNTS_CTE = f"""
stored_sizes(table_name, n_stored) AS (
    {union_all(TITLE_CATALOG.tables, lambda name: f"SELECT '{name}', count(*) FROM {name}")}),
loaded_sizes(table_name, n_loaded) AS (
    SELECT 'titles', count(*) FROM loadable UNION ALL {union_all(LISTS, _loaded_row_counts_sql)})"""

LOADED_CATALOG = f"WITH {EXPORT_CTE}, {LOADABLE_CTES} FROM {_LOADED_TITLES}"

STRICT_ATTEMPTS = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES}, {_TABLE_ROW_COUNTS_CTE},
bad AS (
    SELECT CAST(coalesce(sum(n_copies), 0) AS BIGINT) AS n
    FROM versions WHERE conflicts OR n_copies > 1 OR NOT {IS_VALID})
SELECT 1 AS attempt, table_name, n = 0 AS committed, n AS n_bad_rows, if(n = 0, n_loaded, n_stored) AS n_rows
FROM (SELECT *, (FROM bad) AS n FROM stored_sizes JOIN loaded_sizes USING (table_name))
UNION ALL SELECT 2, table_name, true, 0, n_loaded FROM loaded_sizes"""

RESTART_ROW_COUNTS = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES}, {_TABLE_ROW_COUNTS_CTE}
SELECT table_name, n_stored AS rows_while_stopped, n_loaded AS rows_after_restart
FROM stored_sizes JOIN loaded_sizes USING (table_name)"""

CATALOG_FROM_FILES = f"""
WITH {CSV_RECORDS_CTES}, export AS (FROM scanned WHERE complete AND NOT malformed), {LOADABLE_CTES}
FROM {_LOADED_TITLES} JOIN (SELECT show_id, min(object_key) AS object_key FROM export GROUP BY show_id) USING (show_id)"""

TITLES_WITH_LINK_COUNTS = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES}
SELECT {TITLE_COLUMNS}, len(directors) AS n_directors, len(countries) AS n_countries, len(categories) AS n_categories
FROM {_LOADED_TITLES}"""

SEARCH_AFTER_LOAD = f"WITH {EXPORT_CTE}, {LOADABLE_CTES} {search(_LOADED_TITLES, 'ÉL')}"


def _source_counts_sql(table: str, count_per_row: str) -> str:
    return f"""
        SELECT '{table}' AS table_name,
            (SELECT CAST(coalesce(sum({count_per_row}), 0) AS BIGINT) FROM export) AS n_offered,
            (SELECT CAST(coalesce(sum(n_copies * {count_per_row}), 0) AS BIGINT) FROM loadable) AS n_accepted"""


LOAD_RECONCILIATION = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES}, {_TABLE_ROW_COUNTS_CTE},
units AS (
    {_source_counts_sql("titles", "1")}
    UNION ALL {union_all(LISTS, lambda item: _source_counts_sql(item.link_table, f"len({tokens(item)})"))})
SELECT table_name, n_offered, n_offered - n_accepted AS n_rejected, n_accepted - n_loaded AS n_repeated,
    n_loaded AS n_stored
FROM units JOIN loaded_sizes USING (table_name)"""

STAGING_ROWS = f"WITH {EXPORT_CTE} SELECT * REPLACE ({date('date_added')} AS date_added) FROM export"

TYPED_CELLS = f"""
WITH {CSV_RECORDS_CTES},
cells AS (
    SELECT object_key, place - 1 AS record_no, header[nth] AS column_name, {null_if_missing("fields[nth]")} AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS nth FROM records WHERE complete AND NOT malformed)),
types AS (
    SELECT column_name,
        CASE WHEN column_name = 'date_added' THEN 'date' WHEN count({try_cast_integer("cell", "BIGINT")}) = count(cell)
            THEN 'bigint' WHEN bool_and({is_decimal("cell")}) THEN 'double' ELSE 'string' END AS stored_type
    FROM cells GROUP BY column_name)
SELECT object_key, record_no, column_name, stored_type,
    if(stored_type = 'bigint', TRY_CAST(cell AS BIGINT), NULL) AS bigint_value,
    if(stored_type = 'double', TRY_CAST(cell AS DOUBLE), NULL) AS double_value,
    if(stored_type = 'date', {date("cell")}, NULL) AS date_value, if(stored_type = 'string', cell, NULL) AS string_value
FROM cells JOIN types USING (column_name)
WHERE cell IS NOT NULL AND (stored_type != 'date' OR date_value IS NOT NULL)"""

TYPED_ROWS = f"WITH {EXPORT_CTE} SELECT {TYPED_COLUMNS} FROM export"

REJECTED_VERSIONS = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES}
SELECT {RAW_COLUMNS}, n_copies,
    if(conflicts, ['conflicting_key'], []) || if(show_id IS NULL, ['missing_id'], [])
    || if(title IS NULL, ['missing_title'], []) || if({NOT_INTEGER}, ['not_integer'], [])
    || if({TOO_LONG}, ['too_long'], []) AS reasons
FROM versions WHERE conflicts OR NOT {IS_VALID}"""

_CONSOLIDATED_COLUMNS = ", ".join(
    f"min(value) FILTER (name = '{name}') AS {name}"
    for name in TITLE_CATALOG.raw_columns
)

CONSOLIDATED_RECORDS = f"""
WITH {EXPORT_CTE},
valid AS (
    SELECT *, {SHOW_KEY} AS show_key, count(*) OVER (PARTITION BY {SHOW_KEY}) AS n_rows FROM export WHERE {IS_VALID}),
votes AS (
    SELECT show_key, n_rows, name, value, count(*) AS n FROM valid UNPIVOT (value FOR name IN ({RAW_COLUMNS}))
    GROUP BY ALL),
winners AS (
    SELECT show_key, n_rows, name, first(value ORDER BY n DESC, value) AS value, count(*) > 1 AS disputed
    FROM votes GROUP BY show_key, n_rows, name)
SELECT show_key, {_CONSOLIDATED_COLUMNS}, n_rows, CAST(count(*) FILTER (disputed) AS INTEGER) AS n_disputed
FROM winners GROUP BY show_key, n_rows"""
