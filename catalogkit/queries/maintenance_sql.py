"""DuckDB reference SQL for the queries in ``maintenance``."""

from catalogkit.queries.sql_parts import (
    EXPORT_CTE,
    LISTS,
    LOADABLE_CTES,
    SHOW_KEY,
    TITLE_COLUMNS,
    TYPED_COLUMNS,
    UPDATES_CTES,
    edit_distance,
    fold,
    folded_tokens,
    linked,
    loaded_links,
    tokens,
    union_all,
    with_lists,
)
from catalogkit.spec import TITLE_CATALOG, ListSpec

TITLES_AFTER_APPEND = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES}
SELECT *, false AS appended FROM titles
UNION ALL SELECT *, true FROM loaded_titles WHERE {SHOW_KEY} NOT IN (SELECT {SHOW_KEY} FROM titles)"""


def _dimension_after_insert_sql(item: ListSpec) -> str:
    return f"""
        SELECT '{item.dimension}' AS dimension, name, id, id AS kept_id, false AS is_new FROM {item.dimension}
        UNION ALL
        SELECT '{item.dimension}', min(token),
            (SELECT greatest(max(id), 0) FROM {item.dimension}) + row_number() OVER (ORDER BY min(token)), NULL, true
        FROM (SELECT unnest({tokens(item)}) AS token FROM export)
        WHERE length(token) <= {item.max_length}
            AND {fold("token")} NOT IN (SELECT {fold("name")} FROM {item.dimension})
        GROUP BY {fold("token")}"""


DIMENSIONS_AFTER_INSERT = (
    f"WITH {EXPORT_CTE} {union_all(LISTS, _dimension_after_insert_sql)}"
)


def _normalize_for_diff_sql(nested_sql: str) -> str:
    normalized_lists = ", ".join(
        f"list_sort(list_transform({item.dimension}, lambda name: {fold('name')})) AS {item.dimension}"
        for item in LISTS
    )
    return f"(SELECT {SHOW_KEY} AS show_key, * REPLACE ({normalized_lists}) FROM {nested_sql})"


_DIFFERING_FIELDS = " || ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, ['{name}'], [])"
    for name in sorted(
        [*TITLE_CATALOG.field_names[1:], *(item.dimension for item in LISTS)]
    )
)

TITLE_CHANGES = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES},
compared AS (
    SELECT show_key,
        CASE WHEN b.show_id IS NULL THEN 'added' WHEN a.show_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        if(change_kind = 'changed', {_DIFFERING_FIELDS}, []) AS changed_fields
    FROM {_normalize_for_diff_sql(with_lists("loaded_titles", loaded_links))} a
    FULL JOIN {_normalize_for_diff_sql(with_lists("titles"))} b USING (show_key))
FROM compared WHERE change_kind != 'changed' OR changed_fields != []"""


def _link_diff_sql(item: ListSpec) -> str:
    return f"""
        WITH wanted AS (SELECT stored_id AS show_id, unnest({folded_tokens(item)}) AS name_key FROM paired),
        held AS (SELECT show_id, {fold("name")} FROM {linked(item)} WHERE show_id IN (SELECT stored_id FROM paired))
        SELECT '{item.link_table}' AS link_table, *, 'insert' AS change_kind FROM (FROM wanted EXCEPT FROM held)
        UNION ALL SELECT '{item.link_table}', *, 'delete' FROM (FROM held EXCEPT FROM wanted)"""


LINK_CHANGES = f"""
WITH {EXPORT_CTE}, {LOADABLE_CTES},
paired AS (SELECT t.show_id AS stored_id, l.* FROM titles t JOIN loadable l ON show_key = {fold("t.show_id")})
{union_all(LISTS, _link_diff_sql)}"""


def _merged_links_sql(item: ListSpec) -> str:
    return f"""(
        SELECT show_id, name FROM {linked(item)} WHERE show_id IN (SELECT show_id FROM untouched)
        UNION
        SELECT show_id, coalesce(name, min(token) OVER (PARTITION BY {fold("token")}))
        FROM (SELECT show_id, unnest({tokens(item)}) AS token FROM upserts)
        LEFT JOIN {item.dimension} ON {fold("name")} = {fold("token")})"""


MERGED_CATALOG = f"""
WITH {UPDATES_CTES},
upserts AS (FROM winners WHERE change_kind = 'upsert'),
untouched AS (FROM titles WHERE {SHOW_KEY} NOT IN (SELECT show_key FROM winners)),
merged AS (SELECT {TYPED_COLUMNS}, update_id AS last_update_id FROM upserts UNION ALL SELECT *, NULL FROM untouched)
SELECT * EXCLUDE (last_update_id), last_update_id FROM {with_lists("merged", _merged_links_sql)}"""

TITLE_REVISIONS = f"""
WITH {UPDATES_CTES},
events AS (SELECT show_key, changed_at, update_id, change_kind, {TYPED_COLUMNS} FROM updates WHERE usable),
changes AS (
    FROM (SELECT *, (change_kind, title, type, release_year, rating, duration, date_added, description) AS content
        FROM events)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY show_key ORDER BY changed_at, update_id))
SELECT update_id, {TITLE_COLUMNS}, count(*) FILTER (change_kind = 'upsert') OVER feed AS revision_no,
    changed_at AS valid_from, lead(changed_at) OVER feed AS valid_to
FROM changes WINDOW feed AS (PARTITION BY show_key ORDER BY changed_at, update_id)
QUALIFY change_kind = 'upsert'"""


def _unused_names_sql(item: ListSpec) -> str:
    return f"""
        SELECT '{item.dimension}' AS dimension, id, name, count(show_id) AS n_dropped_links
        FROM {item.dimension} LEFT JOIN {item.link_table} ON id = {item.id_column}
        WHERE id NOT IN (SELECT id FROM {linked(item)}) GROUP BY id, name"""


UNUSED_NAMES = union_all(LISTS, _unused_names_sql)

DIRECTOR_CLUSTERS = f"""
WITH RECURSIVE names AS (
    SELECT id, name, {fold("name")} AS text, (SELECT count(*) FROM titles_directors WHERE director_id = id) AS n_links
    FROM directors),
near AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM names a JOIN names b ON abs(length(a.text) - length(b.text)) <= 1
    WHERE {edit_distance("a.text", "b.text")} <= 1),
reach AS (FROM near UNION SELECT reach.a, near.b FROM reach JOIN near ON reach.b = near.a)
SELECT own.id, own.name, first(other.id ORDER BY other.n_links DESC, other.id) AS canonical_id, count(*) AS cluster_size
FROM reach JOIN names own ON a = own.id JOIN names other ON b = other.id GROUP BY own.id, own.name"""

TITLE_CLUSTERS = f"""
WITH RECURSIVE credited AS (SELECT *, {fold("title")} AS text FROM titles JOIN titles_directors USING (show_id)),
near AS MATERIALIZED (
    SELECT a.show_id AS a, b.show_id AS b FROM credited a JOIN credited b USING (release_year, director_id)
    WHERE {edit_distance("a.text", "b.text")} <= 1),
reach AS (FROM near UNION SELECT reach.a, near.b FROM reach JOIN near ON reach.b = near.a)
SELECT show_id, title, min(b) AS cluster_id, count(*) AS cluster_size
FROM reach JOIN titles ON a = show_id GROUP BY show_id, title HAVING count(*) > 1"""
