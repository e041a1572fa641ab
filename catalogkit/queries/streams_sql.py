"""DuckDB SQL for the expected results of the ``streams`` queries once their input is fully consumed."""

from catalogkit.queries.searching_sql import term_matches_sql
from catalogkit.queries.sql_parts import (
    CSV_RECORDS_CTES,
    LISTS,
    SHOW_KEY,
    TYPED_COLUMNS,
    UPDATES_CTES,
    IS_VALID,
    date,
    fold,
    folded_tokens,
    linked,
    union_all,
)
from catalogkit.spec import CATEGORIES, ListSpec

STAGED_RECORDS = f"""
WITH {CSV_RECORDS_CTES}
SELECT * EXCLUDE (complete, malformed) REPLACE ({date("date_added")} AS date_added), {IS_VALID} AS is_valid
FROM scanned WHERE complete AND NOT malformed"""

CURRENT_TITLES = f"""
WITH {UPDATES_CTES}
SELECT show_key, {TYPED_COLUMNS}, false AS deleted, update_id AS last_update_id
FROM winners WHERE change_kind = 'upsert'
UNION ALL BY NAME
SELECT show_key, true AS deleted, update_id AS last_update_id FROM winners WHERE change_kind = 'delete'
UNION ALL BY NAME
SELECT {SHOW_KEY} AS show_key, *, false AS deleted FROM titles WHERE {SHOW_KEY} NOT IN (SELECT show_key FROM winners)"""


def _referenced_names_sql(item: ListSpec) -> str:
    return f"""
        SELECT '{item.dimension}' AS dimension, name_key, id AS kept_id, id IS NULL AS is_new,
            count(DISTINCT update_id) AS n_updates
        FROM (SELECT update_id, unnest({folded_tokens(item)}) AS name_key
            FROM updates WHERE usable AND change_kind = 'upsert')
        LEFT JOIN {item.dimension} ON name_key = {fold("name")} GROUP BY name_key, id"""


# Omits the id column: the id assigned to a new name depends on the batch it first appears in.
REFERENCED_NAMES = f"WITH {UPDATES_CTES} {union_all(LISTS, _referenced_names_sql)}"

HOURLY_FEED_QUALITY = f"""
WITH {UPDATES_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, CAST(sum(n_copies) AS BIGINT) AS n_deliveries,
    count(*) FILTER (usable AND change_kind = 'upsert') AS n_upserts,
    count(*) FILTER (usable AND change_kind = 'delete') AS n_deletes,
    count(*) FILTER (NOT usable) AS n_unusable,
    count(*) FILTER (received_at > changed_at + INTERVAL 10 MINUTE) AS n_late,
    count(date_added) FILTER (usable AND change_kind = 'upsert' AND {date("date_added")} IS NULL) AS n_bad_dates
FROM updates JOIN (SELECT update_id, count(*) AS n_copies FROM catalog_updates GROUP BY ALL) USING (update_id)
GROUP BY hour_start"""

CATEGORY_SIZES = f"""
WITH {UPDATES_CTES},
at_start AS (SELECT {SHOW_KEY} AS show_key, {fold("name")} AS category_key FROM {linked(CATEGORIES)}),
at_end AS (
    FROM at_start WHERE show_key NOT IN (SELECT show_key FROM winners)
    UNION SELECT show_key, unnest({folded_tokens(CATEGORIES)}) FROM winners WHERE change_kind = 'upsert')
SELECT category_key, count(at_start.show_key) AS n_before, count(at_end.show_key) AS n_after
FROM at_start FULL JOIN at_end USING (show_key, category_key) GROUP BY category_key"""


def _gram_entries_sql(titles_table: str) -> str:
    return f"""
        SELECT DISTINCT show_key, substr(text, unnest(range(1, length(text) - 1)), 3) AS gram
        FROM (SELECT {SHOW_KEY} AS show_key, {fold("title")} AS text FROM {titles_table})"""


GRAM_CHANGES = f"""
WITH {UPDATES_CTES},
final_titles AS (
    SELECT show_id, title FROM titles WHERE {SHOW_KEY} NOT IN (SELECT show_key FROM winners)
    UNION ALL SELECT show_id, title FROM winners WHERE change_kind = 'upsert'),
at_start AS ({_gram_entries_sql("titles")}),
at_end AS ({_gram_entries_sql("final_titles")})
SELECT gram, count(at_start.show_key) AS n_before, count(*) FILTER (at_start.show_key IS NULL) AS n_added,
    count(*) FILTER (at_end.show_key IS NULL) AS n_removed, count(at_end.show_key) AS n_after
FROM at_start FULL JOIN at_end USING (show_key, gram) GROUP BY gram"""

DEBOUNCED_SEARCHES = """
SELECT keystroke_id, session_id, coalesce(term, '') AS term, typed_at + INTERVAL 1 SECOND AS fired_at
FROM (SELECT DISTINCT * FROM search_keystrokes)
WHERE session_id IS NOT NULL AND received_at <= typed_at + INTERVAL 10 MINUTE
QUALIFY coalesce(lead(typed_at) OVER (PARTITION BY session_id ORDER BY typed_at, keystroke_id) >= fired_at, true)"""

REQUEST_MATCHES = f"""
WITH requests AS (SELECT DISTINCT request_id, coalesce(term, '') AS term FROM search_requests)
SELECT request_id, term, n_matches, show_ids AS first_show_ids FROM requests JOIN {term_matches_sql("requests")} USING (term)"""

_COUNTED_REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT *, nullif(trim({fold("term")}, ' '), '') AS term_key FROM search_requests
    WHERE visitor_id IS NOT NULL AND received_at <= requested_at + INTERVAL 10 MINUTE)"""

TRENDING_TERMS = f"""
WITH {_COUNTED_REQUESTS_CTE},
counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(earlier) AS window_start, term_key AS term,
        count(DISTINCT visitor_id) AS n_visitors, count(*) AS n_requests
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM requests) WHERE term_key IS NOT NULL GROUP BY 1, 2)
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_visitors DESC, n_requests DESC, term) AS INTEGER)
        AS place,
    term, n_visitors, n_requests
FROM counts QUALIFY place <= 10"""

VISITS = f"""
WITH {_COUNTED_REQUESTS_CTE},
marked AS (
    SELECT *, requested_at > lag(requested_at) OVER in_time + INTERVAL 30 MINUTE AS opens
    FROM requests WINDOW in_time AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id) AS visit_no
    FROM marked)
SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
    count(DISTINCT term_key) AS n_terms, last(coalesce(term, '') ORDER BY requested_at, request_id) AS last_term
FROM numbered GROUP BY visitor_id, visit_no"""
