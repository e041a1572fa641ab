"""DuckDB reference SQL for the queries in ``searching``. Terms are matched against every title by brute force."""

from catalogkit.queries.sql_parts import (
    LISTS,
    SHOW_KEY,
    TITLE_ORDER,
    UPDATES_CTES,
    edit_distance,
    fold,
    linked,
    matches,
    search,
    union_all,
    with_lists,
    words,
)
from catalogkit.spec import CATEGORIES, COUNTRIES, DIRECTORS, ListSpec

SEARCH_RESULTS = search(with_lists("titles"), "red")

WILDCARD_SEARCH_RESULTS = search(with_lists("titles"), "r_d")

JSON_DOCUMENTS = f"""
SELECT * EXCLUDE (sort_position), 11 AS n_keys, sort_position FROM ({search(with_lists("titles"), "")})"""

DISPLAY_CELLS = f"""
SELECT coalesce(nullif(CAST(COLUMNS(* EXCLUDE (sort_position)) AS VARCHAR), ''), '-'), sort_position
FROM (
    SELECT show_id, type, title, array_to_string(directors, ',') AS directors, release_year, rating, duration,
        date_added, array_to_string(countries, ',') AS countries, array_to_string(categories, ',') AS categories,
        description, sort_position
    FROM ({search(with_lists("titles"), "")}))"""

WILDCARD_MATCHES = rf"""
FROM (
    SELECT unnest(['r_d', 'the%of', '100%', '100\%', '\_', '\\', '\red', '(', '.*', '']) AS term, show_id, title
    FROM titles)
WHERE {matches(fold("title"), fold("term"))}"""

# An ICU sort key starts with the primary weights, terminated by the byte 01.
SORT_POSITIONS = """
SELECT show_id, title,
    row_number() OVER (ORDER BY regexp_extract(icu_sort_key(title, 'en'), '^((?:..)*?)01', 1), show_id)
        AS sort_position,
    row_number() OVER (ORDER BY title, show_id) AS binary_position
FROM titles"""


def _name_contains_sql(item: ListSpec, term: str) -> str:
    return f"show_id IN (SELECT show_id FROM {linked(item)} WHERE contains({fold('name')}, '{term}'))"


MATCHES_IN_ANY_FIELD = f"""
SELECT *, row_number() OVER (ORDER BY in_title DESC, {TITLE_ORDER}) AS sort_position
FROM (
    SELECT show_id, title, contains({fold("title")}, 'tal') AS in_title,
        coalesce(contains({fold("description")}, 'tal'), false) AS in_description,
        {_name_contains_sql(DIRECTORS, "tal")} AS in_directors, {_name_contains_sql(COUNTRIES, "tal")} AS in_countries,
        {_name_contains_sql(CATEGORIES, "tal")} AS in_categories
    FROM titles)
WHERE in_title OR in_description OR in_directors OR in_countries OR in_categories"""

FACET_COUNTS = f"""
WITH hits AS (FROM titles WHERE contains({fold("title")}, 'red')),
facets(facet, facet_value) AS (
    SELECT 'type', type FROM hits UNION ALL SELECT 'rating', rating FROM hits
    UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR) FROM hits
    UNION ALL
    {union_all(LISTS, lambda item: f"SELECT '{item.dimension}', name FROM hits JOIN {linked(item)} USING (show_id)")})
SELECT facet, facet_value, count(*) AS n_titles, count(*) / (SELECT count(*) FROM hits) AS share
FROM facets WHERE facet_value != '' GROUP BY facet, facet_value"""

BM25_SCORES = f"""
WITH documents AS (SELECT show_id, title, {words("title")} || {words("description")} AS words FROM titles),
counts AS (
    SELECT show_id, title, size, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df,
        (SELECT count(*) FROM documents) AS n, (SELECT avg(len(words)) FROM documents) AS mean_size
    FROM (SELECT show_id, title, len(words) AS size, unnest(words) AS word FROM documents)
    WHERE word IN ('red', 'river', 'lighthouse') GROUP BY show_id, title, size, word)
SELECT show_id, title, CAST(count(*) AS INTEGER) AS n_words_found,
    sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
FROM counts GROUP BY show_id, title"""

PAGE_BOUNDARIES = f"""
SELECT (place + 49) // 50 AS page_no, CAST(count(*) AS INTEGER) AS n_titles,
    arg_min(show_id, place) AS first_show_id, arg_min(title, place) AS first_title,
    arg_max(show_id, place) AS last_show_id, arg_max(title, place) AS last_title
FROM (SELECT *, row_number() OVER (ORDER BY {TITLE_ORDER}) AS place FROM titles) GROUP BY page_no"""

GRAM_SUMMARY = f"""
SELECT substr(text, start, 3) AS gram, count(DISTINCT show_id) AS n_titles, count(*) AS n_occurrences,
    min(show_id) AS first_show_id
FROM (SELECT *, unnest(range(1, length(text) - 1)) AS start FROM (SELECT show_id, {fold("title")} AS text FROM titles))
GROUP BY gram"""

INDEXED_MATCHES = (
    f"SELECT show_id, title FROM titles WHERE {fold('title')} LIKE '%red%river%'"
)


def term_matches_sql(terms_relation: str) -> str:
    """Build a subquery of ``n_matches`` and the first ten ``show_ids`` in title order for each distinct ``term``."""
    return f"""(
        SELECT term, count(show_id) AS n_matches,
            coalesce(list(show_id ORDER BY text, show_id) FILTER (show_id IS NOT NULL), [])[:10] AS show_ids
        FROM (SELECT DISTINCT term, {fold("term")} AS folded FROM {terms_relation})
        LEFT JOIN (SELECT show_id, {fold("title")} AS text FROM titles) ON {matches("text", "folded")}
        GROUP BY term)"""


LOGGED_TERM_MATCHES = f"""
WITH terms AS (
    SELECT coalesce(term, '') AS term, count(DISTINCT request_id) AS n_requests FROM search_requests GROUP BY 1)
SELECT term, n_requests, n_matches, show_ids[1] AS first_show_id FROM terms JOIN {term_matches_sql("terms")} USING (term)"""

SEARCH_STALENESS = f"""
WITH {UPDATES_CTES},
requests AS (SELECT DISTINCT request_id, requested_at, coalesce({fold("term")}, '') AS folded FROM search_requests),
terms AS (SELECT DISTINCT folded FROM requests),
periods AS (
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY show_key ORDER BY since, update_id) AS until
    FROM (
        SELECT {SHOW_KEY} AS show_key, {fold("title")} AS text, TIMESTAMP '-infinity' AS since, NULL AS update_id
        FROM titles
        UNION ALL SELECT show_key, if(change_kind = 'upsert', {fold("title")}, NULL), changed_at, update_id
        FROM updates WHERE usable)),
matching AS MATERIALIZED (FROM terms JOIN periods ON {matches("text", "folded")}),
found AS (
    SELECT request_id, bool_or(update_id IS NULL) AS in_stored,
        bool_or(since <= requested_at AND requested_at < until) AS in_current
    FROM requests JOIN matching USING (folded) GROUP BY request_id, show_key)
SELECT request_id, count(*) FILTER (in_stored) AS n_stored, count(*) FILTER (in_current) AS n_current,
    count(*) FILTER (in_current AND NOT in_stored) AS n_missed,
    count(*) FILTER (in_stored AND NOT in_current) AS n_outdated
FROM requests LEFT JOIN found USING (request_id) GROUP BY request_id"""

NEAREST_TITLE_WORDS = f"""
WITH vocabulary AS (
    SELECT word, count(DISTINCT show_id) AS n_titles
    FROM (SELECT show_id, unnest({words("title")}) AS word FROM titles) GROUP BY word),
unknown AS (
    SELECT word, count(DISTINCT request_id) AS n_requests
    FROM (SELECT request_id, unnest({words("term")}) AS word FROM search_requests)
    WHERE length(word) >= 4 AND word NOT IN (SELECT word FROM vocabulary) GROUP BY word),
near AS (
    SELECT u.word, v.word AS suggestion, n_titles, {edit_distance("u.word", "v.word")} AS n_edits
    FROM unknown u JOIN vocabulary v ON abs(length(u.word) - length(v.word)) <= 2)
SELECT word, n_requests, suggestion, CAST(n_edits AS INTEGER) AS n_edits
FROM unknown LEFT JOIN (FROM near WHERE n_edits <= 2) USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY n_edits, n_titles DESC, suggestion) = 1"""

TOP_COMPLETIONS = f"""
WITH terms AS (
    SELECT trim({fold("term")}, ' ') AS term, count(DISTINCT visitor_id) AS n_visitors
    FROM search_requests WHERE visitor_id IS NOT NULL GROUP BY 1),
beginnings AS (
    SELECT *, left(term, size) AS typed_text FROM (SELECT *, unnest(range(1, 11)) AS size FROM terms)
    WHERE size <= length(term))
SELECT typed_text, CAST(row_number() OVER (PARTITION BY typed_text ORDER BY n_visitors DESC, term) AS INTEGER) AS place,
    term, n_visitors
FROM beginnings QUALIFY place <= 5"""

SESSION_OUTCOMES = f"""
WITH keystrokes AS (
    SELECT *, lead(typed_at) OVER (PARTITION BY session_id ORDER BY typed_at, keystroke_id) AS next_at
    FROM (SELECT DISTINCT * FROM search_keystrokes WHERE session_id IS NOT NULL)),
sessions AS (
    SELECT session_id, count(*) AS n_keystrokes,
        count(*) FILTER (next_at IS NULL OR next_at >= typed_at + INTERVAL 1 SECOND) AS n_searches,
        coalesce(min(term) FILTER (next_at IS NULL), '') AS term
    FROM keystrokes GROUP BY session_id)
SELECT session_id, n_keystrokes, n_searches, term AS final_term, n_matches
FROM sessions JOIN {term_matches_sql("sessions")} USING (term)"""
