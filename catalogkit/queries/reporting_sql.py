"""DuckDB reference SQL for the queries in ``reporting``."""

from catalogkit.queries.sql_parts import TITLE_COLUMNS, fold, linked, named
from catalogkit.spec import CATEGORIES, COUNTRIES, DIRECTORS

_CATEGORIES = named(CATEGORIES, "category")
_COUNTRIES = named(COUNTRIES, "country")
_DIRECTORS = named(DIRECTORS, "director")

LINK_COMBINATIONS = """
SELECT show_id, title, director_id, d.name AS director, country_id, c.name AS country, category_id, g.name AS category
FROM titles
LEFT JOIN titles_directors USING (show_id) LEFT JOIN titles_countries USING (show_id)
LEFT JOIN titles_categories USING (show_id)
LEFT JOIN directors d ON d.id = director_id LEFT JOIN countries c ON c.id = country_id
LEFT JOIN categories g ON g.id = category_id"""

CONCATENATED_NAMES = f"""
SELECT show_id, title, string_agg(DISTINCT director, ',' ORDER BY director) AS directors,
    string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
    string_agg(DISTINCT category, ',' ORDER BY category) AS categories
FROM ({LINK_COMBINATIONS}) GROUP BY show_id, title"""

ROUND_TRIP_NAME_LISTS = f"""
SELECT show_id, title, coalesce(string_split(nullif(COLUMNS(* EXCLUDE (show_id, title)), ''), ','), [])
FROM ({CONCATENATED_NAMES})"""

FLAT_RECORDS = f"""
SELECT nullif(COLUMNS(['show_id', 'title', 'type']), ''), release_year, nullif(COLUMNS(['rating', 'duration']), ''),
    date_added, nullif(COLUMNS(['description', 'director', 'country', 'listed_in']), '')
FROM (
    SELECT {TITLE_COLUMNS}, directors AS director, countries AS country, categories AS listed_in
    FROM titles JOIN ({CONCATENATED_NAMES}) USING (show_id, title))"""

FILMOGRAPHIES = f"""
SELECT d.id AS director_id, d.name, count(show_id) AS n_titles,
    min(release_year) FILTER (release_year > 0) AS first_year, max(release_year) FILTER (release_year > 0) AS last_year,
    coalesce(list(show_id ORDER BY release_year NULLS LAST, show_id) FILTER (show_id IS NOT NULL), []) AS show_ids,
    coalesce((
        SELECT list_sort(list(DISTINCT category)) FROM {linked(DIRECTORS)} own JOIN {_CATEGORIES} USING (show_id)
        WHERE own.id = d.id), []) AS categories
FROM directors d LEFT JOIN (SELECT DISTINCT * FROM titles_directors JOIN titles USING (show_id)) ON director_id = d.id
GROUP BY d.id, d.name"""

FILMOGRAPHY_PAGES = f"""
SELECT id AS director_id, (place + 49) // 50 AS page_no,
    min(release_year) FILTER (release_year > 0) AS first_year, max(release_year) FILTER (release_year > 0) AS last_year,
    list(show_id ORDER BY place) AS show_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY release_year NULLS LAST, show_id) AS place
    FROM {linked(DIRECTORS)} JOIN titles USING (show_id))
GROUP BY id, page_no"""

TITLE_CUBE = f"""
SELECT category, country, type, count(DISTINCT show_id) AS n_titles
FROM (
    SELECT show_id, coalesce(COLUMNS(['category', 'country', 'type']), '(none)')
    FROM titles LEFT JOIN {_CATEGORIES} USING (show_id) LEFT JOIN {_COUNTRIES} USING (show_id))
GROUP BY CUBE (category, country, type) HAVING count(*) > 0"""

MONTHLY_GROWTH = f"""
WITH added AS (
    SELECT category, CAST(date_trunc('month', date_added) AS DATE) AS month_start, count(*) AS n
    FROM titles JOIN {_CATEGORIES} USING (show_id) WHERE date_added IS NOT NULL GROUP BY ALL),
months AS (
    SELECT category, CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
        AS month_start
    FROM added GROUP BY category)
SELECT category, month_start, coalesce(n, 0) AS n_added,
    CAST(sum(n) OVER (PARTITION BY category ORDER BY month_start) AS BIGINT) AS n_total
FROM months LEFT JOIN added USING (category, month_start)"""

TOP_DIRECTORS = f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, director) AS INTEGER) AS place,
    director, count(*) AS n_titles
FROM {_COUNTRIES} JOIN {_DIRECTORS} USING (show_id) GROUP BY country, director QUALIFY place <= 10"""

COUNTRY_PAIRS = f"""
WITH produced AS (SELECT *, count(*) OVER (PARTITION BY country) AS n FROM {_COUNTRIES})
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT show_id) FROM produced) / (a.n * b.n) AS lift
FROM produced a JOIN produced b ON a.show_id = b.show_id AND a.country < b.country
GROUP BY a.country, b.country, a.n, b.n"""

DURATION_STATISTICS = rf"""
WITH durations AS (
    SELECT show_id,
        CASE WHEN regexp_full_match(text, '\d{{1,4}} min') THEN 'minutes'
            WHEN regexp_full_match(text, '\d{{1,4}} seasons?') THEN 'seasons' ELSE 'unknown' END AS unit,
        CASE WHEN unit != 'unknown' THEN CAST(split_part(text, ' ', 1) AS INTEGER) END AS amount
    FROM (SELECT show_id, trim({fold("duration")}, ' ') AS text FROM titles))
SELECT category, unit, count(*) AS n_titles, min(amount) AS min_amount, max(amount) AS max_amount,
    avg(amount) AS mean_amount, CAST(median(amount) AS DOUBLE) AS median_amount
FROM durations JOIN {_CATEGORIES} USING (show_id) GROUP BY category, unit"""

PROPOSED_COUNTRIES = f"""
WITH votes AS (
    SELECT own.show_id, country, count(*) AS n
    FROM {_DIRECTORS} own JOIN {_DIRECTORS} other USING (director) JOIN {_COUNTRIES} c ON c.show_id = other.show_id
    GROUP BY ALL)
SELECT show_id, first(country ORDER BY n DESC, country) AS country, coalesce(max(n), 0) AS n_votes,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS total_votes
FROM titles LEFT JOIN votes USING (show_id) WHERE show_id NOT IN (SELECT show_id FROM {_COUNTRIES}) GROUP BY show_id"""
