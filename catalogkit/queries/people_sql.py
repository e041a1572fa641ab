"""DuckDB reference SQL for the queries in ``people``."""

from catalogkit.queries.sql_parts import CREDITS_CTES, EXPORT_CTE

REPEATED_COLLABORATIONS = f"""
WITH {EXPORT_CTE}, {CREDITS_CTES}
SELECT d.person AS director, a.person AS actor, count(*) AS n_shared, d.n AS n_directed, a.n AS n_acted
FROM (SELECT *, count(*) OVER (PARTITION BY person) AS n FROM directed) d
JOIN (SELECT *, count(*) OVER (PARTITION BY person) AS n FROM acted) a USING (show_key)
WHERE d.person != a.person GROUP BY ALL HAVING count(*) >= 2"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {EXPORT_CTE}, {CREDITS_CTES},
labels(person, component) USING KEY (person) AS (
    SELECT person, person FROM people
    UNION ALL
    SELECT person, min(offer)
    FROM (SELECT show_key, min(component) AS offer FROM labels JOIN credits USING (person) GROUP BY show_key)
    JOIN credits USING (show_key) JOIN recurring.labels USING (person)
    WHERE offer < component GROUP BY person),
sizes AS (
    SELECT component, count(DISTINCT person) AS n_people, count(DISTINCT show_key) AS n_titles
    FROM labels JOIN credits USING (person) GROUP BY component)
SELECT person, component, n_people, n_titles FROM labels JOIN sizes USING (component)"""

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {EXPORT_CTE}, {CREDITS_CTES},
reached(person, distance) USING KEY (person) AS (
    (SELECT person, 0 FROM people ORDER BY n_titles DESC, person LIMIT 1)
    UNION ALL
    SELECT DISTINCT person, distance + 1
    FROM (SELECT DISTINCT show_key, distance FROM reached JOIN credits USING (person)) JOIN credits USING (show_key)
    WHERE person NOT IN (SELECT person FROM recurring.reached))
SELECT person, distance, n_titles FROM people LEFT JOIN reached USING (person)"""

PAGERANK_SCORES = f"""
WITH RECURSIVE {EXPORT_CTE}, {CREDITS_CTES},
scores(iteration, person, score) AS (
    SELECT 0, person, 1 / count(*) OVER () FROM people
    UNION ALL
    SELECT iteration + 1, person, 0.15 / (SELECT count(*) FROM people) + 0.85 * sum(portion)
    FROM (
        SELECT iteration, show_key, avg(score / n_titles) AS portion
        FROM scores JOIN people USING (person) JOIN credits USING (person) WHERE iteration < 20 GROUP BY ALL)
    JOIN credits USING (show_key) GROUP BY iteration, person)
SELECT person, score, n_titles FROM scores JOIN people USING (person) WHERE iteration = 20"""

TITLES_WITH_SIMILAR_CASTS = f"""
WITH {EXPORT_CTE}, {CREDITS_CTES},
casts AS (SELECT *, count(*) OVER (PARTITION BY show_key) AS size FROM acted QUALIFY size >= 3)
SELECT a.show_key AS show_key_a, b.show_key AS show_key_b, CAST(count(*) AS INTEGER) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b ON a.person = b.person AND a.show_key < b.show_key
GROUP BY a.show_key, b.show_key, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))"""

TITLES_WITH_EQUAL_CASTS = f"""
WITH {EXPORT_CTE}, {CREDITS_CTES},
casts AS (SELECT show_key, list(person ORDER BY person) AS actors FROM acted GROUP BY show_key HAVING count(*) >= 3)
SELECT min(show_key) OVER same AS group_key, show_key, len(actors) AS n_actors, count(*) OVER same AS n_titles
FROM casts WINDOW same AS (PARTITION BY actors) QUALIFY n_titles > 1"""
