"""DuckDB SQL equivalents of the ``queries`` that can be expressed in SQL."""

_LOWER_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), {_LOWER_A_TO_Z})) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

# The rule-based part of the URL filter. The verdict is null when no rule matches.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS serial, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_A_TO_Z}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY length(rule_host || rule_path) DESC) = 1
"""
