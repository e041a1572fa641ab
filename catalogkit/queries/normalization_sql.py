"""DuckDB reference SQL for the queries in ``normalization``."""

from catalogkit.queries.sql_parts import EXPORT_CTE, LISTS, fold, tokens, union_all
from catalogkit.spec import CAST, CATEGORIES, COUNTRIES, DIRECTORS, ListSpec


def _token_rows_sql(item: ListSpec) -> str:
    return f"""(
        SELECT *, {fold("token")} AS name_key
        FROM (SELECT show_id, unnest(items) AS token, CAST(generate_subscripts(items, 1) AS INTEGER) AS billing
            FROM (SELECT show_id, {tokens(item)} AS items FROM export)))"""


def _named_links_sql(item: ListSpec, columns: str = "show_id, name") -> str:
    return f"""
        WITH {EXPORT_CTE},
        split AS (FROM {_token_rows_sql(item)} WHERE show_id IS NOT NULL),
        names AS (
            SELECT name_key, min(token) AS name, row_number() OVER (ORDER BY min(token)) AS id
            FROM split GROUP BY name_key)
        SELECT {columns}, id AS {item.id_column} FROM split JOIN names USING (name_key) GROUP BY show_id, name, id"""


DIRECTOR_LINKS = _named_links_sql(DIRECTORS)
CATEGORY_LINKS = _named_links_sql(CATEGORIES)
COUNTRY_LINKS = _named_links_sql(COUNTRIES)
ACTOR_LINKS = _named_links_sql(CAST, "show_id, name, min(billing) AS billing")

PART_WORD_LINKS = """
SELECT *, dense_rank() OVER (ORDER BY name) AS name_id
FROM (SELECT DISTINCT p_partkey, unnest(string_split(p_name, ' ')) AS name FROM part) WHERE name != ''"""


def _token_positions_sql(item: ListSpec) -> str:
    return f"""
        SELECT show_id, '{item.column}' AS column_name, CAST(place AS INTEGER) AS token_position,
            trim(piece, ' ') AS token
        FROM (SELECT show_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
            FROM (SELECT show_id, string_split({item.column}, ',') AS pieces FROM export))
        WHERE {item.keep_empty} OR token != ''"""


LIST_TOKENS = f"WITH {EXPORT_CTE} {union_all(LISTS, _token_positions_sql)}"

NONBLANK_CELLS = f"""
WITH {EXPORT_CTE}
SELECT column_name, show_id, cell FROM export UNPIVOT (cell FOR column_name IN (director, country, listed_in))
WHERE trim(cell, ' ') != ''"""


def _source_names_sql(item: ListSpec) -> str:
    return f"SELECT '{item.dimension}' AS dimension, name_key, min(token) AS name FROM {_token_rows_sql(item)} GROUP BY ALL"


SOURCE_NAMES = f"WITH {EXPORT_CTE} {union_all(LISTS, _source_names_sql)}"

PEOPLE_IDS = f"""
WITH {EXPORT_CTE}
SELECT row_number() OVER (ORDER BY min(token)) AS id, min(token) AS name
FROM (FROM {_token_rows_sql(DIRECTORS)} UNION ALL FROM {_token_rows_sql(CAST)}) GROUP BY name_key"""


def _resolved_tokens_sql(item: ListSpec) -> str:
    return f"""
        SELECT DISTINCT '{item.dimension}' AS dimension, show_id, id
        FROM {_token_rows_sql(item)} JOIN {item.dimension} ON name_key = {fold("name")} WHERE show_id IS NOT NULL"""


RESOLVED_LINKS = f"WITH {EXPORT_CTE} {union_all(LISTS, _resolved_tokens_sql)}"


def _spelling_variants_sql(item: ListSpec) -> str:
    return f"""
        SELECT '{item.column}' AS column_name, name_key, list(token ORDER BY token) AS spellings,
            first(token ORDER BY n DESC, token) AS commonest, CAST(sum(n) AS BIGINT) AS n_tokens
        FROM (SELECT name_key, token, count(*) AS n FROM {_token_rows_sql(item)} GROUP BY ALL)
        GROUP BY name_key HAVING count(*) > 1"""


SPELLING_VARIANTS = (
    f"WITH {EXPORT_CTE} {union_all([*LISTS, CAST], _spelling_variants_sql)}"
)
