"""A synthetic six-title export and test helpers for small DataFrames."""

import unicodedata
from functools import cache

from catalogkit.spec import TITLE_CATALOG

# Keep small data in multiple partitions, disable broadcast joins, and use a time zone with a March DST transition.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}

SAMPLE_EXPORT = """\
show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description
s1,Movie,Red River,"Ana Ruiz, Bo Chen","X, Y","Spain, France","September 25, 2021",2020,PG,90 min,"Dramas, Comedies",A
s2,TV Show,blue hour,,,," August 4, 2017",2017,TV-MA,2 Seasons,Dramas,No director or country
s3,Movie,Él y RED,"Ana Ruiz,, Ana Ruiz,",,"France,",2019-03-01,2019,NA,75 min,"Dramas,Dramas","Says ""hi"", twice"
s4,Movie,100% Wolf,José Paz,,",",not a date,2020,,96 min,Comedies,"Two
lines"
s5,Movie,Red River,jose paz,,Spain,,1948,NR,133 min,dramas,Same title as s1
s6,TV Show,1000 Days,"Lee, Jr.",,Peru,03/04/2020,0,TV-G,1 Season,Docs,
"""


def create_export_df(spark, rows):
    """Create a DataFrame with the raw export schema from dicts, filling omitted columns with null."""
    return spark.createDataFrame(
        [[row.get(column) for column in TITLE_CATALOG.raw_columns] for row in rows],
        TITLE_CATALOG.raw_schema,
    )


def evaluate_expression(spark, expression, values):
    """Evaluate the expression for each input string, supplied in the ``value`` column."""
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [result for (result,) in df.select(expression).collect()]


def collect_sorted_rows(df):
    """Collect all rows as tuples, sorted for order-independent comparison."""
    return sorted(map(tuple, df.collect()), key=repr)


def folded(text):
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not "\u0300" <= char <= "\u036f"
    )
    return unicodedata.normalize("NFC", unaccented).lower()


def find_connected_components(edges, nodes=()):
    """Return the connected components of a small graph as a set of frozensets."""
    component_by_node = {
        node: frozenset([node])
        for node in (*nodes, *(end for edge in edges for end in edge))
    }
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(pairs):
    """Group (member, label) pairs by label and return the member groups as a set of frozensets."""
    members_by_label = {}
    for member, label in pairs:
        members_by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, members_by_label.values()))


@cache
def like(pattern, text):
    """Return whether the text matches a SQL LIKE pattern (reference implementation)."""
    if not pattern:
        return not text
    if pattern[0] == "%":
        return any(like(pattern[1:], text[start:]) for start in range(len(text) + 1))
    if pattern[0] == "\\":
        return text[:1] == pattern[1] and like(pattern[2:], text[1:])
    return bool(text) and pattern[0] in ("_", text[0]) and like(pattern[1:], text[1:])
