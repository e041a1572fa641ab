"""Tests for type inference and functional dependency discovery. All test files are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

from catalogkit.operators import dependencies, frames
from catalogkit.operators.dependencies import profile_functional_dependencies
from catalogkit.spec import CatalogSpec, Field
from tests.samples import collect_sorted_rows

SPEC = CatalogSpec(
    "things", "id", "id", ("id", "day"), (Field("id"), Field("day", "date")), ()
)


def test_functional_dependencies_match_brute_force(spark, like_a_cluster):
    rng = random.Random(0)
    columns = ["key", "count", "a.b", "value", "nothing"]
    values = [None, "", "a", "A", "x" * 30, "x" * 31, "x" * 5000, "x" * 4999 + "y"]
    rows = [
        (str(n), str(n % 9), str(n % 3), rng.choice(values), None) for n in range(60)
    ] * 2
    expected = []
    for a, b in permutations(range(len(columns)), 2):
        groups = defaultdict(Counter)
        for row in set(rows):
            groups[row[a]][row[b]] += 1
        groups.pop(None, None)
        n_rows, n_valid = (
            sum(agg_func(group.values()) for group in groups.values())
            for agg_func in (sum, max)
        )
        n_conflicts = sum(len(group) > 1 for group in groups.values())
        strength = n_valid / n_rows if n_rows else None
        expected.append(
            (
                columns[a],
                columns[b],
                n_rows,
                len(groups),
                n_conflicts,
                n_rows - n_valid,
                strength,
            )
        )
    df = spark.createDataFrame(
        rows, ", ".join(f"`{column}` string" for column in columns)
    )
    assert collect_sorted_rows(profile_functional_dependencies(df)) == sorted(
        expected, key=repr
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(profile_functional_dependencies(df.limit(0)))
    ] == [(0, 0, 0, 0, None)] * 20


def test_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_ROWS_PER_TASK", 100)
    cells_df = dependencies._unpivot_distinct_rows(
        spark.range(1_000).selectExpr("id", "id % 7 as rest")
    )
    assert cells_df.count() == 2_000
    assert (
        len(cells_df.inputFiles())
        == int(cells_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        == 20
    )
