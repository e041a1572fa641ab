"""Repair malformed CSV records by realigning their fields with the header.

The distribution of value shapes in each column is learned from records whose field count matches their header.
Each record is then given its most likely alignment. Extra fields are merged into the cell that was split by an
unquoted comma; missing fields are treated as skipped columns or truncation; and a value can shift into an adjacent
empty column. Values are never reordered or dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    get,
    inline,
    least,
    left,
    lit,
    lower,
    octet_length,
    pandas_udf,
    posexplode,
    replace,
    right,
    rtrim,
    sequence,
    size,
    substring_index,
    transform,
    trim,
    upper,
    when,
    zip_with,
)

from catalogkit.functions.cells import null_if_missing
from catalogkit.functions.lists import split_cell
from catalogkit.operators.cleaning import nullify_missing
from catalogkit.operators.joins import lookup_join
from catalogkit.scratch import spool
from catalogkit.spec import TITLE_CATALOG, CatalogSpec

EMPTY = "empty"

# Field roles: a complete cell, the first fragment of a comma-split cell, or a subsequent fragment.
WHOLE, START, LATER = "whole", "start", "later"

# Costs are negative log-probabilities, so rarer errors cost more.
UNSEEN_SHAPE_COST = 9.0
UNQUOTED_COMMA_COST = 5.0
SKIPPED_COLUMN_COST = 4.5
DROPPED_FIELD_COST = 3.0
TRUNCATION_COST = 3.0

# If one column has at least this share of a shape's occurrences, the shape counts as unseen in the others. The
# training data includes shifted records, so this avoids learning, for example, that a duration is a valid age rating.
EXCLUSIVE_SHARE = 0.9

# (column, role, shape) -> cost
ShapeCosts = dict[tuple[str, str, str], float]


def shape(text: Column) -> Column:
    """Encode text as its first and last character classes and the word count before its first comma."""

    def classify_char(character: Column) -> Column:
        return (
            when(character.isin(" ", "."), character)
            .when(character.between("0", "9"), "9")
            .when(character != upper(character), "a")
            .otherwise("A")
        )

    first_fragment = trim(substring_index(text, ",", 1))
    n_spaces = least(
        octet_length(first_fragment) - octet_length(replace(first_fragment, lit(" "))),
        lit(4),
    )
    signature = concat(
        classify_char(left(text, lit(1))),
        lower(classify_char(right(rtrim(text), lit(1)))),
        n_spaces,
    )
    return when(null_if_missing(text).isNull(), EMPTY).otherwise(signature)


def learn_shape_costs(records: DataFrame) -> ShapeCosts:
    """Estimate the negative log-probability of each shape by column and role.

    The counts are collected to the driver: there are only about a hundred shapes, and columns come from the spec.
    """
    cells = records.where(size("fields") == size("columns")).select(
        inline(arrays_zip("columns", "fields"))
    )
    whole_cell = array("fields")
    texts = when(
        col("fields").contains(","), concat(whole_cell, split_cell("fields"))
    ).otherwise(whole_cell)
    role = (
        when(col("position") == 0, WHOLE)
        .when(col("position") == 1, START)
        .otherwise(LATER)
    )
    counts = (
        cells.select("columns", posexplode(texts).alias("position", "text"))
        .groupBy(
            col("columns").alias("column"),
            role.alias("role"),
            shape(col("text")).alias("shape"),
        )
        .count()
        .toPandas()
    )
    n_cells = counts["column"].map(
        counts[counts["role"] == WHOLE].groupby("column")["count"].sum()
    )
    counts_by_shape = counts.groupby(["role", "shape"])["count"]
    is_outlier = (
        counts_by_shape.transform("max")
        >= EXCLUSIVE_SHARE * counts_by_shape.transform("sum")
    ) & (counts["count"] < counts_by_shape.transform("max"))
    costs = counts.assign(
        cost=np.log(n_cells / counts["count"]).clip(0, UNSEEN_SHAPE_COST)
    )
    return (
        costs[~is_outlier | (counts["role"] != WHOLE)]
        .set_index(["column", "role", "shape"])["cost"]
        .to_dict()
    )


def _make_aligner(costs: ShapeCosts) -> Callable[..., Column]:
    """Build a UDF of (columns, shapes) that maps each field to a column index, or to -1 to drop an empty field."""

    def get_cost(column: str, field_shape: str, *roles: str) -> float:
        if field_shape == EMPTY and WHOLE in roles:
            return 0.0
        return min(
            costs.get((column, role, field_shape), UNSEEN_SHAPE_COST) for role in roles
        )

    def iter_transitions(
        columns: Sequence[str], state: int, field_shape: str, has_extra_fields: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (next state, assigned column index, cost) for each possible placement of the next field."""
        if field_shape == EMPTY:
            yield state, -1, DROPPED_FIELD_COST
        if has_extra_fields and state >= 0:
            yield state, state, min(
                get_cost(columns[state], field_shape, LATER), UNQUOTED_COMMA_COST
            )
        roles = (WHOLE, START) if has_extra_fields else (WHOLE,)
        for n_skipped, position in enumerate(range(state + 1, len(columns))):
            yield position, position, n_skipped * SKIPPED_COLUMN_COST + get_cost(
                columns[position], field_shape, *roles
            )

    def align(columns: Sequence[str], shapes: Sequence[str]) -> list[int]:
        # Viterbi: keep the lowest-cost path to each state, which is the index of the last assigned column.
        paths: dict[int, tuple[float, list[int]]] = {-1: (0.0, [])}
        for field_shape in shapes:
            candidates = defaultdict(list)
            for state, (total, path) in paths.items():
                for next_state, position, step_cost in iter_transitions(
                    columns, state, field_shape, len(shapes) > len(columns)
                ):
                    candidates[next_state].append(
                        (total + step_cost, [*path, position])
                    )
            paths = {
                next_state: min(scored_paths)
                for next_state, scored_paths in candidates.items()
            }
        last_column = len(columns) - 1
        return min(
            (total + TRUNCATION_COST * (end < last_column), path)
            for end, (total, path) in paths.items()
        )[1]

    @pandas_udf("array<int>")
    def align_udf(columns: pd.Series, shapes: pd.Series) -> pd.Series:
        return pd.Series(list(map(align, columns, shapes)), dtype=object)

    return align_udf


def _is_aligned(costs: ShapeCosts) -> Column:
    """Check that a record has one field per column, each either empty or of a known shape for that column."""
    seen_keys = (key for key, cost in costs.items() if cost < UNSEEN_SHAPE_COST)
    known_shapes = [
        f"{name}:{field_shape}"
        for name, role, field_shape in seen_keys
        if role == WHOLE
    ]

    def is_valid_shape(name: Column, field_shape: Column) -> Column:
        return (field_shape == EMPTY) | concat_ws(":", name, field_shape).isin(
            known_shapes
        )

    return (size("shapes") == size("columns")) & ~array_contains(
        zip_with("columns", "shapes", is_valid_shape), False
    )


def _with_positions(records: DataFrame, costs: ShapeCosts) -> DataFrame:
    """Add each field's column index. The Python UDF runs only on distinct shape patterns of misaligned records."""
    with_shapes = spool(
        records.withColumn("shapes", transform("fields", shape)).withColumn(
            "sound", _is_aligned(costs)
        )
    )
    misaligned = with_shapes.where("not sound")
    join_keys = ["columns", "shapes"]
    alignments = spool(
        misaligned.select(*join_keys)
        .distinct()
        .withColumn("positions", _make_aligner(costs)(*join_keys))
    )
    aligned = with_shapes.where("sound").withColumn(
        "positions", sequence(lit(0), size("fields") - 1)
    )
    return aligned.unionByName(lookup_join(misaligned, alignments, join_keys))


def repair_records(records: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Return each record realigned as (object_key, repair, raw columns), with missing cells set to null.

    ``repair`` is ``merged`` if the record had too many fields, ``padded`` if it had too few,
    ``shifted`` if the field count was correct but fields were misaligned, and ``none`` otherwise.
    """
    known_headers = list(spec.headers.values())
    columns = transform(
        "header", lambda name: when(name.isin(known_headers), name).otherwise("")
    )
    records = records.withColumn("columns", columns)
    aligned = _with_positions(records, learn_shape_costs(records))
    repair_type = (
        when(size("fields") > size("header"), "merged")
        .when(size("fields") < size("header"), "padded")
        .when(col("positions") != sequence(lit(0), size("fields") - 1), "shifted")
        .otherwise("none")
    )

    def build_cell(name: str) -> Column:
        fragments = F.filter(
            "fields", lambda _, index: get("header", get("positions", index)) == name
        )
        return array_join(fragments, ",")

    cells = (build_cell(name).alias(column) for column, name in spec.headers.items())
    return nullify_missing(
        aligned.select("object_key", repair_type.alias("repair"), *cells), spec
    )
