"""Load reconciliation: every input row and token must be counted as rejected, duplicate or stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, size, struct, when

from catalogkit.functions.lists import name_keys, tokens
from catalogkit.operators.frames import count_table_rows
from catalogkit.operators.triage import is_accepted, triage
from catalogkit.scratch import materialize
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, Tables


class ReconciliationError(ValueError):
    """Raised when stored row counts do not match the counts expected from the input."""

    def __init__(self, tables: list[str]):
        super().__init__(f"these tables do not balance: {', '.join(tables)}")
        self.tables = tables


def reconcile(
    df: DataFrame, catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
) -> DataFrame:
    """Return the input, rejected, duplicate and stored counts for the entity table and each link table.

    The input is revalidated, so the expected counts do not depend on any output of the load.
    """

    def build_counts_struct(
        table: str, count_per_row: Column, distinct_per_row: Column
    ) -> Column:
        input_count = col("n_copies") * count_per_row
        count_exprs = {
            "n_offered": input_count,
            "n_rejected": when(~is_accepted(), input_count),
            "n_repeated": when(is_accepted(), input_count - distinct_per_row),
        }
        totals = (
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
        return struct(lit(table).alias("table_name"), *totals)

    count_structs = [build_counts_struct(spec.entity, lit(1), lit(1))]
    count_structs += [
        build_counts_struct(item.link_table, size(tokens(item)), size(name_keys(item)))
        for item in spec.lists
    ]
    expected_df = (
        triage(df, spec)
        .agg(array(*count_structs).alias("accounts"))
        .select(inline("accounts"))
    )
    tables = [spec.entity, *(item.link_table for item in spec.lists)]
    return materialize(
        expected_df.join(count_table_rows(catalog, tables, "n_stored"), "table_name")
    )


def validate_row_counts(counts_df: DataFrame) -> None:
    """Raise ``ReconciliationError`` if the counts from ``reconcile`` show a mismatch for any table."""
    mismatches = (
        counts_df.filter("n_offered != n_rejected + n_repeated + n_stored")
        .select("table_name")
        .collect()
    )
    if mismatches:
        raise ReconciliationError(sorted(row.table_name for row in mismatches))
