"""Column expressions for parsing missing values, numbers and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, regexp_extract, trim, when, xxhash64

from catalogkit.functions.text import as_column, normalize_text

# CSV values treated as null. These match the defaults of pandas.read_csv.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER = r"\A *+[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
DURATION_PATTERN = r"\A([0-9]{1,4}) (min|seasons?)\z"


def null_if_missing(
    column: Column | str, markers: tuple[str, ...] = MISSING_MARKERS
) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    column = as_column(column)
    return when(~column.isin(*markers), column)


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash for comparing rows. Null flags are included because ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def parse_integer(column: Column | str, data_type: str = "int") -> Column:
    """Parse an optional sign and ASCII digits as ``data_type``. Return null on invalid input or overflow."""
    column = as_column(column)
    return when(column.rlike(INTEGER), column.try_cast(data_type))


def is_decimal(column: Column | str) -> Column:
    return as_column(column).rlike(DECIMAL_PATTERN)


def duration_amount(duration: Column | str) -> Column:
    """Extract the number from a duration such as ``95 min`` or ``2 Seasons``. Return null for other formats."""
    digits = regexp_extract(trim(normalize_text(duration)), DURATION_PATTERN, 1)
    return when(digits != "", digits.cast("int"))


def duration_unit(duration: Column | str) -> Column:
    """Return the unit of a duration: ``minutes``, ``seasons`` or ``unknown``."""
    unit = regexp_extract(trim(normalize_text(duration)), DURATION_PATTERN, 2)
    return (
        when(unit == "min", "minutes").when(unit != "", "seasons").otherwise("unknown")
    )
