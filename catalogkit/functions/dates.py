"""Date parsing for columns with mixed date formats."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, trim, try_to_date, when


class DateFormat(NamedTuple):
    """A date format: a regex that matches it (``shape``) and the Spark datetime ``pattern`` that parses it.

    Spark's parser throws an exception on a mismatch, which is slow, so the regex is checked first.
    """

    shape: str
    pattern: str


YEAR_PATTERN = r"(?!0000)\d{4}"

# Supported date formats, in order of precedence.
DATE_FORMATS = (
    DateFormat(rf"[A-Za-z]{{4,9}} \d\d?, {YEAR_PATTERN}", "MMMM d, yyyy"),
    DateFormat(rf"[A-Za-z]{{3}} \d\d?, {YEAR_PATTERN}", "MMM d, yyyy"),
    DateFormat(rf"{YEAR_PATTERN}-\d\d?-\d\d?", "yyyy-M-d"),
    DateFormat(rf"{YEAR_PATTERN}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?", "yyyy-M-d H:m:s"),
    DateFormat(rf"{YEAR_PATTERN}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?", "yyyy-M-d'T'H:m:s"),
    DateFormat(rf"(?:0?\d|1[0-2])/\d\d?/{YEAR_PATTERN}", "M/d/yyyy"),
    DateFormat(rf"\d\d?/\d\d?/{YEAR_PATTERN}", "d/M/yyyy"),
    DateFormat(rf"{YEAR_PATTERN}/\d\d?/\d\d?", "yyyy/M/d"),
    DateFormat(rf"\d\d? [A-Za-z]{{3,9}} {YEAR_PATTERN}", "d MMMM yyyy"),
    DateFormat(rf"\d\d?-[A-Za-z]{{3}}-{YEAR_PATTERN}", "d-MMM-yyyy"),
    DateFormat(rf"{YEAR_PATTERN}\d{{4}}", "yyyyMMdd"),
)


def parse_date(
    column: Column | str, formats: Sequence[DateFormat] = DATE_FORMATS
) -> Column:
    """Parse the trimmed value with the first format that yields a valid date. Return null if none does."""
    text = trim(column)
    candidates = (
        when(text.rlike(rf"\A{regex}\z"), try_to_date(text, pattern))
        for regex, pattern in formats
    )
    return coalesce(*candidates)
