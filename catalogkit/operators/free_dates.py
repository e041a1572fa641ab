"""Infer dates from free-form text that matches none of the known formats.

Times, time zones, weekdays, ordinal suffixes and filler words are stripped, and the remaining two or three
components are parsed in the most common order that gives a valid date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    isnull,
    lower,
    regexp_replace,
    trim,
    when,
)

from catalogkit.functions.dates import YEAR_PATTERN, DateFormat, parse_date

_MONTH = "(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
_MONTH_NAME = (
    "jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?"
)
_WEEKDAY = "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_ZONE = r"(?: ?(?:z|utc?|gmt|[a-z]{1,2}[sd]t|[cew]et)\b)?(?: ?[+-]\d\d?(?::?\d\d)?\b)?(?: ?\([^)]*\))?"
_CLOCK = r"(?:[01]?\d|2[0-3])(?::[0-5]?\d){1,2}(?:[.,]\d+)?(?: ?[ap]\.?m\b)?|(?:0?\d|1[0-2]) ?[ap]\.?m\b"

# Applied in order to the lowercased text, leaving the date components separated by single spaces.
CLEANUP_RULES = (
    (r"[\s\h]+", " "),
    (
        rf"(?:(?<=\d{{8}})t?\d{{4}}(?:\d\d)?|(?:(?<=\d)t|\b)(?:{_CLOCK}))(?![\d:]){_ZONE}",
        " ",
    ),
    (r"(?<=\d)(?:st|nd|rd|th)\b|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)", " "),
    (rf"\b(?=([a-z]{{3}}))(?:{_MONTH_NAME})\b", "$1"),
    (rf"(?:\b(?:{_WEEKDAY}|of|the|on|at)\b|[-,./' ])++", " "),
)

# By default, two-digit years map to 1969-2068, as in POSIX. A sliding window based on the current year, as in
# pandas, could produce different dates on a reload.
TWO_DIGIT_YEAR_START = 1969

# Applied after CLEANUP_RULES to produce a day, month and year. A missing day or month defaults to 1.
COMPLETION_RULES = (
    (r"\A(\d\d|\d{4})(\d\d)(\d\d)\z", "$1 $2 $3"),
    (r"\A(?:1[89]|2[01])\d\d\z", "$0 1"),
    (r"\A(?:(\w{1,3}) (\d{4})|(\d{4}) (\w{1,3}))\z", "$2$3 $1$4 1"),
    (r"\A(3[2-9]|[4-9]\d) (\w+ \d\d?)\z", "$2 $1"),
)

# Ambiguous numeric dates are parsed month first.
NORMALIZED_DATE_FORMATS = (
    DateFormat(rf"{_MONTH} \d\d? {YEAR_PATTERN}", "MMM d yyyy"),
    DateFormat(rf"\d\d? {_MONTH} {YEAR_PATTERN}", "d MMM yyyy"),
    DateFormat(rf"{YEAR_PATTERN} {_MONTH} \d\d?", "yyyy MMM d"),
    DateFormat(rf"{YEAR_PATTERN} \d\d? \d\d?", "yyyy M d"),
    DateFormat(rf"\d\d? \d\d? {YEAR_PATTERN}", "M d yyyy"),
    DateFormat(rf"\d\d? \d\d? {YEAR_PATTERN}", "d M yyyy"),
)


def _apply_regex_rules(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    for regex, replacement in rules:
        text = regexp_replace(text, regex, replacement)
    return trim(text)


def _two_digit_year_rules(earliest_year: int) -> list[tuple[str, str]]:
    """Build regex rules that expand two-digit years into the 100-year window starting at ``earliest_year``."""
    century, pivot = divmod(earliest_year, 100)
    year_patterns = {
        century: "|".join(f"{year:02d}" for year in range(pivot, 100)),
        century + 1: r"\d\d",
    }
    return [
        (rf"\A(\w{{1,3}} \w{{1,3}}) ({pattern})\z", f"$1 {prefix}$2")
        for prefix, pattern in year_patterns.items()
    ]


def with_inferred_date(
    df: DataFrame, source_col: str, name: str, earliest_year: int = TWO_DIGIT_YEAR_START
) -> DataFrame:
    """Parse ``source_col`` into the date column ``name``, with a ``guessed`` flag for dates that had to be inferred.

    No time zone conversion is applied. Inference runs only on values that match none of the known formats.
    ``earliest_year`` is the start of the 100-year window for two-digit years.
    """
    normalized = _apply_regex_rules(
        _apply_regex_rules(lower(source_col), CLEANUP_RULES),
        [*COMPLETION_RULES, *_two_digit_year_rules(earliest_year)],
    )
    return (
        df.withColumn("_known", parse_date(source_col))
        .withColumn("_parts", when(isnull("_known"), normalized))
        .withColumn("_guess", parse_date("_parts", NORMALIZED_DATE_FORMATS))
        .select(
            *df.columns,
            coalesce("_known", "_guess").alias(name),
            isnotnull("_guess").alias("guessed"),
        )
    )
