import csv
import io
import itertools
import random
import unicodedata
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import struct

from catalogkit.functions import times
from catalogkit.functions.cells import (
    parse_integer,
    duration_amount,
    duration_unit,
    null_if_missing,
)
from catalogkit.functions.dates import parse_date
from catalogkit.functions.lists import split_names, tokens
from catalogkit.functions.text import normalize_text, char_ngrams, words
from catalogkit.operators.free_dates import with_inferred_date
from catalogkit.spec import ListSpec
from tests.samples import evaluate_expression, folded


def assert_expression_results(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


@pytest.mark.parametrize("form", ["NFC", "NFD"])
def test_normalize_text_matches_unicode_normalization_for_every_character(spark, form):
    assigned = (
        char
        for char in map(chr, range(1, 0x30000))
        if unicodedata.category(char) not in ("Cn", "Cs")
    )
    characters = [unicodedata.normalize(form, char) for char in assigned]
    texts = [
        " ".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    assert evaluate_expression(spark, normalize_text("value"), texts) == list(
        map(folded, texts)
    )


def test_normalize_text_strips_combining_accents_and_preserves_other_letters(spark):
    assert_expression_results(
        spark,
        normalize_text("value"),
        {"Él": "el", "İÅ": "ia", "Øß \t": "øß \t", "が한": "が한", "": "", None: None},
    )


def test_words_and_ngrams_use_code_points(spark):
    assert_expression_results(
        spark,
        words("value"),
        {"Él_y 100%  李": ["el", "y", "100", "李"], "--": [], None: []},
    )
    assert_expression_results(
        spark, char_ngrams("value", 3), {"a🎬\nb": ["a🎬\n", "🎬\nb"], "ab": []}
    )


def test_null_markers_match_exactly_and_are_configurable(spark):
    assert_expression_results(
        spark,
        null_if_missing("value"),
        {"NA": None, "": None, None: None, " NA": " NA", "none": "none", " ": " "},
    )
    assert_expression_results(
        spark, null_if_missing("value", ("?",)), {"?": None, "None": "None"}
    )


def test_parses_integers(spark):
    unparseable = dict.fromkeys(["2147483648", "1.0", "\t1", "1\n", "٣"])
    assert_expression_results(
        spark,
        parse_integer("value"),
        {" +07 ": 7, "-2147483648": -(2**31), **unparseable},
    )


def test_parses_duration_amount_and_unit(spark):
    expected = {
        " 95 MIN ": (95, "minutes"),
        "1 Season": (1, "seasons"),
        "12345 min": (None, "unknown"),
    }
    assert_expression_results(
        spark,
        struct(duration_amount("value"), duration_unit("value")),
        {**expected, None: (None, "unknown")},
    )


def test_parses_known_date_formats(spark, like_a_cluster):
    fourth_of_march = [
        *(
            "March 4, 2020",
            " MAR 04, 2020 ",
            "2020-3-4",
            "2020-03-04 9:05:00",
            "2020-3-4T23:59:59",
            "03/04/2020",
        ),
        *("2020/3/4", "4 march 2020", "4-Mar-2020", "20200304"),
    ]
    unparseable = [
        "February 30, 2021",
        "2020-3-4 24:00:00",
        "3/4/20",
        "4 Mar 2020",
        "0000-1-1",
        "\t2020-3-4",
        "",
        None,
    ]
    edge_cases = {
        "24/3/2020": date(2020, 3, 24),
        "1582-10-10": date(1582, 10, 10),
        "2024-3-10 2:30:00": date(2024, 3, 10),
    }
    expected = (
        dict.fromkeys(fourth_of_march, date(2020, 3, 4))
        | dict.fromkeys(unparseable)
        | edge_cases
    )
    assert_expression_results(spark, parse_date("value"), expected)


def guess_dates(spark, texts, **options):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        row.text: (row.day, row.guessed)
        for row in with_inferred_date(df, "text", "day", **options).collect()
    }


@pytest.mark.filterwarnings("ignore:Parsing dates in")
def test_inferred_dates_match_pandas(spark):
    formats = [
        *(
            "%A, %B %d, %Y",
            "%a, %d %b %Y 23:30:00 -0800",
            "%a %b %d 09:05:00 UTC %Y",
            "%Y-%m-%dT23:59:59.123+05:30",
        ),
        *(
            "%Y-%m-%dT00:10:00Z",
            "%m/%d/%y",
            "%d-%b-%y",
            "%b %d, %y",
            "%m.%d.%Y",
            "%d.%m.%Y",
            "%Y.%m.%d",
            "%m-%d-%Y",
        ),
        *(
            "%B %Y",
            "%Y-%m",
            "%m/%Y",
            "%Y",
            "%b. %d %Y",
            "%d %b %Y 9:05 PM",
            "%Y %B %d",
            "%d%b%Y",
            "%Y%m%dT101500",
        ),
    ]
    days = [date(1999, 12, 31), date(2020, 3, 4), date(2021, 9, 25), date(2012, 5, 1)]
    texts = [day.strftime(fmt) for day in days for fmt in formats] + [
        "March 4th, 2020",
        "22nd of Sept 2021",
    ]
    expected = {text: pd.to_datetime(text, format="mixed").date() for text in texts}
    assert {
        text: day for text, (day, _) in guess_dates(spark, texts).items()
    } == expected


def test_two_digit_year_cutoff_is_configurable(spark):
    texts = ["3/4/68", "3/4/70", "3/4/77"]
    assert [day.year for day, _ in guess_dates(spark, texts).values()] == [
        2068,
        1970,
        1977,
    ]
    assert [
        day.year for day, _ in guess_dates(spark, texts, earliest_year=1977).values()
    ] == [2068, 2070, 1977]


def test_flags_inferred_dates_and_returns_null_for_invalid_input(spark):
    unparseable = [
        "coming soon",
        "TBD",
        "95 min",
        "13/13/13",
        "Feb 30th 2021",
        "1234",
        "7",
        "",
        None,
    ]
    expected = {
        "2020-3-4": (date(2020, 3, 4), False),
        "98/3/4": (date(1998, 3, 4), True),
    }
    expected |= dict.fromkeys(unparseable, (None, False))
    assert guess_dates(spark, expected) == expected


def test_separators_are_matched_literally(spark):
    pipe_delimited_spec = ListSpec(
        "value", "names", "links", "name_id", separator="|", keep_empty=True
    )
    assert_expression_results(
        spark, tokens(pipe_delimited_spec), {" a |\tb,c|": ["a", "\tb,c", ""], None: []}
    )
    assert_expression_results(
        spark, split_names("value", "."), {".a. b": ["", "a", " b"], "": [], None: []}
    )


def test_time_arithmetic_ignores_session_time_zone(spark, like_a_cluster):
    dst_gap_time = datetime(2024, 3, 10, 2, 44, 59, 999_999)
    timestamp = times.timestamp_literal(dst_gap_time)
    window_start = times.window_start(timestamp, timedelta(minutes=30))
    actual_df = spark.range(1).select(
        times.from_instant(times.to_instant(timestamp)), window_start
    )
    assert tuple(actual_df.first()) == (dst_gap_time, datetime(2024, 3, 10, 2, 30))
