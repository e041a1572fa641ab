"""Search and user behavior analytics over the request and keystroke logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnull,
    least,
    left,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    trim,
    when,
)

from catalogkit.functions.text import normalize_text, string_or_empty, words
from catalogkit.functions.times import interval, window_start
from catalogkit.operators.edit_distance import edit_distance_join
from catalogkit.operators.frames import ensure_min_partitions
from catalogkit.operators.matching import TitleIndex
from catalogkit.operators.ordering import top_n_per_group
from catalogkit.scratch import materialize

# The search box sends its term once the user has stopped typing for this long.
DEBOUNCE_INTERVAL = timedelta(milliseconds=1000)


def term_key(term: Column | str = "term") -> Column:
    """Return the normalized, trimmed term as a grouping key, or null if it is empty."""
    key = trim(normalize_text(term))
    return when(key != "", key)


def match_logged_terms(requests: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the request count, match count and first matching title for each distinct term."""
    terms = requests.groupBy(string_or_empty("term").alias("term")).agg(
        count_distinct("request_id").alias("n_requests")
    )
    results = TitleIndex.build(titles).answer(terms, "term")
    return results.select(
        "term",
        "n_requests",
        "n_matches",
        get("first_show_ids", 0).alias("first_show_id"),
    )


def rank_completions(
    requests: DataFrame, n: int = 5, max_prefix_length: int = 10
) -> DataFrame:
    """Return the top ``n`` completions for each search term prefix, ranked by distinct visitors."""
    visitor_counts = (
        requests.select(term_key().alias("term"), "visitor_id")
        .dropna()
        .groupBy("term")
        .agg(count_distinct("visitor_id").alias("n_visitors"))
    )
    lengths = sequence(lit(1), least(length("term"), lit(max_prefix_length)))
    candidates = visitor_counts.withColumn("length", explode(lengths)).withColumn(
        "typed_text", left("term", "length")
    )
    ranked = top_n_per_group(
        candidates, ["typed_text"], [desc("n_visitors"), "term"], n
    )
    return ranked.select("typed_text", "place", "term", "n_visitors")


def suggest_spelling_corrections(
    requests: DataFrame, titles: DataFrame, max_edits: int = 2, min_length: int = 4
) -> DataFrame:
    """Suggest the closest title word for each out-of-vocabulary search word; ties go to the more frequent word."""

    def count_words(df: DataFrame, text_col: str) -> DataFrame:
        return (
            df.select(explode(array_distinct(words(text_col))).alias("word"))
            .groupBy("word")
            .count()
        )

    vocabulary = materialize(count_words(titles, "title"))
    unknown_words = materialize(
        count_words(requests.select("request_id", "term").distinct(), "term")
        .filter(length("word") >= min_length)
        .join(vocabulary, "word", "left_anti")
        .toDF("word", "n_requests")
    )
    known_words = ensure_min_partitions(vocabulary).toDF("suggestion", "n_titles")
    pairs = edit_distance_join(
        ensure_min_partitions(unknown_words).select("word"),
        "word",
        known_words,
        "suggestion",
        max_edits,
    )
    best_matches = pairs.groupBy("word").agg(
        F.min(struct("n_edits", -col("n_titles"), "suggestion")).alias("best")
    )
    return unknown_words.join(best_matches, "word", "left").select(
        "word", "n_requests", "best.suggestion", "best.n_edits"
    )


def _bucket_keystrokes(keystrokes: DataFrame, delay: timedelta) -> DataFrame:
    """Return ``n_keystrokes``, the ``last`` keystroke and whether it ``fires`` a search, per session and time bucket.

    Buckets are one debounce ``delay`` wide, so only a bucket's last keystroke can trigger a search, and only the
    first keystroke of the next bucket can cancel it. One aggregation is enough, with no sort over a whole session.
    """
    bucket_start = window_start("typed_at", delay)
    is_in_bucket = col("borrowed") == 0
    keystroke = struct(
        "typed_at", "keystroke_id", string_or_empty("term").alias("term")
    )
    return (
        keystrokes.filter(col("session_id").isNotNull())
        .select(
            "*",
            posexplode(array(bucket_start, bucket_start - interval(delay))).alias(
                "borrowed", "slot"
            ),
        )
        .groupBy("session_id", "slot")
        .agg(
            count_if(is_in_bucket).alias("n_keystrokes"),
            F.max(when(is_in_bucket, keystroke)).alias("last"),
            F.min(when(~is_in_bucket, col("typed_at"))).alias("next_at"),
        )
        .filter("n_keystrokes > 0")
        .withColumn("fired_at", col("last.typed_at") + interval(delay))
        .withColumn("fires", isnull("next_at") | (col("next_at") >= col("fired_at")))
    )


def debounce_keystrokes(
    keystrokes: DataFrame, delay: timedelta = DEBOUNCE_INTERVAL
) -> DataFrame:
    """Return keystrokes followed by at least ``delay`` of session inactivity. Duplicate rows have no effect."""
    triggered = _bucket_keystrokes(keystrokes, delay).filter("fires")
    return triggered.select("last.keystroke_id", "session_id", "last.term", "fired_at")


def summarize_sessions(
    keystrokes: DataFrame, titles: DataFrame, delay: timedelta = DEBOUNCE_INTERVAL
) -> DataFrame:
    """Return each session's keystroke count, search count, final term and number of titles matching that term."""
    deduplicated = keystrokes.select(
        "keystroke_id", "session_id", "typed_at", "term"
    ).distinct()
    sessions = (
        _bucket_keystrokes(deduplicated, delay)
        .groupBy("session_id")
        .agg(
            F.sum("n_keystrokes").alias("n_keystrokes"),
            count_if("fires").alias("n_searches"),
            F.max("last")["term"].alias("final_term"),
        )
    )
    return (
        TitleIndex.build(titles).answer(sessions, "final_term").drop("first_show_ids")
    )
