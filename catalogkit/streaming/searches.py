"""Streaming jobs for the keystroke and search request feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, lit

from catalogkit.functions.text import string_or_empty
from catalogkit.functions.times import from_instant, interval
from catalogkit.operators.matching import TitleIndex
from catalogkit.operators.ordering import top_n_per_group
from catalogkit.operators.search_log import (
    DEBOUNCE_INTERVAL,
    debounce_keystrokes,
    term_key,
)
from catalogkit.operators.visits import (
    VISIT_TIMEOUT,
    merge_partial_visits,
    summarize_visits,
    to_partial_visits,
)
from catalogkit.scratch import materialize
from catalogkit.sources.store import Snapshot, Store
from catalogkit.spec import Tables
from catalogkit.streaming.feeds import (
    ALLOWED_LATENESS,
    MAX_OUT_OF_ORDER_DELAY,
    ArrivalWatermark,
    is_late,
    deduplicate_batch,
    with_watermark,
)
from catalogkit.streaming.job import Changes, StreamJob


def _union_with_stored(df: DataFrame, tables: Snapshot, name: str) -> DataFrame:
    return df.unionByName(tables[name]) if name in tables else df


class Debounce(StreamJob):
    """Debounce keystrokes into the searches fired by the search box.

    A keystroke is buffered in ``pending`` until no event that could supersede it can still arrive, so that table
    only holds the last few minutes. Late events go to ``late_keystrokes``. Events without a session are ignored.
    """

    FIRED = "fired_searches"
    PENDING = "pending"
    LATE = "late_keystrokes"

    def __init__(self, store: Store, debounce_interval: timedelta = DEBOUNCE_INTERVAL):
        super().__init__(store)
        self.pause = debounce_interval

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        watermark = ArrivalWatermark.after(batch_df, tables)
        is_late_event = is_late("typed_at")
        keystrokes_df = _union_with_stored(
            batch_df.filter(~is_late_event), tables, self.PENDING
        )
        return Changes(
            append={
                self.FIRED: debounce_keystrokes(keystrokes_df, self.pause).filter(
                    col("fired_at") <= watermark.horizon
                ),
                self.LATE: batch_df.filter(is_late_event),
            },
            replace={
                self.PENDING: keystrokes_df.filter(
                    col("typed_at") + interval(self.pause) > watermark.horizon
                )
            },
            notes=watermark.notes,
        )

    def result(self) -> DataFrame:
        tables = self.store.snapshot()
        return tables[self.FIRED].unionByName(
            debounce_keystrokes(tables[self.PENDING], self.pause)
        )


class Visits(StreamJob):
    """Sessionize each visitor's requests into visits using an inactivity timeout. Late requests are dropped.

    Open visits are stored as one row per term rather than one value per visitor, so a continuously active
    crawler is distributed across the cluster instead of causing skew.
    """

    CLOSED = "visits"
    OPEN = "open_visit_parts"
    RECENT = "recent_requests"

    def __init__(self, store: Store, gap: timedelta = VISIT_TIMEOUT):
        super().__init__(store)
        self.gap = gap

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        watermark = ArrivalWatermark.after(batch_df, tables)
        valid_df = batch_df.filter(
            col("visitor_id").isNotNull() & ~is_late("requested_at")
        )
        new_partials_df = to_partial_visits(
            deduplicate_batch(valid_df, tables.get(self.RECENT), "request_id")
        )
        partials_df = materialize(
            merge_partial_visits(
                _union_with_stored(new_partials_df, tables, self.OPEN), self.gap
            )
        )
        is_closed = col("ended_at") + interval(self.gap) < watermark.horizon
        seen_df = _union_with_stored(
            valid_df.select("request_id", "received_at"), tables, self.RECENT
        )
        recent_df = seen_df.filter(col("received_at") >= watermark.horizon)
        return Changes(
            append={self.CLOSED: summarize_visits(partials_df.filter(is_closed))},
            replace={self.OPEN: partials_df.filter(~is_closed), self.RECENT: recent_df},
            notes=watermark.notes,
        )

    def result(self) -> DataFrame:
        tables = self.store.snapshot()
        return tables[self.CLOSED].unionByName(summarize_visits(tables[self.OPEN]))


class TrendingTerms(StreamJob):
    """Rank the top N terms by distinct visitors in each sliding window. Late requests are dropped.

    Spark keeps the counts in state and emits those that changed. Counts never decrease, so each batch only needs
    to rank a window's previous top N and its updated terms. Arrival times bypass the aggregation so that a batch
    is rejected before commit if the watermark could drop any of its rows.
    """

    RANKINGS = "rankings"
    output_mode = "update"

    def __init__(
        self,
        store: Store,
        n: int = 10,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(store)
        self.n = n
        self.length = length
        self.slide = slide

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = ALLOWED_LATENESS + MAX_OUT_OF_ORDER_DELAY
        valid_df = stream_df.withColumn("term", term_key()).dropna(
            subset=["term", "visitor_id"]
        )
        # The second branch has no rows, but Spark uses the minimum watermark across inputs. This stops a client with
        # clock skew from advancing the watermark past arrival time and causing other clients' events to be dropped.
        requests_df = with_watermark(
            valid_df.filter(~is_late("requested_at")), "requested_at", delay
        ).unionByName(
            with_watermark(stream_df, "received_at", delay).filter(isnull("event_time"))
        )
        window = F.window("event_time", self.length, self.slide)
        unique_requests_df = requests_df.select(
            "event_time", "request_id", "term"
        ).dropDuplicates(["event_time", "request_id"])
        unique_visitors_df = requests_df.select(
            window, "term", "visitor_id"
        ).dropDuplicates()
        return (
            unique_requests_df.select(window, "term", lit(False).alias("is_visitor"))
            .union(unique_visitors_df.select("window", "term", lit(True)))
            .groupBy("window", "term")
            .agg(
                count_if("is_visitor").alias("n_visitors"),
                count_if(~col("is_visitor")).alias("n_requests"),
            )
            .select(
                from_instant("window.start").alias("window_start"),
                "term",
                "n_visitors",
                "n_requests",
            )
            .unionByName(stream_df.select("received_at"), allowMissingColumns=True)
        )

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        watermark = ArrivalWatermark.after(batch_df, tables)
        updated_df = batch_df.filter("term is not null").drop("received_at")
        candidates_df = (
            updated_df.unionByName(tables[self.RANKINGS].drop("place"))
            if self.RANKINGS in tables
            else updated_df
        )
        latest_df = candidates_df.groupBy("window_start", "term").agg(
            F.max("n_visitors").alias("n_visitors"),
            F.max("n_requests").alias("n_requests"),
        )
        ranked_df = top_n_per_group(
            latest_df,
            ["window_start"],
            [desc("n_visitors"), desc("n_requests"), "term"],
            self.n,
        )
        return Changes(replace={self.RANKINGS: ranked_df}, notes=watermark.notes)

    def result(self) -> DataFrame:
        return self.read(self.RANKINGS).select(
            "window_start", "place", "term", "n_visitors", "n_requests"
        )


class SearchResults(StreamJob):
    """Compute the match count and first ``n_first`` matches for each unique request against static titles.

    The title index is built only if the store does not already contain one.
    """

    ANSWERS = "answers"
    ENTRIES = "ordered_entries"

    def __init__(self, store: Store, titles: DataFrame, n_first: int = 10):
        super().__init__(store)
        self.n_first = n_first
        if self.ENTRIES not in (snapshot := store.snapshot()):
            snapshot.publish(self._index_tables(titles))

    def _index_tables(self, titles: DataFrame) -> Tables:
        index = TitleIndex.build(titles, self.n_first)
        return {
            self.ENTRIES: index.entries,
            "postings": index.postings,
            "gram_counts": index.gram_counts,
        }

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        requests_df = batch_df.select(
            "request_id", "received_at", string_or_empty("term").alias("term")
        )
        index = TitleIndex(
            tables[self.ENTRIES],
            tables["postings"],
            tables["gram_counts"],
            self.n_first,
        )
        results_df = index.answer(
            deduplicate_batch(requests_df, tables.get(self.ANSWERS), "request_id"),
            "term",
        )
        return Changes(append={self.ANSWERS: results_df})

    def result(self) -> DataFrame:
        return self.read(self.ANSWERS).drop("received_at")
