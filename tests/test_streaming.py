"""Test streaming jobs with batch boundaries, arrival orders and failures that a standard replay does not cover."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from catalogkit.operators import matching
from catalogkit.queries import streams_sql
from catalogkit.scratch import new_scratch_path
from catalogkit.session import session_settings
from catalogkit.sources.store import Snapshot
from catalogkit.sources.tables import stream_parquet
from catalogkit.spec import CATEGORIES, TITLE_CATALOG
from catalogkit.streaming import job as jobs
from catalogkit.streaming import replay
from catalogkit.streaming.ingest import FileIngest
from catalogkit.streaming.job import FeedOutOfOrder
from catalogkit.streaming.searches import Debounce, SearchResults, TrendingTerms, Visits
from catalogkit.streaming.updates import (
    DimensionGrowth,
    EntityUpserts,
    NameCounts,
    UpdateQuality,
)
from tests.comparison import assert_matches_sql
from tests.samples import SAMPLE_EXPORT, collect_sorted_rows


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def process_batches(job, batches):
    spark = job.store.spark
    input_dir = new_scratch_path(spark, "inbox")
    for batch_index, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{input_dir}/{batch_index}")
        job.catch_up(stream_parquet(spark, input_dir, batch_df.schema))
    return job.result()


def split_into_batches(feed_df, rows, start_offsets):
    chunks = [
        rows[start:end]
        for start, end in zip(start_offsets, [*start_offsets[1:], len(rows)])
    ]
    return [
        feed_df.sparkSession.createDataFrame(chunk, feed_df.schema).coalesce(1)
        for chunk in chunks
    ]


def make_shuffled_batches(feed_df, n_batches=3):
    rows = feed_df.collect()
    random.Random(0).shuffle(rows)
    return split_into_batches(
        feed_df, rows, [len(rows) * i // n_batches for i in range(n_batches)]
    )


def split_between_duplicates(feed_df, n_batches=5):
    """Split the feed into batches in arrival order, placing each boundary between a row and its duplicate."""
    rows = feed_df.orderBy("received_at", feed_df.columns[0]).collect()
    duplicate_offsets = [i for i in range(1, len(rows)) if rows[i] == rows[i - 1]]
    return split_into_batches(
        feed_df,
        rows,
        [
            0,
            *(
                duplicate_offsets[len(duplicate_offsets) * i // n_batches]
                for i in range(1, n_batches)
            ),
        ],
    )


def test_replay_batch_count_scales_with_feed_size(spark, awkward, monkeypatch):
    monkeypatch.setattr(replay, "MAX_ROWS_PER_DELIVERY", 30)
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 20)
    feed_df = awkward["search_requests"]
    batches = [
        spark.read.parquet(folder).collect()
        for folder in replay.split_by_arrival(feed_df)
    ]
    assert len(batches) == feed_df.count() / 30
    arrival_times = [
        received_at
        for rows in batches
        for received_at in sorted(row.received_at for row in rows)
    ]
    assert arrival_times == sorted(row.received_at for row in feed_df.collect())


def test_upserts_handle_out_of_order_events_and_compaction(
    awkward, awkward_dir, store, monkeypatch
):
    monkeypatch.setattr(jobs, "MERGE_FAN_IN", 2)
    titles_df = process_batches(
        EntityUpserts(store, awkward["titles"]),
        make_shuffled_batches(awkward["catalog_updates"], 6),
    )
    assert_matches_sql(titles_df, streams_sql.CURRENT_TITLES, awkward_dir)
    assert len(store.snapshot().folders("titles")) == 3
    assert not store.snapshot()["unusable_updates"].isEmpty()


def test_category_counts_handle_out_of_order_events(awkward, awkward_dir, store):
    counts_df = process_batches(
        NameCounts(store, awkward, CATEGORIES),
        make_shuffled_batches(awkward["catalog_updates"]),
    )
    assert_matches_sql(
        counts_df.withColumnRenamed("name_key", "category_key"),
        streams_sql.CATEGORY_SIZES,
        awkward_dir,
    )


def test_dimension_ids_stay_stable_and_unique_across_batches(
    awkward, awkward_dir, store
):
    feed_df = awkward["catalog_updates"]
    names_df = process_batches(
        DimensionGrowth(store, awkward),
        split_into_batches(feed_df, feed_df.collect(), [0, 3, 9]),
    )
    assert_matches_sql(names_df.drop("id"), streams_sql.REFERENCED_NAMES, awkward_dir)
    for list_spec in TITLE_CATALOG.lists:
        versions = [
            sorted(collect_sorted_rows(store.snapshot(version)[list_spec.dimension]))
            for version in range(1, 5)
        ]
        assert all(
            later[: len(earlier)] == earlier
            for earlier, later in zip(versions, versions[1:])
        )
        assert len(dict(versions[-1])) == len(versions[-1]) > len(versions[0])


def test_incremental_inserts_do_not_read_dimension_tables(awkward, store, monkeypatch):
    feed_df = awkward["catalog_updates"]
    job = DimensionGrowth(store, awkward)
    first_batch_df, second_batch_df = split_into_batches(
        feed_df, feed_df.collect(), [0, 3]
    )
    job.commit_batch(job.transform(first_batch_df), 0)
    accessed_tables = []
    original_getitem = Snapshot.__getitem__
    monkeypatch.setattr(
        Snapshot,
        "__getitem__",
        lambda snapshot, name: accessed_tables.append(name)
        or original_getitem(snapshot, name),
    )
    job.apply(job.transform(second_batch_df), store.snapshot())
    assert set(accessed_tables) == {job.SEEN, job.KEYS}


def test_feed_quality_handles_out_of_order_events(
    awkward, awkward_dir, store, monkeypatch
):
    monkeypatch.setattr(jobs, "MERGE_FAN_IN", 3)
    hourly_quality_df = process_batches(
        UpdateQuality(store), make_shuffled_batches(awkward["catalog_updates"], 4)
    )
    assert_matches_sql(hourly_quality_df, streams_sql.HOURLY_FEED_QUALITY, awkward_dir)


def test_search_results_use_stored_postings_and_handle_out_of_order_events(
    awkward, awkward_dir, store, monkeypatch
):
    job = SearchResults(store, awkward["titles"])
    monkeypatch.delattr(matching, "_postings")
    result_df = process_batches(job, make_shuffled_batches(awkward["search_requests"]))
    assert_matches_sql(result_df, streams_sql.REQUEST_MATCHES, awkward_dir)


@pytest.mark.parametrize(
    ("job", "feed", "statement"),
    [
        pytest.param(
            Debounce, "search_keystrokes", streams_sql.DEBOUNCED_SEARCHES, id="debounce"
        ),
        pytest.param(Visits, "search_requests", streams_sql.VISITS, id="visits"),
        pytest.param(
            TrendingTerms, "search_requests", streams_sql.TRENDING_TERMS, id="trending"
        ),
        pytest.param(
            UpdateQuality,
            "catalog_updates",
            streams_sql.HOURLY_FEED_QUALITY,
            id="quality",
        ),
    ],
)
def test_processes_exactly_once_with_crashes_before_and_after_commit(
    spark, awkward, awkward_dir, store, tmp_path, job, feed, statement
):
    class CrashesBeforeCommit(job):
        def apply(self, batch_df, snapshot):
            raise OSError("crashed")

    class CrashesAfterCommit(job):
        def commit_batch(self, batch_df, batch_id):
            super().commit_batch(batch_df, batch_id)
            raise OSError("crashed")

    crashing_jobs = {1: CrashesAfterCommit, 3: CrashesBeforeCommit}
    for batch_index, input_df in enumerate(split_between_duplicates(awkward[feed])):
        input_df.write.parquet(str(tmp_path / "inbox" / str(batch_index)))
        stream_df = stream_parquet(spark, str(tmp_path / "inbox"), input_df.schema)
        if batch_index in crashing_jobs:
            with pytest.raises(StreamingQueryException, match="crashed"):
                crashing_jobs[batch_index](store).catch_up(stream_df)
        job(store).catch_up(stream_df)
    assert_matches_sql(job(store).result(), statement, awkward_dir)


def test_debounce_evicts_old_state_and_quarantines_late_keystrokes(awkward, store):
    keystrokes_df = awkward["search_keystrokes"]
    process_batches(Debounce(store), [keystrokes_df])
    snapshot = store.snapshot()
    assert snapshot[Debounce.PENDING].count() < keystrokes_df.count() / 10
    assert collect_sorted_rows(snapshot[Debounce.LATE]) == collect_sorted_rows(
        keystrokes_df.filter("received_at > typed_at + interval 10 minutes")
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (Debounce, "search_keystrokes"),
        (Visits, "search_requests"),
        (TrendingTerms, "search_requests"),
    ],
)
def test_rejects_out_of_order_batch_before_commit(awkward, store, job, feed):
    with pytest.raises(FeedOutOfOrder, match="was delivered after"):
        process_batches(job(store), reversed(split_between_duplicates(awkward[feed])))
    assert store.snapshot().notes["batch_id"] == 0


def test_job_polls_input_folder_until_stopped(spark, sample_csv, store):
    job = FileIngest(store, str(Path(sample_csv).parent))
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job.follow, job.stream(), "1 second")
        while not spark.streams.active and not job_future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    job_future.result()
    assert job.result().count() == 6


def test_each_file_is_ingested_once(store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_and_count():
        job = FileIngest(store, str(input_dir))
        job.catch_up(job.stream())
        return job.result().count()

    assert ingest_and_count() == 0
    (input_dir / "a.csv").write_text(SAMPLE_EXPORT, encoding="utf-8")
    assert ingest_and_count() == ingest_and_count() == 6
    # Synthetic malformed input: a record with an extra field and a header with missing columns.
    (input_dir / "b.csv").write_text(SAMPLE_EXPORT + "s7" + ",x" * 12, encoding="utf-8")
    (input_dir / "c.csv").write_text("show_id\n")
    assert ingest_and_count() == 12
    assert collect_sorted_rows(
        store.snapshot()["unsound_records"].select("object_key", "reason")
    ) == [("b.csv", "malformed")]
    assert collect_sorted_rows(store.snapshot()["incomplete_objects"]) == [
        ("c.csv", ["show_id"])
    ]
