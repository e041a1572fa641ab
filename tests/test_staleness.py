from datetime import datetime
from catalogkit.operators.staleness import replay_searches
from catalogkit.sources.tables import SCHEMAS
from tests.samples import collect_sorted_rows


def make_timestamp(second):
    return datetime(2024, 3, 1, 0, 0, second)


def test_replay_applies_updates_as_of_request_time(spark):
    titles_df = spark.createDataFrame(
        [("s1", "Red"), ("s2", "Blue")], "show_id string, title string"
    )
    changes = [
        (10, "S1", "Green"),
        (20, "s3", "Réd too"),
        (30, "s1", None),
        (30, "s1", "Red again"),
        (40, "s2", None),
    ]
    update_rows = [
        dict(
            update_id=i,
            changed_at=make_timestamp(second),
            change_kind="upsert" if title else "delete",
            show_id=show_id,
            title=title,
        )
        for i, (second, show_id, title) in enumerate(changes)
    ]
    expected = {
        (9, "red"): (1, 1, 0, 0),
        (10, "RED"): (1, 0, 0, 1),
        (20, "r_d"): (1, 1, 1, 1),
        (30, "red"): (1, 2, 1, 0),
        (40, None): (2, 2, 1, 1),
        (10, "_____"): (0, 1, 1, 0),
        (50, "zzz"): (0, 0, 0, 0),
    }
    request_rows = [
        (i, make_timestamp(second), term) for i, (second, term) in enumerate(expected)
    ]
    requests_df = spark.createDataFrame(
        request_rows * 2, "request_id bigint, requested_at timestamp_ntz, term string"
    )
    result_df = replay_searches(
        requests_df,
        spark.createDataFrame(update_rows * 2, SCHEMAS["catalog_updates"]),
        titles_df,
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )
