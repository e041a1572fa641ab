import csv
import io
import json
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from catalogkit import open_tables
from catalogkit.files import classify_failure
from catalogkit.queries.searching import catalog_database_search
from catalogkit.scratch import (
    materialize,
    new_scratch_path,
    get_shared_folder,
    spool,
    spool_scope,
)
from catalogkit.session import run_concurrently, session_settings
from catalogkit.sources.store import ConcurrentPublish
from catalogkit.spec import TITLE_CATALOG
from tests.samples import collect_sorted_rows


class TestSharedFolder:
    def test_contains_scratch_paths_and_checkpoints(self, spark):
        folder = Path(get_shared_folder(spark).removeprefix("file:"))
        assert (
            Path(new_scratch_path(spark, "trial").removeprefix("file:")).parent
            == folder
        )
        assert Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        ).is_relative_to(folder)
        assert (
            b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
        )

    def test_spool_scope_deletes_only_its_own_files(self, spark):
        def get_input_paths(df):
            return [Path(urlparse(uri).path) for uri in df.inputFiles()]

        existing_paths = get_input_paths(spool(spark.range(1)))
        with spool_scope(spark):
            first_paths, second_paths = run_concurrently(
                spark, lambda n: get_input_paths(spool(spark.range(n))), [1, 2]
            )
            assert all(path.exists() for path in first_paths + second_paths)
        assert not any(path.exists() for path in first_paths + second_paths)
        assert all(path.exists() for path in existing_paths)

    def test_requires_checkpoint_dir_on_cluster(self):
        cluster_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(cluster_session)


class TestStore:
    def test_snapshot_is_isolated_from_later_publishes(self, spark, store):
        first_snapshot = store.publish({"a": spark.range(2), "b": spark.range(1)})
        store.publish({"a": spark.sql("select 'text' as other")})
        assert (
            collect_sorted_rows(first_snapshot["a"])
            == collect_sorted_rows(store.snapshot(1)["a"])
            == [(0,), (1,)]
        )
        current_tables = open_tables(spark, store.root)
        assert (
            collect_sorted_rows(current_tables["a"]),
            collect_sorted_rows(current_tables["b"]),
        ) == ([("text",)], [(0,)])

    def test_append_matches_columns_by_name_and_keeps_stored_files(self, spark, store):
        first_snapshot = store.publish({"t": spark.sql("select 1 as a, 'x' as b")})
        second_snapshot = first_snapshot.publish(
            append={"t": spark.sql("select 'y' as b, 2 as a")}
        )
        assert collect_sorted_rows(second_snapshot["t"]) == [(1, "x"), (2, "y")]
        assert second_snapshot.folders("t")[:1] == first_snapshot.folders("t")
        with pytest.raises(ValueError, match="cannot append"):
            second_snapshot.publish(
                append={"t": spark.sql("select 'z' as a, 'z' as b")}
            )

    def test_rejects_publish_from_stale_snapshot(self, spark, store):
        stale_snapshot = store.snapshot()
        store.publish({"t": spark.range(1)})
        with pytest.raises(ConcurrentPublish):
            stale_snapshot.publish({"t": spark.range(5)})
        assert store.snapshot()["t"].count() == 1

    def test_snapshot_defaults_to_latest_version(self, store):
        for version in range(1, 20):
            store.snapshot().commit({}, notes={"n": version})
            assert store.snapshot().notes == {"n": version}

    def test_open_tables_supports_plain_folder(self, spark, awkward_dir):
        assert set(TITLE_CATALOG.tables) < set(open_tables(spark, awkward_dir))


class TestFiles:
    # Synthetic error messages modeled on the S3 connector, HDFS and the local file system.
    @pytest.mark.parametrize(
        ("error", "reason"),
        [
            (
                "java.io.FileNotFoundException: No such file or directory: s3a://bucket/a.csv",
                "missing",
            ),
            (
                "org.apache.hadoop.fs.s3a.UnknownStoreException: s3a://bucket/",
                "missing",
            ),
            ("java.nio.file.AccessDeniedException: s3a://bucket/a.csv", "denied"),
            (
                "java.io.FileNotFoundException: /data/a.csv (Permission denied)",
                "denied",
            ),
            ("java.net.ConnectException: Connection refused", "failed"),
        ],
    )
    def test_classifies_failures(self, error, reason):
        assert classify_failure(error) == reason


def list_table_names(database):
    query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    tables_df = (
        database.spark.read.format("jdbc")
        .options(**database.options, query=query)
        .load()
    )
    return {name for (name,) in tables_df.collect()}


class TestDatabase:

    def test_database_search_leaves_existing_tables_unchanged(
        self, spark, database, awkward_dir
    ):
        database.execute(
            ['CREATE TABLE "titles" ("n" INT)', 'INSERT INTO "titles" VALUES (7)']
        )
        with session_settings(
            spark, {"spark.catalogkit.jdbc.url": database.options["url"]}
        ):
            assert not catalog_database_search(spark, awkward_dir).isEmpty()
        assert collect_sorted_rows(database.read("titles", "n int")) == [(7,)]
        assert list_table_names(database) == {"titles"}

    def test_reads_external_table_in_parallel_with_predicate_pushdown(self, database):
        database.execute(
            [
                'CREATE TABLE "years" ("year" INT)',
                'INSERT INTO "years" VALUES (1900), (2020), (NULL)',
            ]
        )
        years_df = database.read("years", "year int")
        assert years_df.rdd.getNumPartitions() > 1
        assert collect_sorted_rows(years_df) == [(1900,), (2020,), (None,)]
        assert (
            "GreaterThan(year,2000)"
            in years_df.filter("year > 2000")._jdf.queryExecution().toString()
        )
