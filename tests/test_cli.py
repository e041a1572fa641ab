import json
from pathlib import Path

import pytest

from catalogkit import Store
from catalogkit.cli import main, discover_queries
from catalogkit.session import session_settings
from tests.stated_queries import SQL_BY_QUERY


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out.splitlines()

    return run_cli


def keys(lines):
    return [json.loads(line)["show_id"] for line in lines]


def test_refresh_then_search(run, sample_csv, tmp_path):
    report, *matches = run(
        "refresh",
        "--source",
        sample_csv,
        "--target",
        tmp_path,
        "--strict",
        "--term",
        "RED",
    )
    assert json.loads(report)["load"]["n_rows"] == 6
    assert keys(matches) == ["s3", "s1", "s5"]
    assert keys(
        run("search", "--catalog", tmp_path, "--page", 2, "--page-size", 4)
    ) == ["s1", "s5"]
    assert "Año de Lanzamiento" in run("search", "--catalog", tmp_path, "--table")[1]


def test_migrate_loads_single_file_into_database(
    spark, run, database, sample_csv, tmp_path
):
    with session_settings(
        spark, {"spark.catalogkit.jdbc.url": database.options["url"]}
    ):
        (report,) = run("migrate", "--source", sample_csv, "--target", tmp_path)
    assert json.loads(report)["n_staged_rows"] == database.count("titles") == 6


def test_load_table_infers_csv_schema(run, tmp_path):
    (tmp_path / "scores.csv").write_text("id,avg. score,note\n1,2.5,NA\n2,3,fine\n")
    (report,) = run(
        "load-table",
        "--source",
        tmp_path / "scores.csv",
        "--target",
        tmp_path / "store",
        "--name",
        "s",
    )
    assert json.loads(report)["columns"] == {
        "id": "bigint",
        "avg. score": "double",
        "note": "string",
    }


def test_publish_merge_and_prune_existing_catalog(run, awkward_dir, tmp_path):
    run("publish", "--catalog", awkward_dir, "--target", tmp_path)
    run(
        "merge",
        "--source",
        f"{awkward_dir}/catalog_updates.parquet",
        "--target",
        tmp_path,
    )
    assert run("prune", "--target", tmp_path) == ['{"version": 3}']


def test_ingest_stream_and_query_commands(
    spark, run, awkward, awkward_dir, sample_csv, tmp_path
):
    run("ingest", "--source", Path(sample_csv).parent, "--target", tmp_path / "staged")
    assert Store(spark, str(tmp_path / "staged")).snapshot()["staging"].count() == 6

    awkward["catalog_updates"].write.parquet(str(tmp_path / "feed"))
    run(
        "stream",
        "upserts",
        "--source",
        tmp_path / "feed",
        "--target",
        tmp_path / "live",
        "--catalog",
        awkward_dir,
    )
    assert Store(spark, str(tmp_path / "live")).snapshot().notes == {"batch_id": 0}

    run(
        "query",
        "load_profile",
        "--source",
        awkward_dir,
        "--output",
        tmp_path / "profile",
    )
    assert spark.read.parquet(str(tmp_path / "profile")).first().n_columns == 12


def test_missing_source_prints_one_line_error_and_exits_nonzero(
    spark, capsys, tmp_path
):
    assert (
        main(
            [
                "refresh",
                "--source",
                f"{tmp_path}/absent.csv",
                "--target",
                f"{tmp_path}/store",
            ]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == f"catalogkit: cannot read {tmp_path}/absent.csv: missing\n"
    )


def test_every_query_can_be_called_by_name():
    assert set(SQL_BY_QUERY) < set(discover_queries().values())
