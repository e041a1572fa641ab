import os
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from catalogkit import Store, build_session
from catalogkit.session import session_settings
from catalogkit.sources.jdbc import trial_database
from catalogkit.sources.tables import TableFolder
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.samples import CLUSTER_LIKE_SETTINGS, SAMPLE_EXPORT

pytest.register_assert_rewrite("tests.comparison")

# Back off between injected failures so that jobs can still finish on slow machines.
SECONDS_BETWEEN_FAILURES = (1, 1, 1, 2, 2, 2, 3, 3, 4, 5)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, which start faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly removing shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures():
        for seconds in SECONDS_BETWEEN_FAILURES:
            if stop_event.wait(seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        yield
        stop_event.set()
    future.result()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def database(spark):
    with trial_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        EdgeCaseTables(seed=1).tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return TableFolder(spark, awkward_dir)


@pytest.fixture(scope="session")
def sample_csv(tmp_path_factory):
    path = tmp_path_factory.mktemp("sample") / "titles.csv"
    path.write_text(SAMPLE_EXPORT, encoding="utf-8")
    return str(path)
