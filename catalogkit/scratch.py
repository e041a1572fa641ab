"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from catalogkit.files import HadoopFileSystem
from catalogkit.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_spool_folder: ContextVar[str | None] = ContextVar("spool_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="catalogkit-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it can be reused and survives executor loss.

    Partitioning and row order within partitions are preserved.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def spool_scope(spark: SparkSession) -> Iterator[None]:
    """Write spools created in the block to a temporary folder that is deleted on exit.

    Use only when all results are published before the block exits. Spools created outside a scope are retained,
    since a lazily evaluated result may still need them.
    """
    shared_folder = get_shared_folder(spark)
    with HadoopFileSystem(spark, shared_folder).temporary_folder(
        shared_folder
    ) as folder:
        token = _spool_folder.set(folder)
        try:
            yield
        finally:
            _spool_folder.reset(token)


def _new_spool_folder(spark: SparkSession) -> str:
    return f"{_spool_folder.get() or get_shared_folder(spark)}/spool-{uuid.uuid4().hex}"


def spool(
    df: DataFrame,
    target_session: SparkSession | None = None,
    compression: str | None = None,
    by: str | None = None,
) -> DataFrame:
    """Like ``materialize``, but write Parquet to enable column pruning and accurate size statistics.

    The result is read in ``target_session``, which defaults to the DataFrame's session. ``by`` is an optional
    partition column, which must be the last column.
    """
    target_session = target_session or df.sparkSession
    folder = _new_spool_folder(target_session)
    df.write.parquet(folder, partitionBy=by, compression=compression)
    return target_session.read.schema(df.schema).parquet(folder)


def spool_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Spool the DataFrame returned by ``build_df`` and delete any intermediate spools it created."""
    folder = _new_spool_folder(spark)
    with spool_scope(spark):
        df = build_df()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
