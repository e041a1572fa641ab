"""File utilities that work on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SourceUnavailable(OSError):
    """Raised when a source cannot be read. ``reason`` is ``missing``, ``denied`` or ``failed``."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"cannot read {path}: {reason}")
        self.path = path
        self.reason = reason


def classify_failure(error: str) -> str:
    """Classify a file system exception from its class name and message."""
    if any(
        marker in error
        for marker in (
            "AccessDeniedException",
            "AccessControlException",
            "Permission denied",
        )
    ):
        return "denied"
    if any(
        marker in error for marker in ("FileNotFoundException", "UnknownStoreException")
    ):
        return "missing"
    return "failed"


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path, as Spark reports it for input files."""
        return (
            self._system.makeQualified(self._path(path)).toUri().toString().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
        temp_folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_folder)
        try:
            yield temp_folder
        finally:
            self._system.delete(self._path(temp_folder), True)

    def probe(self, path: str) -> None:
        """Open a file or list a folder to fail fast if it is unreadable."""
        hadoop_path = self._path(path)
        if self._system.getFileStatus(hadoop_path).isDirectory():
            self._system.listStatusIterator(hadoop_path).hasNext()
        else:
            self._system.open(hadoop_path).close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raises ``FileExistsError`` instead of overwriting."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")


def require_readable(spark: SparkSession, path: str) -> None:
    """Raise ``SourceUnavailable`` unless the file or folder can be read."""
    try:
        HadoopFileSystem(spark, path).probe(path)
    except Py4JJavaError as error:
        raise SourceUnavailable(
            path, classify_failure(error.java_exception.toString())
        ) from error
