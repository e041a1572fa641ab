"""Parallel reads and writes of relational database tables over JDBC.

JDBC's hybrid Julian/Gregorian calendar skips 5 to 14 October 1582; those ten dates are read back as the 15th.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import IntegralType, StructType

from catalogkit.session import is_local

log = logging.getLogger(__name__)

# Settings with this prefix become Spark's JDBC options: url, user, password, numPartitions, batchsize and so on.
SETTINGS_PREFIX = "spark.catalogkit.jdbc."
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}

# Every table gets an indexed hash of its first column. It is used to partition reads evenly and to look up keys
# independently of the database's collation.
KEY_HASH = "key_hash"
N_HASH_BUCKETS = 1 << 30
HASHES_PER_QUERY = 500

MAX_WRITE_ATTEMPTS = 3

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
DERBY_DROPPED_SQLSTATE = "08006"


class DatabaseNotConfigured(ValueError):
    """Raised when no database is configured or the configured database is unsupported."""


class DatabaseWriteError(RuntimeError):
    """Raised when a table cannot be created or loaded."""


@dataclass(frozen=True)
class Dialect:
    """Database-specific text types and table rename syntax.

    ``key_text`` is a type template that takes a length in storage units; a character needs up to
    ``units_per_character`` of them. Its values compare exactly, unless ``ignores_trailing_spaces`` is set, and
    ``takes_null`` indicates whether Spark can write nulls to it. ``short_text`` holds 65,535 bytes. If ``rename``
    is None, renames are not transactional, but a single statement can rename several tables.
    """

    text: str
    key_text: str
    rename: str | None
    short_text: str | None = None
    quote: str = '"'
    options: tuple[tuple[str, str], ...] = ()
    units_per_character: int = 1
    ignores_trailing_spaces: bool = False
    takes_null: bool = True

    def name(self, identifier: str) -> str:
        return self.quote + identifier.replace(self.quote, 2 * self.quote) + self.quote

    def names(self, identifiers: Iterable[str]) -> str:
        return ", ".join(map(self.name, identifiers))


DIALECTS = {
    "mysql": Dialect(
        text="LONGTEXT CHARACTER SET utf8mb4",
        key_text="VARCHAR({}) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
        rename=None,
        short_text="TEXT CHARACTER SET utf8mb4",
        quote="`",
        # Without these, batches are sent row by row and the entire result set is fetched at once.
        options=(("rewriteBatchedStatements", "true"), ("useCursorFetch", "true")),
    ),
    "postgresql": Dialect(
        text="TEXT", key_text="VARCHAR({})", rename="ALTER TABLE {} RENAME TO {}"
    ),
    "derby": Dialect(
        text="CLOB",
        key_text="VARCHAR({})",
        rename="RENAME TABLE {} TO {}",
        units_per_character=2,
        ignores_trailing_spaces=True,
        takes_null=False,
    ),
}


def key_hash(key_column: str) -> Column:
    return pmod(F.hash(key_column), lit(N_HASH_BUCKETS))


class Database:
    """JDBC access to the database tables whose names start with ``prefix``.

    The connection is configured by Spark's JDBC options. ``numPartitions`` limits the connections per table.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], prefix: str = ""
    ):
        self.spark = spark
        self.prefix = prefix
        dialect_name = options["url"].split(":")[1]
        if dialect_name not in DIALECTS:
            raise DatabaseNotConfigured(
                f"unsupported database {dialect_name!r}; choose one of {', '.join(DIALECTS)}"
            )
        self.dialect = DIALECTS[dialect_name]
        self.options = {**DEFAULT_OPTIONS, **dict(self.dialect.options), **options}

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Open a connection through Spark's connection factory, so that the same options and JARs apply."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap({**self.options, "dbtable": "unused"})
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.options["url"])
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def aside(self, purpose: str) -> Database:
        """Return a handle to the same database with a unique table name prefix."""
        isolated_db = copy(self)
        isolated_db.prefix = f"{purpose}_{uuid.uuid4().hex[:12]}_"
        return isolated_db

    def table(self, name: str) -> str:
        """Return the prefixed, quoted table name for use in SQL."""
        return self.dialect.name(self.prefix + name)

    def execute(self, statements: Iterable[str]) -> None:
        """Execute statements in a single transaction, where the database supports transactions for them."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                statement = connection.createStatement()
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def has_table(self, name: str) -> bool:
        name = self.prefix + name
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
            return False

    def count(self, name: str) -> int:
        """Count a table's committed rows in the database, using a new connection."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {self.table(name)}"
            )
            result_set.next()
            n_rows = result_set.getLong(1)
            result_set.close()
            return n_rows

    def fill(self, name: str, df: DataFrame) -> None:
        """Insert a materialized DataFrame into an empty table exactly once, or raise ``DatabaseWriteError``.

        Each task is one transaction, but a task that commits just before its executor is lost is retried, and
        then duplicates its rows or violates a key constraint. In either case the table is cleared and reloaded.
        """
        table = self.table(name)
        expected_count = df.count()
        hashed_df = df.withColumn(KEY_HASH, key_hash(df.columns[0]))
        last_error: Exception | None = None
        for attempt in range(MAX_WRITE_ATTEMPTS):
            try:
                if attempt:
                    self.execute([f"DELETE FROM {table}"])
                self._insert(table, hashed_df)
                actual_count = self.count(name)
                if actual_count == expected_count:
                    return
                last_error = ValueError(
                    f"found {actual_count} rows instead of {expected_count}"
                )
            except (Py4JJavaError, PySparkException) as error:
                last_error = error
            log.warning("attempt %d to fill %s failed", attempt + 1, name)
        raise DatabaseWriteError(f"could not fill table {name}") from last_error

    def read(
        self, name: str, schema: str, key_hashes: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the columns in ``schema`` from a table over parallel connections. Filters are pushed down.

        Reads of tables written by this class are partitioned on the hash column and limited to ``key_hashes``, if
        given. Any other table is read in full, partitioned on its first integer column if it has one.
        """
        table = self.table(name)
        projection = [
            col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
        ]
        reader = self.spark.read.format("jdbc").options(**self.options, dbtable=table)
        int_columns = [
            field.name
            for field in reader.load().schema
            if isinstance(field.dataType, IntegralType)
        ]
        if KEY_HASH in int_columns and key_hashes is not None:
            return self._look_up(table, key_hashes).select(*projection)
        if KEY_HASH in int_columns:
            reader = reader.options(
                partitionColumn=KEY_HASH, lowerBound=0, upperBound=N_HASH_BUCKETS
            )
        elif int_columns:
            column = self.dialect.name(int_columns[0])
            low, high = self._first(
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
            )
            reader = reader.options(
                partitionColumn=int_columns[0],
                lowerBound=low or 0,
                upperBound=high or 0,
            )
        return reader.load().select(*projection)

    def _look_up(self, table: str, key_hashes: Sequence[int]) -> DataFrame:
        values = [f"{value:d}" for value in sorted(set(key_hashes))]
        predicates = [
            f"{self.dialect.name(KEY_HASH)} IN ({', '.join(values[start : start + HASHES_PER_QUERY])})"
            for start in range(0, len(values), HASHES_PER_QUERY)
        ]
        url = self.options["url"]
        n_connections = int(self.options["numPartitions"])
        df = self.spark.read.jdbc(
            url, table, predicates=predicates or ["1 = 0"], properties=self.options
        )
        return df.coalesce(n_connections)

    def _insert(self, table: str, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(
            "append"
        ).save()

    def _first(self, query: str) -> tuple:
        return tuple(
            self.spark.read.format("jdbc")
            .options(**self.options, query=query)
            .load()
            .first()
        )


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options from the session's ``spark.catalogkit.jdbc.*`` settings."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in settings
        if key.startswith(SETTINGS_PREFIX)
    }


def get_configured_database(spark: SparkSession) -> Database:
    options = get_jdbc_options(spark)
    if "url" not in options:
        raise DatabaseNotConfigured(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    return Database(spark, options)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded Derby database in local mode.

    The Derby database is in-memory, opens no port and is visible only to this process, so a cluster cannot use it.
    """
    if "url" in get_jdbc_options(spark) or not is_local(spark):
        yield get_configured_database(spark)
        return
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:catalog-{uuid.uuid4().hex}"
    database = Database(spark, {"url": f"{url};create=true"})
    database.execute([])
    try:
        yield database
    finally:
        try:
            Database(spark, {"url": f"{url};drop=true"}).execute([])
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DERBY_DROPPED_SQLSTATE:
                raise
