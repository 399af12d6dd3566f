"""JDBC-backed storage for the reminders table.

Executors read in parallel and load changes into staging tables. A single database transaction
then applies the staged changes, so each commit is atomic for readers.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    reflect,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructField, TimestampType

from tallyhouse.runtime import is_local_mode
from tallyhouse.schemas import REMINDERS

# Spark config entries under this prefix, such as `user` and `password`, become connection properties.
SETTINGS_PREFIX = "spark.tallyhouse.jdbc."

_TIMESTAMP_COLUMNS = [
    field.name for field in REMINDERS if field.dataType == TimestampType()
]
_COLUMNS = ", ".join(f'"{name}"' for name in REMINDERS.fieldNames())
_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Dialect:
    """Lossless SQL column types. Without a timezone-aware type, timestamps are stored as epoch microseconds."""

    text: str
    instant: str | None

    def type_of(self, field: StructField) -> str:
        spark_type = field.dataType.simpleString()
        return {"string": self.text, "timestamp": self.instant or "BIGINT"}.get(
            spark_type, spark_type.upper()
        )


DIALECTS = {
    "jdbc:postgresql:": Dialect("TEXT", "TIMESTAMP WITH TIME ZONE"),
    "jdbc:derby:": Dialect("CLOB", None),
}


class ReminderDatabase:
    """Client for the `reminders` table that also tracks applied calls and the highest assigned id.

    The constructor validates the connection. At most `connections` tasks access the database concurrently.
    """

    def __init__(self, spark: SparkSession, url: str, connections: int = 8):
        self.spark = spark
        self._url = url
        self._connections = connections
        self._dialect = next(
            (dialect for prefix, dialect in DIALECTS.items() if url.startswith(prefix)),
            None,
        )
        if self._dialect is None:
            raise ValueError(
                f"The database address must start with one of {sorted(DIALECTS)}."
            )
        self._properties = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        try:
            self._connect().close()
        except Py4JJavaError as error:
            raise ConnectionError(
                f"Cannot reach the reminder database: {error.java_exception.getMessage()}"
            ) from None

    def create_if_absent(self, reminders: DataFrame) -> None:
        """Atomically create the table and seed it with `reminders`, unless it already exists."""
        if not self._has_table("reminders"):
            column_defs = ", ".join(
                self._column(field) + ("" if field.nullable else " NOT NULL")
                for field in REMINDERS
            )
            with (
                self._staged(reminders, "id") as staging_table,
                self._transaction() as stmt,
            ):
                stmt.executeUpdate(
                    f'CREATE TABLE reminders ({column_defs}, PRIMARY KEY ("id"))'
                )
                stmt.executeUpdate(
                    f"INSERT INTO reminders ({_COLUMNS}) SELECT {_COLUMNS} FROM {staging_table}"
                )
        if not self._has_table("reminder_sync"):
            with self._transaction() as stmt:
                stmt.executeUpdate(
                    'CREATE TABLE reminder_calls ("seq" BIGINT NOT NULL PRIMARY KEY)'
                )
                stmt.executeUpdate(
                    'CREATE TABLE reminder_sync ("commits" BIGINT NOT NULL, "last_id" BIGINT)'
                )
                stmt.executeUpdate("INSERT INTO reminder_sync VALUES (0, NULL)")

    def read(self) -> DataFrame:
        """Read the reminders table, cast to its declared schema."""
        df = self._scan("reminders", "id")
        if self._dialect.instant is None:
            df = df.withColumns(
                {name: timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
            )
        return df.select(*(col(field.name).cast(field.dataType) for field in REMINDERS))

    def applied_calls(self) -> DataFrame:
        """Return the `seq` of every committed call."""
        return self._scan("reminder_calls", "seq")

    def state(self) -> tuple[int, int]:
        """Return the commit count and the highest id ever assigned, including deleted ids."""
        commits, last_assigned_id = self._first_row(
            'SELECT "commits", "last_id" FROM reminder_sync'
        )
        (max_stored_id,) = self._first_row('SELECT MAX("id") FROM reminders')
        return commits, max(
            (value for value in (last_assigned_id, max_stored_id) if value is not None),
            default=0,
        )

    def commit(
        self,
        rows: DataFrame,
        removed: DataFrame,
        calls: DataFrame,
        last_id: int,
        expected_commits: int,
    ) -> None:
        """Atomically upsert `rows`, delete the `removed` ids and record `calls`. Raise on a concurrent commit."""
        changes_df = rows.unionByName(removed.select("id"), allowMissingColumns=True)
        with (
            self._staged(changes_df, "id") as staged_changes,
            self._staged(calls.select("seq").distinct(), "seq") as staged_calls,
            self._transaction() as stmt,
        ):
            update_sync_sql = f'UPDATE reminder_sync SET "commits" = "commits" + 1, "last_id" = {last_id:d}'
            if not stmt.executeUpdate(
                f'{update_sync_sql} WHERE "commits" = {expected_commits:d}'
            ):
                raise RuntimeError(
                    "Another job changed the reminder database in the meantime; nothing was committed."
                )
            stmt.executeUpdate(
                f'DELETE FROM reminders WHERE "id" IN (SELECT "id" FROM {staged_changes})'
            )
            stmt.executeUpdate(
                f'INSERT INTO reminders ({_COLUMNS}) SELECT {_COLUMNS} FROM {staged_changes} WHERE "chat_id" IS NOT NULL'
            )
            stmt.executeUpdate(
                f'INSERT INTO reminder_calls SELECT "seq" FROM {staged_calls}'
            )

    def _column(self, field: StructField) -> str:
        return f'"{field.name}" {self._dialect.type_of(field)}'

    def _scan(self, table: str, key: str) -> DataFrame:
        reader = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        return reader.jdbc(
            self._url,
            table,
            predicates=self._even_ranges(table, key),
            properties=self._properties,
        )

    def _even_ranges(self, table: str, key: str) -> list[str]:
        """Build predicates for evenly sized JDBC partitions, one per connection, in one pass over the key's index."""
        (row_count,) = self._first_row(f"SELECT COUNT(*) FROM {table}")
        partition_size = math.ceil(row_count / self._connections)
        predicates = []
        lower_predicate = "1 = 1"
        for _ in range(partition_size, row_count, partition_size or 1):
            offset_clause = f'ORDER BY "{key}" OFFSET {partition_size - 1} ROWS FETCH FIRST ROW ONLY'
            (upper_bound,) = self._first_row(
                f'SELECT "{key}" FROM {table} WHERE {lower_predicate} {offset_clause}'
            )
            predicates.append(f'{lower_predicate} AND "{key}" <= {upper_bound:d}')
            lower_predicate = f'"{key}" > {upper_bound:d}'
        return [*predicates, lower_predicate]

    @contextmanager
    def _staged(self, rows: DataFrame, key: str) -> Iterator[str]:
        """Load `rows` into a staging table, yield its name and drop it on exit.

        A retried task inserts its rows again. Each row gets a random `attempt` value, which is
        used to deduplicate the table before it is yielded.
        """
        table = f"reminder_stage_{uuid.uuid4().hex}"
        column_defs = ", ".join(self._column(field) for field in rows.schema)
        if self._dialect.instant is None:
            rows = rows.withColumns(
                {
                    name: unix_micros(name)
                    for name in _TIMESTAMP_COLUMNS
                    if name in rows.columns
                }
            )
        with self._transaction() as stmt:
            stmt.executeUpdate(
                f'CREATE TABLE {table} ({column_defs}, "attempt" BIGINT)'
            )
        try:
            attempt = xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID")))
            writer = (
                rows.repartition(self._connections, key)
                .withColumn("attempt", attempt)
                .write
            )
            writer.option("batchsize", _JDBC_BATCH_SIZE).jdbc(
                self._url, table, "append", self._properties
            )
            self._drop_copies(table, key)
            yield table
        finally:
            with self._transaction() as stmt:
                stmt.executeUpdate(f"DROP TABLE {table}")

    def _drop_copies(self, table: str, key: str) -> None:
        row_count, distinct_count = self._first_row(
            f'SELECT COUNT(*), COUNT(DISTINCT "{key}") FROM {table}'
        )
        with self._transaction() as stmt:
            stmt.executeUpdate(f'CREATE INDEX {table}_key ON {table} ("{key}")')
            if row_count > distinct_count:
                is_duplicate = f'twin."{key}" = {table}."{key}" AND twin."attempt" < {table}."attempt"'
                stmt.executeUpdate(
                    f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {table} twin WHERE {is_duplicate})"
                )

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self._url, properties)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _first_row(self, query: str) -> list:
        with self._transaction() as stmt:
            result = stmt.executeQuery(query)
            result.next()
            return [
                result.getObject(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _has_table(self, table: str) -> bool:
        with self._transaction() as stmt:
            connection = stmt.getConnection()
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of a temporary in-memory Derby database and drop it on exit.

    Requires local mode: the database opens no port, so only the driver's JVM can reach it.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "Executors cannot reach an in-process database; give the address of a shared one."
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:reminders{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
