"""Append a batch to a relational database table atomically and idempotently.

Spark's JDBC writer commits per task, so a failed job leaves a partial batch and a retried task can
write duplicate rows. The executors therefore write to a temporary load table, and a single
transaction then copies its rows into the target and records the batch as appended.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.database import Database

# Control table that records the ids of batches already appended.
BATCH_LOG_TABLE = "appended_batches"


def append_once(database: Database, table: str, df: DataFrame, batch_id: str) -> bool:
    """Append a batch to an existing table and return True, or False if it was already appended.

    If the database rejects a row, or a concurrent run appends the batch first, this raises and
    leaves the table unchanged.
    """
    with _connect(df.sparkSession, database) as connection:
        if _was_appended(connection, batch_id):
            return False
        load_table = f"loading_{uuid4().hex}"
        columns = ", ".join(map(database.quoted, df.columns))
        try:
            writer = df.write.option("numPartitions", database.pieces)
            writer.jdbc(database.url, load_table, properties=dict(database.properties))
            _execute_update(
                connection, f"INSERT INTO {BATCH_LOG_TABLE} VALUES (?)", batch_id
            )
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {load_table}"
            )
            if _execute_update(connection, insert_sql) != df.count():
                raise RuntimeError(
                    f"a retried task repeated rows of {batch_id}; run the job again"
                )
            connection.commit()
        finally:
            connection.rollback()
            # The load table does not exist if the write failed before creating it.
            with suppress(Py4JJavaError):
                _execute_update(connection, f"DROP TABLE {load_table}")
                connection.commit()
    return True


@contextmanager
def _connect(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    properties = spark._jvm.java.util.Properties()
    properties.update(database.properties)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as conn:
        conn.setAutoCommit(False)
        try:
            yield conn
        finally:
            conn.rollback()


def _was_appended(connection: JavaObject, batch_id: str) -> bool:
    # Not every database supports CREATE TABLE IF NOT EXISTS. Other errors surface in the SELECT.
    with suppress(Py4JJavaError):
        _execute_update(
            connection,
            f"CREATE TABLE {BATCH_LOG_TABLE} (batch_id VARCHAR(200) PRIMARY KEY)",
        )
        connection.commit()
    connection.rollback()
    sql = f"SELECT 1 FROM {BATCH_LOG_TABLE} WHERE batch_id = ?"
    with closing(connection.prepareStatement(sql)) as query:
        query.setString(1, batch_id)
        found = query.executeQuery().next()
    connection.commit()
    return found


def _execute_update(connection: JavaObject, sql: str, *params: str) -> int:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, param in enumerate(params, start=1):
            statement.setString(position, param)
        return statement.executeUpdate()
