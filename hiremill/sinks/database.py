"""JDBC sink for serving tables.

Spark's JDBC writer commits one partition at a time and fails the job on the first bad row, so executors
only write to a staging table without constraints. A single transaction then deletes the old rows and inserts
the new ones inside the database. An interruption or a task retry therefore never changes a serving table.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from hiremill.execution import materialize
from hiremill.frames import create_small_df
from hiremill.operators.ordering import with_row_numbers
from hiremill.sinks.batch_writer import BatchWriter
from hiremill.sinks.serving import conformed

# SQLSTATE classes that indicate a data error: invalid values and constraint, check or trigger violations.
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23", "27", "44", "45", "P0")


@dataclass(frozen=True)
class JdbcTarget:
    """A ``ServingTarget`` that reads and writes over up to ``connections`` concurrent JDBC connections.

    ``options`` are Spark's JDBC options, including credentials; the user must be allowed to create and
    alter tables. ``probe`` is any valid query, used as a health check. Reads are range-partitioned on the
    first ``split_on`` column present in the table.

    ``python_driver`` supplies the ``module`` and ``arguments`` of a ``BatchWriter`` for the same database. When
    it is set, append-only loads skip the staging table and executors commit their batches in parallel.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    probe: str = "SELECT 1 AS probe"
    connections: int = 8
    split_on: Sequence[str] = ("row_id", "workspace_id")
    identifier_quote: str = '"'
    python_driver: Mapping | None = field(default=None, repr=False)

    def check(self) -> None:
        self._reader(query=self.probe).load().first()

    def exists(self, table: str) -> bool:
        try:
            self._reader(dbtable=table).load()
        except (Py4JJavaError, PySparkException):
            # There is no portable "table not found" error, so rule out a connection failure first.
            self.check()
            return False
        return True

    def read(self, table: str) -> DataFrame:
        unpartitioned_df = self._reader(dbtable=table).load()
        partition_column = next(
            (name for name in self.split_on if name in unpartitioned_df.columns), None
        )
        if partition_column is None:
            return unpartitioned_df
        bounds_query = f"SELECT MIN({self._quoted(partition_column)}) AS low, MAX({self._quoted(partition_column)}) AS high FROM {table}"
        low, high = self._reader(query=bounds_query).load().first()
        if low is None:
            return unpartitioned_df
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self._reader(dbtable=table, **partition_options).load()

    def count(self, table: str) -> int:
        return int(
            self._reader(query=f"SELECT COUNT(*) AS n FROM {table}").load().first()[0]
        )

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                _execute_update(connection, statement)

    def append(self, table: str, rows: DataFrame) -> None:
        with self._staged_for(table, rows) as insert_sql:
            self.execute(insert_sql)

    def replace(self, table: str, rows: DataFrame) -> None:
        with self._staged_for(table, rows) as insert_sql:
            self.execute(f"DELETE FROM {table}", insert_sql)

    def load(
        self,
        table: str,
        rows: DataFrame,
        batch_keys: Sequence[str],
        workspaces: DataFrame | None = None,
    ) -> DataFrame:
        if self.python_driver and workspaces is None:
            self.append(table, rows.limit(0))
            writer_options = {
                "connections": self.connections,
                "identifier_quote": self.identifier_quote,
            }
            return BatchWriter(**self.python_driver, **writer_options).load(
                table, rows, batch_keys
            )
        batch_sizes = (
            rows.groupBy(*batch_keys).count().withColumnRenamed("count", "n_rows")
        )
        batches = materialize(
            with_row_numbers(batch_sizes, [], batch_keys, "staged_batch").drop(
                "staged_batch_total"
            )
        )
        batched_rows = rows.join(batches.drop("n_rows"), list(batch_keys))
        with self._staged_for(table, batched_rows) as insert_sql, ExitStack() as stack:
            delete_keys_table = (
                None
                if workspaces is None
                else stack.enter_context(self._staged(workspaces))
            )
            with self._transaction() as connection:
                if delete_keys_table:
                    key_column = self._quoted("workspace_id")
                    _execute_update(
                        connection,
                        f"DELETE FROM {table} WHERE {key_column} IN (SELECT {key_column} FROM {delete_keys_table})",
                    )
                insert_prefix = f"{insert_sql} WHERE {self._quoted('staged_batch')}"
                rejected = list(
                    _insert_batches(connection, insert_prefix, 1, batches.count())
                )
        errors = create_small_df(
            self.spark, rejected, "staged_batch bigint, error string"
        )
        return batches.join(errors, "staged_batch", "left").drop("staged_batch")

    @contextmanager
    def _staged_for(self, table: str, rows: DataFrame) -> Iterator[str]:
        """Stage the rows, add any missing columns to the target table, and yield the INSERT that loads them."""
        if not self.exists(table):
            self._write(table, rows.drop("staged_batch").limit(0))
        target_df = self._reader(dbtable=table).load()
        # Columns missing from the rows fall back to the table's defaults.
        rows = conformed(
            rows, target_df.drop(*set(target_df.columns) - set(rows.columns))
        )
        columns = [name for name in rows.columns if name != "staged_batch"]
        with self._staged(rows) as staging_table:
            column_types = dict(zip(rows.columns, self._column_types(staging_table)))
            new_columns = [name for name in columns if name not in target_df.columns]
            self.execute(
                *(
                    f"ALTER TABLE {table} ADD {self._quoted(name)} {column_types[name]}"
                    for name in new_columns
                )
            )
            if "staged_batch" in rows.columns:
                self.execute(
                    f"CREATE INDEX {staging_table}_batch ON {staging_table} ({self._quoted('staged_batch')})"
                )
            column_list = ", ".join(map(self._quoted, columns))
            yield f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write ``rows`` to a new staging table, verify the row count and yield its name. Drop it on exit."""
        staging_table = f"staged_{uuid.uuid4().hex[:16]}"
        rows = materialize(rows)
        try:
            self._write(staging_table, rows)
            if (actual := self.count(staging_table)) != (expected := rows.count()):
                raise RuntimeError(
                    f"{actual} rows were staged instead of {expected}; nothing was loaded"
                )
            yield staging_table
        finally:
            if self.exists(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _column_types(self, table: str) -> list[str]:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            return [
                metadata.getColumnTypeName(index + 1)
                for index in range(metadata.getColumnCount())
            ]

    def _quoted(self, name: str) -> str:
        quote = self.identifier_quote
        return quote + name.replace(quote, quote * 2) + quote

    def _reader(self, **options) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .options(url=self.url, **options)
        )

    def _write(self, table: str, rows: DataFrame) -> None:
        writer = (
            rows.write.format("jdbc")
            .options(numPartitions=self.connections)
            .options(**self.options)
        )
        writer.options(url=self.url, dbtable=table).save()


def _execute_update(connection, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)


def _insert_batches(
    connection, insert_prefix: str, first: int, last: int
) -> Iterator[tuple[int, str]]:
    """Insert batches ``first`` through ``last`` in order, yielding each rejected batch's number and error.

    The range is inserted with a single statement and bisected only if the database rejects it.
    """
    savepoint = connection.setSavepoint()
    try:
        _execute_update(connection, f"{insert_prefix} BETWEEN {first} AND {last}")
    except Py4JJavaError as error:
        if not (error.java_exception.getSQLState() or "").startswith(
            _DATA_ERROR_SQLSTATE_CLASSES
        ):
            raise
        connection.rollback(savepoint)
        if first == last:
            yield first, error.java_exception.getMessage()
        else:
            middle = (first + last) // 2
            yield from _insert_batches(connection, insert_prefix, first, middle)
            yield from _insert_batches(connection, insert_prefix, middle + 1, last)
