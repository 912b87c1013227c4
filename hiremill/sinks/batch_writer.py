"""Exactly-once batch loading into a database, directly from the executors.

Spark retries a task when its executor is lost, and may run a slow task speculatively. To keep writes
idempotent, each batch's transaction also records the batch in a ledger table, whose primary key lets only
one attempt commit. Later attempts read the first attempt's result from the ledger and write nothing.
"""

import hashlib
import importlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hiremill.execution import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ERROR_LENGTH = 1_000
_RESULTS_PER_BATCH = 1_000
# Placeholder template for each DB-API paramstyle, formatted with the parameter's 1-based position.
_PARAMSTYLE_PLACEHOLDERS = {
    "qmark": "?",
    "format": "%s",
    "pyformat": "%s",
    "numeric": ":{}",
    "named": ":{}",
}


@dataclass(frozen=True)
class BatchWriter:
    """Writes batches over up to ``connections`` concurrent connections, opened with ``module.connect(**arguments)``.

    ``module`` is the name of a DB-API 2.0 package, such as ``psycopg``, that must be installed on every node.
    """

    module: str
    arguments: Mapping[str, Any] = field(repr=False)
    connections: int = 8
    identifier_quote: str = '"'

    def load(self, table: str, rows: DataFrame, batch: Sequence[str]) -> DataFrame:
        """Insert ``rows`` into an existing table, one transaction per batch, skipping rejected batches.

        ``batch`` lists the batch key columns. Returns each batch's key, ``n_rows`` and, if the database raised
        an integrity or data error, ``error``. Any other error fails the task, which Spark then retries.
        """
        ledger = f"ledger_{uuid.uuid4().hex[:16]}"
        schema = rows.select(
            *batch, F.expr("0L AS n_rows"), F.lit(None).cast("string").alias("error")
        ).schema
        write_partition = partial(
            self._send,
            table=table,
            columns=rows.columns,
            ledger=ledger,
            schema=to_arrow_schema(schema),
        )
        partitioned_rows = rows.repartition(
            self.connections, F.xxhash64(*batch)
        ).sortWithinPartitions(*batch)
        self._execute(
            f"CREATE TABLE {ledger} (batch CHAR(64) PRIMARY KEY, error VARCHAR({_MAX_ERROR_LENGTH}))"
        )
        try:
            return materialize(partitioned_rows.mapInArrow(write_partition, schema))
        finally:
            self._execute(f"DROP TABLE {ledger}")

    def _send(
        self,
        record_batches: Iterator[pa.RecordBatch],
        table: str,
        columns: list[str],
        ledger: str,
        schema: pa.Schema,
    ) -> Iterator[pa.RecordBatch]:
        key_indices = [columns.index(name) for name in schema.names[:-2]]
        rows = (
            row
            for chunk in record_batches
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        batches = (
            (key, list(group))
            for key, group in groupby(rows, lambda row: [row[i] for i in key_indices])
        )
        insert_sql = f"INSERT INTO {table} ({', '.join(map(self._quoted, columns))}) VALUES ({self._markers(len(columns))})"
        with closing(self._connect()) as connection:
            results = (
                (
                    *key,
                    len(group),
                    self._settle(connection, ledger, key, insert_sql, group),
                )
                for key, group in batches
            )
            for chunk in batched(results, _RESULTS_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    def _settle(
        self, connection, ledger: str, key: list, insert_sql: str, rows: list[tuple]
    ) -> str | None:
        """Write a batch idempotently and return the error, if any, recorded by the first attempt to commit."""
        ledger_sql = f"INSERT INTO {ledger} VALUES ({self._markers(2)})"
        key_hash = hashlib.sha256(repr(key).encode()).hexdigest()
        error = self._commit(
            connection, (ledger_sql, [(key_hash, None)]), (insert_sql, rows)
        )
        if (
            error is not None
            and self._commit(connection, (ledger_sql, [(key_hash, error)])) is not None
        ):
            with closing(connection.cursor()) as cursor:
                cursor.execute(
                    f"SELECT error FROM {ledger} WHERE batch = {self._markers(1)}",
                    (key_hash,),
                )
                (error,) = cursor.fetchone()
            connection.commit()
        return error

    def _commit(self, connection, *statements: tuple[str, list[tuple]]) -> str | None:
        """Run statements in one transaction. On an integrity or data error, roll back and return the message."""
        dbapi = importlib.import_module(self.module)
        try:
            with closing(connection.cursor()) as cursor:
                for statement, rows in statements:
                    cursor.executemany(statement, rows)
            connection.commit()
        except (dbapi.IntegrityError, dbapi.DataError) as error:
            connection.rollback()
            return str(error)[:_MAX_ERROR_LENGTH]
        return None

    def _execute(self, statement: str) -> None:
        with closing(self._connect()) as connection:
            connection.cursor().execute(statement)
            connection.commit()

    def _connect(self):
        return importlib.import_module(self.module).connect(**self.arguments)

    def _markers(self, count: int) -> str:
        placeholder = _PARAMSTYLE_PLACEHOLDERS[
            importlib.import_module(self.module).paramstyle
        ]
        return ", ".join(placeholder.format(i + 1) for i in range(count))

    def _quoted(self, name: str) -> str:
        quote = self.identifier_quote
        quoted = quote + name.replace(quote, quote * 2) + quote
        return quoted.replace("%", "%%") if "%" in self._markers(1) else quoted
