"""Readers and writers for partitioned CSV and JSON Lines that round-trip text unchanged."""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.frames import create_empty_df
from hiremill.sinks.buckets import PARTITION_COLUMNS

_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
# By default the writer trims cells, and the reader corrupts cells that contain both a quote and a NUL.
_VERBATIM_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_VERBATIM_READ_OPTIONS = {"multiLine": "true", "charToEscapeQuoteEscaping": '"'}
# Multiline CSV files are not splittable, so cap their size.
CSV_RECORDS_PER_FILE = 250_000

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def partitioned_writer(
    rows: DataFrame, folders: Sequence[str], append: bool = False
) -> DataFrameWriter:
    """Return a writer partitioned by the ``folders`` columns that appends or uses dynamic partition overwrite."""
    writer = rows.write.partitionBy(*folders)
    return (
        writer.mode("append")
        if append
        else writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    )


def overwrite_partitions(
    rows: DataFrame,
    columns: Sequence[str],
    folders: Collection[tuple],
    write_fn: Callable[[DataFrameWriter, str], None],
    path: str,
) -> None:
    """Overwrite the partitions present in ``rows``, and clear any partition in ``folders`` that receives no rows."""
    write_fn(partitioned_writer(rows, columns), path)
    for values in folders and set(folders) - collect_partition_values(rows, columns):
        write_fn(
            rows.drop(*columns).limit(0).write.mode("overwrite"),
            _partition_path(path, columns, values),
        )


def collect_partition_values(rows: DataFrame, columns: Sequence[str]) -> set[tuple]:
    """Collect the distinct values of the partition ``columns`` in ``rows``."""
    return set(map(tuple, rows.select(*columns).distinct().collect()))


def _partition_path(path: str, columns: Sequence[str], values: tuple) -> str:
    return "/".join(
        [path, *(f"{column}={value}" for column, value in zip(columns, values))]
    )


class RedoLog:
    """Write-ahead log for a ``rewrite`` of partitions that hold the only copy of their rows.

    Spark overwrites a partition by deleting it and then moving the new one in, so a crash in between would
    lose data. The new content is therefore logged first and retained until the next rewrite.
    """

    def __init__(
        self, spark: SparkSession, root: str, rewrite: Callable[[DataFrame], None]
    ):
        self.spark = spark
        self.rewrite = rewrite
        self._path = f"{root}/_redo"
        self._content = f"{self._path}/rewrite=last"

    def run(self, rows: DataFrame) -> None:
        partitioned_writer(
            rows.withColumn("rewrite", F.lit("last")), ["rewrite"]
        ).parquet(self._path)
        self.finish()

    def finish(self) -> None:
        """Apply the logged rewrite if it is still pending. Call this before any other write to the partitions."""
        done_marker = f"{self._content}/_done"
        if storage.exists(self.spark, self._content) and not storage.exists(
            self.spark, done_marker
        ):
            self.rewrite(self.spark.read.parquet(self._content))
            storage.create_text(self.spark, done_marker, "")


def write_csv(writer: DataFrameWriter, path: str) -> None:
    """Write UTF-8 CSV with one header per file. Nulls and empty strings both become empty cells."""
    writer.options(
        **_CSV_DIALECT,
        **_VERBATIM_WRITE_OPTIONS,
        maxRecordsPerFile=CSV_RECORDS_PER_FILE,
    ).csv(path)


def write_json(writer: DataFrameWriter, path: str) -> None:
    """Write UTF-8 JSON Lines, keeping null fields so that every record has every key."""
    writer.options(**JSON_OPTIONS).json(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, **_VERBATIM_READ_OPTIONS)
        .csv(path)
    )


def read_json(
    spark: SparkSession, path: str, schema: str, folders: Iterable[tuple] | None = None
) -> DataFrame:
    """Read ``write_json`` output through ``read_partitions``. A malformed line fails the read."""
    return read_partitions(spark, "json", path, schema, folders)


def read_partitions(
    spark: SparkSession,
    file_format: str,
    path: str,
    schema: str,
    folders: Iterable[tuple] | None,
) -> DataFrame:
    """Read the files under ``path``, or return an empty DataFrame if nothing has been written yet.

    If ``folders`` is given, as ``(day,)`` or ``(day, bucket)`` tuples, only those partitions are listed and read.
    """
    requested_paths = (
        [path]
        if folders is None
        else [_partition_path(path, PARTITION_COLUMNS, values) for values in folders]
    )
    if existing_paths := [
        candidate for candidate in requested_paths if storage.exists(spark, candidate)
    ]:
        return (
            spark.read.schema(schema)
            .options(mode="FAILFAST", basePath=path)
            .load(existing_paths, file_format)
        )
    return create_empty_df(spark, schema)


def days_to_partitions(days: Iterable[date] | None) -> list[tuple] | None:
    return None if days is None else [(day,) for day in days]
