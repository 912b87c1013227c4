"""Recursively load a folder's files into a DataFrame, listing and reading them on the executors.

The tree is listed breadth-first, with each level's folders distributed across tasks. File content is
read lazily: only when the query plan needs it, and after filters on path and modification time.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import materialize_and_count, register_pickle_by_value
from hiremill.frames import create_small_df
from hiremill.task_files import is_accessible_from_tasks, resolve_filesystem

register_pickle_by_value(__name__)

_ENTRIES_PER_BATCH = 10_000


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's relative ``path``, ``modified_at``, ``length`` and ``content``, including empty files.

    Names starting with a dot or an underscore are skipped, consistent with Spark's readers.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = storage.qualify_path(spark, folder)
    if not is_accessible_from_tasks(uri):
        return _read_with_spark(spark, folder, uri)
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _list_files(spark, uri, n_tasks)
        .repartition(n_tasks, "path")
        .withColumn("content", _content("path", uri))
    )


def _list_files(spark: SparkSession, uri: str, n_tasks: int) -> DataFrame:
    folders_df = create_small_df(spark, [("",)], "path string")
    n_folders = 1
    files_by_level = []
    while n_folders:
        listing_df = folders_df.mapInArrow(
            partial(_list_entries, uri=uri), "path string, millis bigint, length bigint"
        )
        entries_df, n_folders = materialize_and_count(listing_df, F.isnull("length"))
        files_by_level.append(entries_df.filter("length IS NOT NULL"))
        folders_df = (
            entries_df.filter("length IS NULL")
            .select("path")
            .repartition(min(n_folders or 1, n_tasks), "path")
        )
    return reduce(DataFrame.union, files_by_level).select(
        "path", F.timestamp_millis("millis").alias("modified_at"), "length"
    )


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """List the immediate children of each folder. Subfolders have a null ``length``."""
    file_system, root = resolve_filesystem(uri)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        listing = file_system.get_file_info(fs.FileSelector(f"{root}/{folder}"))
        files_and_dirs = (
            entry
            for entry in listing
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )
        for entries in batched(
            (entry for entry in files_and_dirs if entry.base_name[0] not in "._"),
            _ENTRIES_PER_BATCH,
        ):
            yield pa.record_batch(
                {
                    "path": [
                        f"{folder}/{entry.base_name}".removeprefix("/")
                        for entry in entries
                    ],
                    "millis": [(entry.mtime_ns or 0) // 1_000_000 for entry in entries],
                    "length": pa.array(
                        [entry.size if entry.is_file else None for entry in entries],
                        pa.int64(),
                    ),
                }
            )


def _content(path_column: str, uri: str) -> Column:
    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = resolve_filesystem(uri)
        for relative_path in (path for batch in batches for path in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{relative_path}") as file:
                yield pa.array([file.read()], pa.binary())

    return read_files(path_column)


def _read_with_spark(spark: SparkSession, folder: str, uri: str) -> DataFrame:
    """Fall back to Spark's reader for file systems that tasks cannot open. It skips empty files, so add those separately."""
    binary_files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    empty_files_df = create_small_df(
        spark, list(storage.empty_files(spark, folder)), "path string, millis bigint"
    )
    files_df = binary_files_df.select(
        F.substr("path", F.lit(len(uri) + 2)), "modificationTime", "length", "content"
    ).union(
        empty_files_df.select(
            "path", F.timestamp_millis("millis"), F.lit(0), F.lit(b"")
        )
    )
    return files_df.toDF("path", "modified_at", "length", "content")
