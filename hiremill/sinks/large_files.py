"""Writer for text files that are too large to sort in a single task.

Lines are range-partitioned, and each task sorts one range and writes it as a part file. The parts are then
concatenated through a small buffer. On a local or mounted disk, one task per part writes at its own offset. Other
file systems allow only one writer per file: a task if executors can access the file system, otherwise the driver.
"""

import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hiremill import storage
from hiremill.execution import register_pickle_by_value
from hiremill.frames import create_small_df
from hiremill.task_files import is_accessible_from_tasks, resolve_filesystem

register_pickle_by_value(__name__)

_MERGED_FILE_NAME = "whole"


def write_large_files(
    lines: DataFrame, paths: Sequence[str], root: str, n_parts: int
) -> None:
    """Write each ``line`` and a line feed to ``paths[file]`` under ``root``, ordered by ``place``.

    ``lines`` is scanned twice, so it should be materialized.
    """
    spark = lines.sparkSession
    sorted_lines = lines.repartitionByRange(
        n_parts, "file", "place"
    ).sortWithinPartitions("file", "place")
    with storage.temporary_folder(spark, "_drafts", parent=root) as staging_dir:
        writer = (
            sorted_lines.select("file", "line")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file")
        )
        writer.text(staging_dir, compression="none")
        partition_dirs = [f"file={index}" for index in range(len(paths))]
        part_files = {
            partition_dir: _list_part_files(spark, f"{staging_dir}/{partition_dir}")
            for partition_dir in partition_dirs
        }
        if is_accessible_from_tasks(uri := storage.qualify_path(spark, staging_dir)):
            _concatenate_parts(spark, uri, part_files)
            (file_system, source), (_, target) = resolve_filesystem(
                uri
            ), resolve_filesystem(storage.qualify_path(spark, root))
            for partition_dir, path in zip(partition_dirs, paths):
                file_system.create_dir(f"{target}/{path}".rpartition("/")[0])
                file_system.move(
                    f"{source}/{partition_dir}/{_MERGED_FILE_NAME}", f"{target}/{path}"
                )
        else:
            for partition_dir, path in zip(partition_dirs, paths):
                merged_path = f"{staging_dir}/{partition_dir}/{_MERGED_FILE_NAME}"
                storage.concatenate_files(
                    spark,
                    [
                        f"{staging_dir}/{partition_dir}/{name}"
                        for name in part_files[partition_dir]
                    ],
                    merged_path,
                )
                storage.move_or_overwrite(spark, merged_path, f"{root}/{path}")


def _list_part_files(spark: SparkSession, directory: str) -> list[str]:
    """List part files in range order, using the partition index that Spark puts in each file name."""
    names = (
        name
        for name in storage.list_names(spark, directory)
        if name.startswith("part-")
    )
    return sorted(names, key=lambda name: int(name.split("-")[1]))


def _concatenate_parts(
    spark: SparkSession, uri: str, part_files: dict[str, list[str]]
) -> None:
    """Concatenate each directory's part files into a merged file in the same directory."""
    (file_system, staging_dir), copy_specs = resolve_filesystem(uri), []
    for partition_dir, names in part_files.items():
        if isinstance(file_system, fs.LocalFileSystem):
            file_system.open_output_stream(
                f"{staging_dir}/{partition_dir}/{_MERGED_FILE_NAME}"
            ).close()
            sizes = (
                file_system.get_file_info(f"{staging_dir}/{partition_dir}/{name}").size
                for name in names
            )
            copy_specs += [
                (partition_dir, [name], offset)
                for name, offset in zip(names, accumulate(sizes, initial=0))
            ]
        else:
            copy_specs.append((partition_dir, names, 0))
    tasks = create_small_df(
        spark, copy_specs, "folder string, names array<string>, offset bigint"
    ).repartition(len(copy_specs))
    tasks.mapInArrow(partial(_copy_parts, uri=uri), "folder string").write.format(
        "noop"
    ).mode("append").save()


def _copy_parts(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Copy part files into the merged file. Idempotent: a retry writes the same bytes at the same offset."""
    file_system, staging_dir = resolve_filesystem(uri)
    for copy_spec in (row for batch in batches for row in batch.to_pylist()):
        partition_path = f"{staging_dir}/{copy_spec['folder']}"
        with _open_at_offset(
            file_system, f"{partition_path}/{_MERGED_FILE_NAME}", copy_spec["offset"]
        ) as merged_file:
            for name in copy_spec["names"]:
                with file_system.open_input_stream(
                    f"{partition_path}/{name}"
                ) as part_file:
                    shutil.copyfileobj(part_file, merged_file, 1 << 20)
        yield pa.record_batch({"folder": [partition_path]})


@contextmanager
def _open_at_offset(
    file_system: fs.FileSystem, path: str, offset: int
) -> Iterator[BinaryIO]:
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        open(path, "r+b") if is_local else file_system.open_output_stream(path)
    ) as stream:
        if is_local:
            stream.seek(offset)
        yield stream
