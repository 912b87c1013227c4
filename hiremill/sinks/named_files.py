"""Writers for UTF-8 text files with exact names, for tools that cannot read a directory of part files.

Each small file is streamed by a single task; a large file is written in parts by many tasks. Every file
atomically replaces any existing file of the same name, so task retries are safe and other files are untouched.
"""

import math
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import nullcontext, suppress
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import register_pickle_by_value, temporary_table
from hiremill.frames import create_small_df
from hiremill.sinks.large_files import write_large_files
from hiremill.task_files import is_accessible_from_tasks, resolve_filesystem

register_pickle_by_value(__name__)

# Approximate bytes of one file that a task sorts, and the per-line overhead in that sort.
PIECE_BYTES_SETTING = "spark.hiremill.bytesPerPiece"
PIECE_BYTES = 64 << 20
_LINE_OVERHEAD = 100


def write_files(
    lines: DataFrame, root: str, large_file_sizes: Mapping[str, int] | None = None
) -> None:
    """Write each ``line`` and a line feed to its ``path`` under ``root``, ordered by ``place``.

    Callers that already know the sizes can pass ``large_file_sizes``, which maps each path that satisfies
    ``is_large_file`` to its ``estimate_file_size``.
    """
    _write_by_size(lines, root, large_file_sizes, as_arrays=False)


def write_json_arrays(
    items: DataFrame, root: str, large_file_sizes: Mapping[str, int] | None = None
) -> None:
    """Like ``write_files``, but each ``line`` is a JSON value and each file is written as a JSON array."""
    unique_sort_key = F.struct("place", F.monotonically_increasing_id().alias("tie"))
    _write_by_size(
        items.withColumn("place", unique_sort_key),
        root,
        large_file_sizes,
        as_arrays=True,
    )


def write_small_files(lines: DataFrame, root: str) -> None:
    """Like ``write_files``, but skip size estimation because each file is known to fit in one task."""
    _write(_repartition_by_path(lines), root)


def estimate_file_size() -> Column:
    """Return an aggregate expression estimating the bytes needed to sort a file's lines."""
    return F.sum(F.octet_length("line") + _LINE_OVERHEAD)


def is_large_file(spark: SparkSession, size_column: str) -> Column:
    """Return whether the ``estimate_file_size`` value in ``size_column`` requires a multipart write."""
    return F.col(size_column) > _get_part_bytes(spark)


def _get_part_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(PIECE_BYTES)))


def _write_by_size(
    lines: DataFrame,
    root: str,
    large_file_sizes: Mapping[str, int] | None,
    as_arrays: bool,
) -> None:
    spark = lines.sparkSession
    lines = lines.select("path", "place", "line")
    part_bytes = _get_part_bytes(spark)
    # If all files are known to be small, the lines are scanned only once and need no temporary table.
    with (
        nullcontext(lines) if large_file_sizes == {} else temporary_table(lines)
    ) as source_lines:
        if large_file_sizes is None:
            sizes = source_lines.groupBy("path").agg(estimate_file_size().alias("size"))
            large_file_sizes = dict(
                sizes.filter(is_large_file(spark, "size")).collect()
            )
        large_file_ids = F.broadcast(
            create_small_df(
                spark, list(enumerate(large_file_sizes)), "file int, path string"
            )
        )
        small_files_df, large_files_df = _repartition_by_path(
            source_lines.join(large_file_ids, "path", "left_anti")
        ), source_lines.join(large_file_ids, "path")
        if as_arrays:
            small_files_df, large_files_df = _format_small_json_arrays(
                small_files_df
            ), _format_large_json_arrays(large_files_df)
        _write(small_files_df, root)
        if large_file_sizes:
            n_parts = max(
                math.ceil(sum(large_file_sizes.values()) / part_bytes),
                spark.sparkContext.defaultParallelism,
            )
            write_large_files(large_files_df, list(large_file_sizes), root, n_parts)


def _format_small_json_arrays(partitioned_lines: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("path").orderBy("place")
    return _add_json_array_delimiters(
        partitioned_lines,
        F.lag("path").over(file_window).isNull(),
        F.lead("path").over(file_window).isNull(),
    )


def _format_large_json_arrays(items: DataFrame) -> DataFrame:
    bounds = items.groupBy("file").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    sort_key = F.col("place")
    return _add_json_array_delimiters(
        items.join(F.broadcast(bounds), "file"),
        sort_key == F.col("first"),
        sort_key == F.col("last"),
    )


def _add_json_array_delimiters(
    items: DataFrame, is_first: Column, is_last: Column
) -> DataFrame:
    prefix = F.when(is_first, "[\n").otherwise("")
    suffix = F.when(is_last, "\n]").otherwise(",")
    return items.withColumn("line", F.concat(prefix, "line", suffix))


def _repartition_by_path(lines: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing by size, which ignores the cost of opening files.
    return lines.repartition(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )


def _write(partitioned_lines: DataFrame, root: str) -> None:
    spark = partitioned_lines.sparkSession
    sorted_lines = partitioned_lines.sortWithinPartitions("path", "place")
    if is_accessible_from_tasks(uri := storage.qualify_path(spark, root)):
        written_paths = sorted_lines.select("path", "line").mapInArrow(
            partial(_write_partition_files, uri=uri), "path string"
        )
        return written_paths.write.format("noop").mode("append").save()
    # Fall back to Spark's writer: stage one partition directory per file, then move each file to its final path.
    with storage.temporary_folder(spark, "_drafts", parent=root) as staging_dir:
        hex_path_df = partitioned_lines.withColumn(
            "path", F.hex("path")
        ).sortWithinPartitions("path", "place")
        hex_path_df.select("path", "line").write.option(
            "maxRecordsPerFile", 0
        ).partitionBy("path").text(staging_dir)
        for partition_dir in storage.list_names(spark, staging_dir):
            if partition_dir.startswith("path="):
                (part_file,) = (
                    name
                    for name in storage.list_names(
                        spark, f"{staging_dir}/{partition_dir}"
                    )
                    if name.startswith("part")
                )
                path = bytes.fromhex(partition_dir.removeprefix("path=")).decode()
                storage.move_or_overwrite(
                    spark,
                    f"{staging_dir}/{partition_dir}/{part_file}",
                    f"{root}/{path}",
                )


def _write_partition_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(uri)
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["line"].to_pylist())
    )
    for path, file_rows in groupby(rows, key=lambda row: row[0]):
        _replace_file(
            file_system,
            f"{root}/{path}",
            (f"{line}\n".encode() for _, line in file_rows),
        )
        yield pa.record_batch({"path": [path]})


def _replace_file(
    file_system: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
