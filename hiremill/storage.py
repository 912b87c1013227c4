"""File utilities for any Hadoop-compatible file system, and helpers for the shared scratch directory."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def empty_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and modification time (in milliseconds) of each zero-byte file in a folder.

    Names that start with a dot or an underscore are skipped, matching Spark's readers.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if status.isDirectory():
            yield from (
                (f"{name}/{path}", modified_ms)
                for path, modified_ms in empty_files(spark, f"{folder}/{name}")
            )
        elif status.getLen() == 0:
            yield name, status.getModificationTime()


def get_file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isDirectory():
        raise IsADirectoryError(path)
    return status.getLen()


def read_last_byte(spark: SparkSession, path: str) -> bytes:
    """Return the last byte of a file, or empty bytes if the file is empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        stream.seek(max(get_file_size(spark, path) - 1, 0))
        return bytes(stream.readAllBytes())


def move_or_overwrite(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename a file to ``path``, falling back to an overwriting copy if ``path`` exists or the rename fails."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, source_path
    ), _resolve_hadoop_path(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            file_system,
            source,
            file_system,
            target,
            False,
            True,
            spark._jsc.hadoopConfiguration(),
        )


def concatenate_files(
    spark: SparkSession, part_paths: Iterable[str], path: str
) -> None:
    """Concatenate files into a new file on the same file system, streaming through a small buffer."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as output_stream:
        for part_path in part_paths:
            with closing(
                file_system.open(_resolve_hadoop_path(spark, part_path)[1])
            ) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, 1 << 20
                )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


class VersionedJsonStore:
    """Stores a small JSON object as one numbered file per ``version``. Version 0 is ``initial_state``."""

    def __init__(self, spark: SparkSession, folder: str, initial_state: dict):
        self.spark = spark
        self.folder = folder
        self._newest = initial_state | {"version": 0}

    def newest(self) -> dict:
        """Return the latest version. The folder is listed only when the cached version may be stale."""
        cached_version = self._newest["version"]
        if cached_version == 0 or exists(self.spark, self._path(cached_version + 1)):
            if names := [
                name
                for name in list_names(self.spark, self.folder)
                if name.endswith(".json")
            ]:
                self._newest = json.loads(
                    read_text(self.spark, f"{self.folder}/{names[-1]}")
                )
        return self._newest

    def record(self, updated_state: dict) -> None:
        """Commit a modified copy of ``newest()`` as the next version. Fails if another writer committed first."""
        entry = updated_state | {"version": updated_state["version"] + 1}
        create_text(self.spark, self._path(entry["version"]), json.dumps(entry))
        self._newest = entry

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to every executor.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="hiremill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{get_checkpoint_root(spark).rstrip('/')}/hiremill/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` (by default from ``make_scratch_path``) and delete it on exit."""
    folder = (
        make_scratch_path(spark, prefix)
        if parent is None
        else f"{parent}/{prefix}-{uuid.uuid4().hex}"
    )
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
