"""Parquet tables with atomic commits and data files clustered by key.

Each change is written to a new folder and committed by a small versioned manifest that lists the
table's active folders. The manifest also stores the writer's ``progress`` checkpoint, so the data and
the checkpoint stay consistent after a failure. Only one writer per table is supported at a time.
Files are never deleted: folders not referenced by the latest manifest can be expired externally.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremill import storage
from hiremill.execution import materialize, materialize_and_count
from hiremill.frames import to_struct_type, create_empty_df
from hiremill.operators.keyed import join_skewed, get_latest_per_key, filter_by_keys

# Target number of files per table, subject to the minimum and maximum rows per file.
FILES_PER_TABLE = 256
MIN_FILE_ROWS = 800
MAX_FILE_ROWS = 250_000
# Number of change folders a keyed table can accumulate before compaction is triggered.
MAX_CHANGE_FOLDERS = 16

_MIN_ROWS_PER_TASK = 10_000


class StoredTable:
    """A table that supports appends and full or partial overwrites.

    Each write is range-partitioned and sorted by the ``cluster_by`` columns present in the data, with
    Bloom filters on those columns. This lets Parquet skip most pages on selective key lookups, and
    replacing a few keys rewrites only the files that contain them.
    """

    def __init__(self, spark: SparkSession, root: str, cluster_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root
        self.cluster_by = cluster_by
        self._manifests = storage.VersionedJsonStore(
            spark, f"{root}/manifests", {"folders": {}, "schema": None, "progress": {}}
        )

    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifests.newest()["version"]

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.root}")
        return StructType.fromJson(self._manifests.newest()["schema"])

    @property
    def folder_sizes(self) -> dict[str, int]:
        """The row count of each active folder, oldest first."""
        return {name: metadata["n_rows"] for name, metadata in self._folders.items()}

    @property
    def progress(self) -> dict:
        """The writer's checkpoint as of the latest commit."""
        return self._manifests.newest()["progress"]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching`` on all columns of ``matching``."""
        rows = self._scan(self._folders)
        return rows if matching is None else filter_by_keys(rows, matching)

    def append(self, rows: DataFrame, progress: dict | None = None) -> None:
        self._commit(*materialize_and_count(rows), self._folders, progress)

    def replace(
        self,
        rows: DataFrame,
        progress: dict | None = None,
        matching: DataFrame | None = None,
    ) -> None:
        """Overwrite the rows selected by ``read(matching)`` with ``rows``."""
        rows, n_rows = materialize_and_count(rows)
        retained_folders = {} if matching is None else dict(self._folders)
        if retained_folders and (
            match_counts := _count_rows_per_file(self._scan(retained_folders), matching)
        ):
            affected_df = self._scan({folder for folder, _ in match_counts}).filter(
                _is_in_files(name for _, name in match_counts)
            )
            for (folder, name), n_file_rows in _count_rows_per_file(
                affected_df
            ).items():
                retained_folders[folder] = {
                    "n_rows": retained_folders[folder]["n_rows"] - n_file_rows,
                    "gone": [*retained_folders[folder]["gone"], name],
                }
                n_rows += n_file_rows - match_counts[folder, name]
            unmatched_df = join_skewed(
                affected_df, matching.distinct(), matching.columns, "left_anti"
            )
            rows = rows.unionByName(unmatched_df, allowMissingColumns=True)
        self._commit(rows, n_rows, retained_folders, progress)

    def fold(
        self, folders: Collection[str], reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact ``folders`` into a single folder, applying ``reduce_fn`` to their rows."""
        retained_folders = {
            name: metadata
            for name, metadata in self._folders.items()
            if name not in folders
        }
        self._commit(
            *materialize_and_count(reduce_fn(self._scan(folders))),
            retained_folders,
            None,
        )

    @property
    def _folders(self) -> dict[str, dict]:
        """Metadata per active folder: its row count (``n_rows``) and logically deleted file names (``gone``)."""
        return self._manifests.newest()["folders"]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = self.schema
        folder_metadata = self._folders
        if not folders:
            return create_empty_df(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(
            *(f"{self.root}/data/{folder}" for folder in folders)
        )
        removed_files = [
            name for folder in folders for name in folder_metadata[folder]["gone"]
        ]
        return rows.filter(~_is_in_files(removed_files)) if removed_files else rows

    def _commit(
        self,
        rows: DataFrame,
        n_rows: int,
        retained_folders: dict[str, dict],
        progress: dict | None,
    ) -> None:
        previous_manifest = self._manifests.newest()
        folders = {
            name: metadata
            for name, metadata in retained_folders.items()
            if metadata["n_rows"]
        }
        if n_rows:
            name = f"{previous_manifest['version'] + 1:010d}-{uuid.uuid4().hex}"
            folders[name] = {"n_rows": n_rows, "gone": []}
            rows_per_file = (
                sum(metadata["n_rows"] for metadata in folders.values())
                // FILES_PER_TABLE
            )
            self._write(
                rows,
                n_rows,
                min(max(rows_per_file, MIN_FILE_ROWS), MAX_FILE_ROWS),
                f"{self.root}/data/{name}",
            )
        manifest_updates = {
            "folders": folders,
            "schema": rows.schema.toNullable().jsonValue(),
        }
        self._manifests.record(
            previous_manifest
            | manifest_updates
            | ({} if progress is None else {"progress": progress})
        )

    def _write(
        self, rows: DataFrame, n_rows: int, rows_per_file: int, path: str
    ) -> None:
        keys = [column for column in self.cluster_by if column in rows.columns]
        options = {
            # Range boundaries are sampled, so leave headroom for a slightly oversized partition to fit in one file.
            "maxRecordsPerFile": rows_per_file * 5 // 4,
            "parquet.page.row.count.limit": 4 * math.isqrt(rows_per_file),
            # URLs share long prefixes, so the column index needs longer values to tell them apart.
            "parquet.columnindex.truncate.length": 256,
            **{f"parquet.bloom.filter.enabled#{key}": True for key in keys},
            **{
                f"parquet.bloom.filter.expected.ndv#{key}": rows_per_file
                for key in keys
            },
        }
        n_tasks = math.ceil(n_rows / max(rows_per_file, _MIN_ROWS_PER_TASK))
        rows = (
            rows.repartitionByRange(n_tasks, *keys)
            if keys and n_tasks > 1
            else rows.coalesce(n_tasks)
        )
        (rows.sortWithinPartitions(*keys) if keys else rows).write.options(
            **options
        ).parquet(path)


def _count_rows_per_file(
    scan_df: DataFrame, matching: DataFrame | None = None
) -> dict[tuple[str, str], int]:
    """Count rows (or matching rows) per (folder, file name), omitting files with none. Reads only key columns."""
    with_file_df = scan_df.withColumn(
        "_file", F.slice(F.split("_metadata.file_path", "/"), -2, 2)
    )
    counts_df = (
        (with_file_df if matching is None else filter_by_keys(with_file_df, matching))
        .groupBy("_file")
        .count()
    )
    return {tuple(path_parts): n_rows for path_parts, n_rows in counts_df.collect()}


def _is_in_files(names: Iterable[str]) -> Column:
    """Build a file name predicate that Spark uses to prune files before opening them. Names are unique across writes."""
    return F.expr(f"_metadata.file_name IN ({', '.join(map(repr, names))})")


class KeyedTable:
    """A merge-on-read table with one row per key. Each upsert writes only the affected rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType | str,
    ):
        self.keys = list(keys)
        self.schema = to_struct_type(schema).toNullable()
        self._stored = StoredTable(spark, root, self.keys)

    def exists(self) -> bool:
        return self._stored.exists()

    @property
    def progress(self) -> dict:
        return self._stored.progress

    def read(
        self, matching: DataFrame | None = None, recent: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on the leading key columns it contains.

        ``recent`` must be a monotonic predicate: once it holds for one version of a key, it holds for all
        later versions. Both filters are pushed down to the scan.
        """
        if not self.exists():
            return create_empty_df(self._stored.spark, self.schema)
        keys_df = (
            None
            if matching is None
            else matching.select(*(key for key in self.keys if key in matching.columns))
        )
        changes_df = self._stored.read(keys_df)
        latest_df = self._newest(
            changes_df if recent is None else changes_df.filter(recent)
        )
        return latest_df.filter("NOT _deleted").select(self.schema.names)

    def upsert(
        self,
        rows: DataFrame,
        progress: dict | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows where ``deleted`` is true are written as tombstones."""
        self._stored.append(self._as_change(rows, deleted), progress)
        if len(self._stored.folder_sizes) > MAX_CHANGE_FOLDERS:
            self._fold()

    def replace(self, rows: DataFrame, progress: dict) -> None:
        self._stored.replace(self._as_change(rows), progress)

    def merge(
        self,
        rows: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
        progress: dict,
    ) -> None:
        """Merge ``rows`` into the table. ``combine_fn`` must reduce any mix of stored and new rows to one per key."""
        combined_df = combine_fn(rows)
        if self.exists():
            combined_df = materialize(combined_df)
            combined_df = combine_fn(
                combined_df.unionByName(self.read(matching=combined_df))
            )
        self.upsert(combined_df, progress)

    def _fold(self) -> None:
        """Compact change folders, skipping old ones larger than all later ones combined to limit write amplification."""
        folders, sizes = zip(*self._stored.folder_sizes.items())
        candidate_indexes = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start_index = next(candidate_indexes, len(sizes) - 2)
        # Tombstones must be retained while an older folder may still contain their key.
        should_retain = ~F.col("_deleted") | (start_index > 0)
        self._stored.fold(
            folders[start_index:],
            lambda changes_df: self._newest(changes_df).filter(should_retain),
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(changes_df, self.keys, ["_version"])
            if len(self._stored.folder_sizes) > 1
            else changes_df
        )

    def _as_change(self, rows: DataFrame, deleted: Column | None = None) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            F.lit(self._stored.version + 1).cast("bigint").alias("_version"),
            (F.lit(False) if deleted is None else deleted).alias("_deleted"),
        )
