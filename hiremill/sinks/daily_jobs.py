"""Daily job output, stored as typed JSON and as CSV in the export format."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import materialize
from hiremill.frames import to_struct_type, create_small_df
from hiremill.functions.dates import to_utc_date
from hiremill.operators.keyed import join_skewed
from hiremill.operators.records import to_export_format
from hiremill.operators.snapshots import list_dates
from hiremill.schemas import JOB_COLUMNS, JOB_HEADERS, JOB_SCHEMA
from hiremill.sinks import files
from hiremill.sinks.buckets import (
    PARTITION_COLUMNS,
    compute_bucket_count,
    assign_bucket,
    find_partitions_for_keys,
    list_partitions,
)

# Lineage columns, the 17 job fields and the status. Jobs saved outside a crawl lack the crawl columns.
SCHEMA = f"""
    workspace_id bigint, feed_id bigint, run_id bigint, position int, slug string, sitting int,
    page_id bigint, fetched_at timestamp, pos int, {JOB_SCHEMA}, status string, snapshot_date date"""
_BUCKETED_SCHEMA = f"{SCHEMA}, bucket int"


def repartition_by_day_and_bucket(jobs: DataFrame, expected_rows: int = 0) -> DataFrame:
    """Add ``snapshot_date`` and the listing's ``bucket``, then rebalance by both and materialize.

    The bucket count is derived from ``expected_rows``. Spark partitions are evenly sized and each covers
    few output partitions, so that writers produce few files.
    """
    bucket = assign_bucket(
        "page_id", compute_bucket_count(jobs.sparkSession, expected_rows)
    )
    bucketed_jobs = jobs.withColumns(
        {"snapshot_date": to_utc_date("fetched_at"), "bucket": bucket}
    )
    return materialize(bucketed_jobs.hint("rebalance", *PARTITION_COLUMNS))


def conform_to_schema(jobs: DataFrame) -> DataFrame:
    """Select exactly the columns of ``SCHEMA``, filling missing ones with null."""
    return jobs.to(to_struct_type(SCHEMA))


def write_export(jobs: DataFrame, path: str) -> None:
    """Write typed jobs as 17-column CSV partitioned by ``snapshot_date``. Other dates are left unchanged."""
    if not jobs.isEmpty():
        files.write_csv(
            files.partitioned_writer(
                to_export_format(jobs, "snapshot_date"), ["snapshot_date"]
            ),
            path,
        )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_export`` output as strings under the job column names. Empty cells become empty strings."""
    schema = ", ".join(
        [*(f"{header} string" for header in JOB_HEADERS), "snapshot_date date"]
    )
    export_df = files.read_csv(spark, path, schema).select(
        "snapshot_date", *JOB_HEADERS
    )
    return export_df.toDF("snapshot_date", *JOB_COLUMNS).fillna("")


class DailyJobs:
    """Job store partitioned by the listing's UTC capture date and bucket.

    The JSON is always written first, so it is the source of truth from which the CSV can be repaired.
    Methods expect ``jobs`` as returned by ``repartition_by_day_and_bucket``. ``keys`` selects the stored jobs
    that match one of its rows on all of its columns, which must include ``snapshot_date`` and ``page_id``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.json_path = f"{root}/json"
        self.csv_path = f"{root}/csv"
        self._redo_log = files.RedoLog(spark, root, self._redo)

    def exists(self) -> bool:
        return storage.exists(self.spark, self.json_path)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._read(files.days_to_partitions(days)).drop("bucket")

    def read_parts(self, keys: DataFrame) -> DataFrame:
        """Read the jobs matching ``keys``, scanning only the partitions that can contain them."""
        return self._find(keys).drop("bucket")

    def replace_days(self, jobs: DataFrame) -> None:
        self._redo_log.finish()
        if days := list_dates(jobs):
            self._replace(
                jobs.to(to_struct_type(_BUCKETED_SCHEMA)),
                list_partitions(self.spark, self.json_path, days),
            )

    def append(self, jobs: DataFrame) -> None:
        self._redo_log.finish()
        files.write_json(
            files.partitioned_writer(
                jobs.to(to_struct_type(_BUCKETED_SCHEMA)),
                PARTITION_COLUMNS,
                append=True,
            ),
            self.json_path,
        )
        files.write_csv(
            files.partitioned_writer(
                to_export_format(jobs, *PARTITION_COLUMNS),
                PARTITION_COLUMNS,
                append=True,
            ),
            self.csv_path,
        )

    def remove_parts(self, keys: DataFrame) -> None:
        """Delete matching jobs (stale, or left by an interrupted attempt), rewriting only the affected partitions."""
        self._redo_log.finish()
        keys = materialize(keys.distinct())
        if partitions := files.collect_partition_values(
            self._find(keys), PARTITION_COLUMNS
        ):
            remaining_jobs = join_skewed(
                self._read(partitions), keys, keys.columns, "left_anti"
            )
            partition_markers = create_small_df(
                self.spark, list(partitions), "snapshot_date date, bucket int"
            )
            self._redo_log.run(
                remaining_jobs.unionByName(partition_markers, allowMissingColumns=True)
            )

    def _read(self, partitions: Collection[tuple] | None) -> DataFrame:
        return files.read_json(self.spark, self.json_path, _BUCKETED_SCHEMA, partitions)

    def _find(self, keys: DataFrame) -> DataFrame:
        return join_skewed(
            self._read(find_partitions_for_keys(keys, "page_id", self.json_path)),
            keys,
            keys.columns,
            "left_semi",
        )

    def _redo(self, logged_rows: DataFrame) -> None:
        """Apply a logged rewrite. Each partition has a marker row, so that one with no jobs left is still cleared."""
        empty_partitions = (
            logged_rows.groupBy(PARTITION_COLUMNS)
            .agg(F.count("pos").alias("n_jobs"))
            .filter("n_jobs = 0")
        )
        self._replace(
            logged_rows.filter("pos IS NOT NULL"),
            files.collect_partition_values(empty_partitions, PARTITION_COLUMNS),
        )

    def _replace(self, jobs: DataFrame, partitions: Collection[tuple]) -> None:
        files.overwrite_partitions(
            jobs, PARTITION_COLUMNS, partitions, files.write_json, self.json_path
        )
        files.overwrite_partitions(
            to_export_format(jobs, *PARTITION_COLUMNS),
            PARTITION_COLUMNS,
            partitions,
            files.write_csv,
            self.csv_path,
        )
