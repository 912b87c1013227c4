"""Incrementally upserted outputs: jobs per company and company snapshots per workspace."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import materialize, materialize_and_count, run_concurrently
from hiremill.functions.dates import to_utc_date
from hiremill.operators.sheets import companies_to_sheets
from hiremill.operators.snapshots import list_dates
from hiremill.schemas import JOB_SCHEMA
from hiremill.sinks import sheet_files
from hiremill.sinks.stored_table import KeyedTable
from hiremill.sinks.versioned import VersionedJson
from hiremill.sources.feeds import with_company_fields


class CompanyJobs:
    """Stores the jobs from the latest non-empty listing per company and day."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"company_key string, page_id bigint, fetched_at timestamp, pos int, {JOB_SCHEMA}, status string"
        self._files = VersionedJson(
            spark,
            root,
            schema,
            owner="company_key",
            version=["fetched_at", "page_id"],
            order="pos",
        )

    def update(self, jobs: DataFrame) -> None:
        """Replace the output for every company and day in ``jobs``, unless a newer listing is already stored."""
        key_columns = {
            "company_key": F.lower("company"),
            "snapshot_date": to_utc_date("fetched_at"),
        }
        self._files.update(jobs.withColumns(key_columns))

    def read(self) -> DataFrame:
        return self._files.read()

    def look_up(self, company: str, day: date) -> DataFrame:
        return self._files.look_up(company.lower(), day)

    def compact_into(self, root: str) -> None:
        """Write a compacted copy to ``root``, merging small files and dropping superseded versions."""
        CompanyJobs(self._files.spark, root).update(materialize(self.read()))


class CompanySnapshots:
    """Stores the companies from the latest valid feed per workspace and day, as nested JSON and flat CSV.

    A small index table tracks each workspace's latest snapshot date, so finding it does not scan any snapshots.
    """

    _DAY = ["snapshot_date", "workspace_id"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.json_path = f"{root}/json"
        self.csv_path = f"{root}/csv"
        schema = "record string, workspace_id bigint, feed_id bigint, fetched_at timestamp, ord int, position int"
        self._files = VersionedJson(
            spark,
            self.json_path,
            schema,
            owner="workspace_id",
            version=["fetched_at", "feed_id"],
            order="ord",
            nested="record",
        )
        index_schema = "workspace_id bigint, snapshot_date date"
        self._newest_days = KeyedTable(
            spark, f"{root}/newest_days", ["workspace_id"], index_schema
        )

    def update(self, companies: DataFrame) -> None:
        """Upsert parsed companies, which must include ``leaves``, as JSON and CSV. Raises if either write fails."""
        updates = self._files.newest(
            companies.withColumn("snapshot_date", to_utc_date("fetched_at"))
        )
        if storage.exists(self.spark, self.json_path):
            version = F.struct(*self._files.version)
            stored_versions = self._files.read_all_versions(
                list_dates(updates)
            ).groupBy(*self._DAY)
            joined = updates.join(
                stored_versions.agg(F.max(version).alias("stored")), self._DAY, "left"
            )
            updates = joined.filter(F.isnull("stored") | (version >= F.col("stored")))
        updates, n_rows = materialize_and_count(updates)
        if n_rows:
            run_concurrently(
                self.spark,
                lambda: self._save_json(updates),
                lambda: sheet_files.replace_sheets(
                    companies_to_sheets(updates, self._DAY), self._DAY, self.csv_path
                ),
            )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the saved companies with their typed fields and the full JSON object as a string in ``record``."""
        return with_company_fields(self._files.read(days))

    def read_newest(self) -> DataFrame:
        """Read each workspace's latest snapshot without listing partitions for other dates or buckets."""
        return with_company_fields(self._files.read_owners(self._newest_days.read()))

    def look_up(self, workspace_id: int, day: date) -> DataFrame:
        return with_company_fields(self._files.look_up(workspace_id, day))

    def _save_json(self, updates: DataFrame) -> None:
        """Write the JSON before updating the latest-date index, so the index only points to readable snapshots."""

        def get_latest_dates(df: DataFrame) -> DataFrame:
            return df.groupBy("workspace_id").agg(
                F.max("snapshot_date").alias("snapshot_date")
            )

        self._files.update(updates)
        self._newest_days.merge(updates, get_latest_dates, progress={})
