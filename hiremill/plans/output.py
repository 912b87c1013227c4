"""Directory layout of the crawl jobs' output."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import materialize, run_concurrently
from hiremill.operators.jobs import PAGE_KEY, VISIT_KEY
from hiremill.operators.keyed import join_skewed
from hiremill.operators.records import to_export_format
from hiremill.operators.sheets import Sheets, companies_to_sheets, table_to_sheets
from hiremill.operators.snapshots import list_dates
from hiremill.schemas import JOB_HEADERS
from hiremill.sinks.company_files import CompanyJobs, CompanySnapshots
from hiremill.sinks.daily_jobs import DailyJobs
from hiremill.sinks.page_store import PageStore
from hiremill.sinks.stamped import StampedDataset
from hiremill.sinks.stored_table import KeyedTable, StoredTable
from hiremill.sources.feeds import with_leaves

_WORKSPACE_DAY_KEY = ["workspace_id", "snapshot_date"]
# A visit's result, then its lineage: its source, where its jobs are saved, and the crawl session that saved them.
_OUTCOME_SCHEMA = """
    run_id bigint, position int, slug string, outcome string, n_jobs bigint, n_ok bigint,
    feed_id bigint, workspace_id bigint, snapshot_date date, page_id bigint, sitting int"""


class Output:
    """The output datasets, each in its own directory under ``root``. Directories are created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.companies = CompanySnapshots(spark, f"{root}/companies")
        self.jobs = DailyJobs(spark, f"{root}/jobs")
        self.company_jobs = CompanyJobs(spark, f"{root}/company_jobs")
        self.outcomes = KeyedTable(
            spark, f"{root}/outcomes", VISIT_KEY, _OUTCOME_SCHEMA
        )
        self.page_uses = StoredTable(
            spark, f"{root}/page_uses", cluster_by=[*PAGE_KEY, "position"]
        )
        self._derived: dict[str, tuple[set[str], Any]] = {}

    @property
    def next_sitting(self) -> int:
        """The next crawl session number. A session interrupted before saving its outcomes is not counted."""
        return self.outcomes.progress.get("sitting", 0) + 1

    def pages(self, board: JobBoard = DEFAULT_BOARD) -> PageStore:
        return PageStore(self.spark, f"{self.root}/pages", board)

    def stamped(self, name: str) -> StampedDataset:
        """Return a dataset that keeps one version per run, used for backups, merged results and reports."""
        return StampedDataset(self.spark, f"{self.root}/{name}")

    def newest_sheets(self) -> dict[str, Sheets]:
        """Return each workspace's latest ``companies``, flattened, and its latest day of ``jobs`` in export format.

        Every call lists the latest saved files, but parses them only if they have changed since the previous call.
        """
        return dict(
            zip(
                ("companies", "jobs"),
                run_concurrently(self.spark, self._company_sheets, self._job_sheets),
            )
        )

    def _company_sheets(self) -> Sheets:
        """Build the company sheets, materializing the records because merging and publishing read them repeatedly."""

        def build_sheets() -> Sheets:
            flattened = materialize(
                with_leaves(latest_companies).select(
                    *_WORKSPACE_DAY_KEY, "ord", "leaves"
                )
            )
            sheets = companies_to_sheets(flattened, _WORKSPACE_DAY_KEY)
            return Sheets(sheets.headers, materialize(sheets.records))

        latest_companies = self.companies.read_newest()
        return self._derive("companies", [latest_companies], build_sheets)

    def _job_sheets(self) -> Sheets:
        """Build the job sheets, looking up each workspace's latest date in the outcomes to prune other partitions."""

        def find_latest_days() -> tuple[DataFrame, list[date]]:
            by_workspace = outcomes.filter("n_jobs > 0").groupBy("workspace_id")
            max_dates = materialize(
                by_workspace.agg(F.max("snapshot_date").alias("snapshot_date"))
            )
            return max_dates, list_dates(max_dates)

        def build_sheets() -> Sheets:
            jobs = join_skewed(saved_jobs, latest_days, _WORKSPACE_DAY_KEY, "left_semi")
            order_by = [*VISIT_KEY, "pos"]
            exported = materialize(
                to_export_format(jobs, *_WORKSPACE_DAY_KEY, *order_by)
            )
            sheets = table_to_sheets(
                exported, _WORKSPACE_DAY_KEY, order_by, JOB_HEADERS
            )
            return Sheets(materialize(sheets.headers), sheets.records)

        outcomes = self.outcomes.read()
        latest_days, dates = self._derive("last days", [outcomes], find_latest_days)
        saved_jobs = self.jobs.read(dates)
        return self._derive("jobs", [outcomes, saved_jobs], build_sheets)

    def _derive[Result](
        self,
        cache_key: str,
        sources: Sequence[DataFrame],
        compute: Callable[[], Result],
    ) -> Result:
        """Cache ``compute()`` until the input files of ``sources`` change. Relies on writes never reusing file names."""
        input_files = {path for source in sources for path in source.inputFiles()}
        if cache_key not in self._derived or self._derived[cache_key][0] != input_files:
            self._derived[cache_key] = input_files, compute()
        return self._derived[cache_key][1]
