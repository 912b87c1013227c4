"""Tables maintained incrementally from dated snapshots: postings, served jobs and company versions.

Each job applies its table's unprocessed dates, oldest first. A backlog is processed in batches of
``dates_per_commit`` dates: larger batches read the table less often, smaller ones lose less work on
failure. A table checkpoints the row count and maximum ``row_id`` of every date, so it can detect
late-arriving rows and dates and recompute whatever depends on them. Running on part of the input and then
on all of it is equivalent to a single run on all of it. An applied date may be omitted from the input
unless it needs reprocessing; any date that is included must be complete.
"""

from collections.abc import Iterator
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.functions.dates import utc_week_start
from hiremill.operators.changes import (
    SERVED_COLUMNS,
    company_versions,
    diff_job_snapshots,
)
from hiremill.operators.keyed import join_skewed, get_latest_per_key
from hiremill.operators.snapshots import RECENCY_ORDER, deduplicate_per_date
from hiremill.sinks.stored_table import KeyedTable, StoredTable

DATES_PER_COMMIT = 4

_POSTING_VALUE_COLUMNS = [
    "row_id",
    "company",
    "job_name",
    "job_id",
    "salary_range",
    "location",
]
_POSTING_SCHEMA = """
    link_url string, first_seen date, last_seen date, n_records bigint, row_id bigint, company string,
    job_name string, job_id string, salary_range string, location string"""
_SERVED_SCHEMA = ", ".join(
    f"{column} string" for column in ["link_url", *SERVED_COLUMNS]
)
_VERSION_SCHEMA = """
    id bigint, version int, valid_from date, valid_to date, slug string, name string, team_size int,
    latest_funding_stage string, seen_on array<date>"""


def get_applied_dates(table: KeyedTable) -> list[date]:
    return sorted(map(date.fromisoformat, table.progress))


class _Backlog:
    """Compares the dates in an input with those already applied to a table."""

    def __init__(
        self, table: KeyedTable, rows: DataFrame, date_col: str = "snapshot_date"
    ):
        self.table = table
        date_stats = rows.groupBy(date_col).agg(F.count("*"), F.max("row_id")).collect()
        self.tallies = {day: stats for day, *stats in date_stats}

    @property
    def pending(self) -> list[date]:
        """The dates that are new or have changed since they were applied."""
        progress = self.table.progress
        return sorted(
            day
            for day, stats in self.tallies.items()
            if progress.get(day.isoformat()) != stats
        )

    @property
    def outdated(self) -> list[date]:
        """The applied dates on or after the first pending date."""
        first_pending = min(self.pending, default=date.max)
        return [day for day in get_applied_dates(self.table) if day >= first_pending]

    def require(self, dates: list[date]) -> None:
        if missing := [day for day in dates if day not in self.tallies]:
            raise ValueError(
                f"the rows of {self.pending[0]} came late, so those of {missing[0]} are needed again"
            )

    def progress_with(self, dates: list[date]) -> dict:
        return self.table.progress | {
            day.isoformat(): self.tallies[day] for day in dates
        }

    def progress_before(self, cutoff: date) -> dict:
        return {
            day: stats
            for day, stats in self.table.progress.items()
            if day < cutoff.isoformat()
        }

    def steps(self, batch_size: int) -> Iterator[tuple[list[date], dict]]:
        """Yield each batch of pending dates with the progress to commit once it is applied."""
        for dates in map(list, batched(self.pending, batch_size)):
            yield dates, self.progress_with(dates)


def postings_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/postings", ["link_url"], _POSTING_SCHEMA)


def upsert_weekly_postings(
    jobs: DataFrame, root: str, dates_per_commit: int = DATES_PER_COMMIT
) -> DataFrame:
    """Upsert weekly batches into one current row per posting, and return the table.

    A batch contains the records saved in one UTC week. A late-arriving record with an older date can lower
    ``first_seen`` but never overwrites newer values, so batches may arrive in any order. If a week
    has gained records since it was merged, its postings are recomputed.
    """
    table = postings_table(jobs.sparkSession, root)
    backlog = _Backlog(
        table, jobs.withColumn("week", utc_week_start("saved_at")), "week"
    )
    applied_weeks = get_applied_dates(table)
    if changed_weeks := [week for week in backlog.pending if week in applied_weeks]:
        backlog.require(applied_weeks)
        affected_links = (
            _select_weekly_records(jobs, changed_weeks).select("link_url").distinct()
        )
        records = join_skewed(
            _select_weekly_records(jobs, applied_weeks),
            affected_links,
            ["link_url"],
            "left_semi",
        )
        table.upsert(
            _aggregate_by_posting(records), backlog.progress_with(changed_weeks)
        )
    for weeks, progress in backlog.steps(dates_per_commit):
        table.merge(
            _select_weekly_records(jobs, weeks), _aggregate_by_posting, progress
        )
    return table.read()


def _select_weekly_records(jobs: DataFrame, weeks: list[date]) -> DataFrame:
    # Unlike the week predicate, the timestamp range can be pushed down into the scan.
    start, end = (
        datetime.combine(day, time.min, UTC)
        for day in (weeks[0], weeks[-1] + timedelta(weeks=1))
    )
    return jobs.filter(
        F.col("saved_at").between(start, end) & utc_week_start("saved_at").isin(weeks)
    ).selectExpr(
        "link_url",
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
        "1L AS n_records",
        *_POSTING_VALUE_COLUMNS,
    )


def _aggregate_by_posting(rows: DataFrame) -> DataFrame:
    aggregated = rows.groupBy("link_url").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_records").alias("n_records"),
        F.max_by(
            F.struct(*_POSTING_VALUE_COLUMNS), F.struct("last_seen", "row_id")
        ).alias("newest"),
    )
    return aggregated.select("*", "newest.*").drop("newest")


def served_jobs_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/served_jobs", ["link_url"], _SERVED_SCHEMA)


def sync_jobs(
    jobs: DataFrame, root: str, dates_per_commit: int = DATES_PER_COMMIT
) -> DataFrame:
    """Save each pending date's change set, apply it to the served jobs, and return all saved change sets.

    If rows arrive late, the served jobs are first rolled back to the last applied date before them.
    """
    table = served_jobs_table(jobs.sparkSession, root)
    change_sets = StoredTable(
        jobs.sparkSession,
        f"{root}/change_sets",
        cluster_by=["snapshot_date", "link_url"],
    )
    backlog = _Backlog(table, jobs)
    if outdated := backlog.outdated:
        rollback_dates = [day for day in get_applied_dates(table) if day < outdated[0]][
            -1:
        ]
        backlog.require(rollback_dates + outdated)
        restored_jobs = deduplicate_per_date(
            _filter_by_dates(jobs, rollback_dates), "link_url", SERVED_COLUMNS
        )
        table.replace(
            restored_jobs.fillna("", SERVED_COLUMNS),
            backlog.progress_before(outdated[0]),
        )

    pending_jobs = _filter_by_dates(jobs, backlog.pending).select(
        "link_url", *RECENCY_ORDER, *SERVED_COLUMNS
    )
    snapshots = (
        pending_jobs.unionByName(_served_jobs_as_snapshot(table, jobs))
        if table.progress
        else pending_jobs
    )
    change_sets.replace(
        _filter_by_dates(diff_job_snapshots(snapshots), backlog.pending),
        matching=pending_jobs.select("snapshot_date"),
    )
    for dates, progress in backlog.steps(dates_per_commit):
        net_changes = get_latest_per_key(
            _filter_by_dates(change_sets.read(), dates), ["link_url"], ["snapshot_date"]
        )
        table.upsert(net_changes, progress, deleted=F.col("action") == "delete")
    return change_sets.read()


def _filter_by_dates(snapshots: DataFrame, dates: list[date]) -> DataFrame:
    return snapshots.filter(F.col("snapshot_date").isin(dates))


def _served_jobs_as_snapshot(table: KeyedTable, jobs: DataFrame) -> DataFrame:
    """Return the table's current rows as the baseline snapshot for the next diff."""
    last_applied_date = get_applied_dates(table)[-1]
    row_ids = (
        _filter_by_dates(jobs, [last_applied_date])
        .groupBy("link_url")
        .agg(F.max("row_id").alias("row_id"))
    )
    return (
        table.read()
        .join(row_ids, "link_url", "left")
        .withColumn("snapshot_date", F.lit(last_applied_date))
    )


def company_versions_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{root}/company_versions", ["id", "version"], _VERSION_SCHEMA
    )


def merge_company_snapshots(
    companies: DataFrame, root: str, dates_per_commit: int = DATES_PER_COMMIT
) -> DataFrame:
    """Extend or close each company's open version (SCD Type 2) from the pending snapshots, and return all versions.

    If rows arrive late, the changes made by their date and all later dates are rolled back first.
    """
    table = company_versions_table(companies.sparkSession, root)
    backlog = _Backlog(table, companies)
    if outdated := backlog.outdated:
        backlog.require(outdated)
        affected_versions = table.read().filter(
            F.isnull("valid_to") | (F.col("valid_to") >= outdated[0])
        )
        rollback_cols = {
            "valid_to": F.lit(None),
            "seen_on": F.filter("seen_on", lambda day: day < outdated[0]),
        }
        table.upsert(
            affected_versions.withColumns(rollback_cols),
            backlog.progress_before(outdated[0]),
            deleted=F.size("seen_on") == 0,
        )
    for dates, progress in backlog.steps(dates_per_commit):
        snapshots = _filter_by_dates(companies, dates)
        open_versions = table.read(matching=snapshots.select("id")).filter(
            "valid_to IS NULL"
        )
        table.upsert(company_versions(snapshots, open_versions), progress)
    return (
        table.read()
        .withColumn("n_snapshots", F.size("seen_on").cast("bigint"))
        .drop("seen_on")
    )
