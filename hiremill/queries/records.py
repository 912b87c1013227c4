"""Queries that normalize, validate and export the saved job records."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.operators import records
from hiremill.operators.repair import DETAILS, repair_jobs
from hiremill.plans.validate import validate_jobs
from hiremill.reports.quality import completeness
from hiremill.sinks.daily_jobs import read_export, write_export
from hiremill.sinks.stamped import StampedDataset, make_stamp
from hiremill.sources.tables import read_table, read_table_with_all_columns
from hiremill.storage import make_scratch_path


def normalize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first two numbers in each salary string as its minimum and maximum, ignoring units."""
    with_bounds = records.with_salary_bounds(
        read_table(spark, data_dir, "job_snapshots")
    )
    return with_bounds.select(
        "row_id", "salary_range", "salary_min", "salary_max", "parse_failed"
    )


def normalize_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the required experience as years, preserving text that contains no number."""
    return records.with_experience(
        read_table(spark, data_dir, "job_snapshots").select("row_id", "min_experience")
    )


def comparable_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize salaries to annual amounts in their original currency, and equity to percentages."""
    raw_pay = read_table(spark, data_dir, "job_snapshots").select(
        "row_id", "salary_range", "equity_range"
    )
    return records.with_normalized_pay(raw_pay).drop("salary_range", "equity_range")


def export_jobs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's jobs as 17-column CSV and read them back."""
    export_path = make_scratch_path(spark, "export")
    write_export(
        records.normalize_snapshots(read_table(spark, data_dir, "job_snapshots")),
        export_path,
    )
    return read_export(spark, export_path)


def validate_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each record passes validation for publishing, with the quarantine reasons if not."""
    jobs = read_table_with_all_columns(spark, data_dir, "job_snapshots")
    validation = validate_jobs(jobs, make_scratch_path(spark, "validate"), make_stamp())
    return validation.records.select("row_id", "snapshot_date", "accepted", "reasons")


def repair_failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all job records, forward-filling those left blank by a failure from the posting's last intact record."""
    repaired = repair_jobs(
        read_table_with_all_columns(spark, data_dir, "job_snapshots")
    )
    saved_jobs = StampedDataset(spark, make_scratch_path(spark, "repair")).save(
        repaired, make_stamp()
    )
    audit_columns = ["state", "donor_row_id", "age_days"]
    return saved_jobs.select(
        "row_id",
        "snapshot_date",
        "link_url",
        *audit_columns,
        "apply_url",
        "job_id",
        *DETAILS
    )


def decode_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape hiring and job descriptions for display, and flag hiring descriptions truncated at a quote."""
    jobs = read_table(spark, data_dir, "job_snapshots").select(
        "row_id", "hiring_description", "job_description"
    )
    return records.with_unescaped_descriptions(jobs)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job field's fill rate per crawl. A sudden drop indicates broken extraction."""
    return completeness(read_table(spark, data_dir, "job_snapshots"))
