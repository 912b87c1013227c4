"""Queries on the files that the workspaces have saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.plans.append import append_job_files
from hiremill.plans.backfill import backfill_jobs
from hiremill.plans.merge import ROW_KEY, merge_files
from hiremill.plans.output import Output
from hiremill.schemas import JOB_COLUMNS
from hiremill.sinks.stamped import make_stamp
from hiremill.sources.csv_files import (
    infer_column_types,
    profile_files,
    read_job_records,
    read_typed_records,
)
from hiremill.sources.result_files import filter_dataset_files, summarize_latest_files
from hiremill.sources.tables import read_documents, read_table
from hiremill.storage import make_scratch_path


def latest_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's current companies, jobs and merged files."""
    return summarize_latest_files(read_table(spark, data_dir, "result_files"))


def mixed_encoding_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding, header and size of every saved CSV file."""
    return profile_files(read_documents(spark, data_dir, "result_files"))


def job_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily job CSV files into one typed table."""
    return read_job_records(
        filter_dataset_files(read_documents(spark, data_dir, "result_files"), ["jobs"])
    )


def company_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all saved and manually edited company CSV files into one table with an inferred schema."""
    saved_files = filter_dataset_files(
        read_documents(spark, data_dir, "result_files"), ["companies"]
    )
    edited_files = read_documents(spark, data_dir, "edited_files").withColumn(
        "dataset", F.lit("companies")
    )
    files = saved_files.withColumn("is_edited", F.lit(False)).unionByName(
        edited_files.withColumn("is_edited", F.lit(True))
    )
    return read_typed_records(files, file_key=["is_edited", "file_id"])


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type across all saved files of a dataset."""
    return infer_column_types(
        filter_dataset_files(read_documents(spark, data_dir, "result_files"))
    )


def append_daily_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each workspace's per-company files to its daily jobs and return the result."""
    files = read_documents(spark, data_dir, "result_files")
    appended = append_job_files(files, make_scratch_path(spark, "append"), make_stamp())
    output_columns = [
        "company",
        "job_name",
        "link_url",
        "job_id",
        "salary_min",
        "is_remote",
    ]
    return appended.select(
        "workspace_id", "day_stamp", "seq", "file_id", *output_columns
    )


def backfill_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the job history from the saved files, using the best non-empty copy per workspace and day."""
    files = read_documents(spark, data_dir, "result_files")
    history = backfill_jobs(files, make_scratch_path(spark, "backfill"), make_stamp())
    text_columns = [column for column in JOB_COLUMNS if column in history.columns]
    return history.select(
        "file_id",
        "record_no",
        "workspace_id",
        "snapshot_date",
        "source",
        "saved_at",
        *text_columns
    )


def merge_jobs_with_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each workspace's latest jobs and companies files, and return the main columns."""
    output_columns = "company job_name link_url job_id location job_description company_id slug one_liner team_size tags".split()
    output = Output(spark, make_scratch_path(spark, "merge"))
    merged = merge_files(
        read_documents(spark, data_dir, "result_files"), output, make_stamp()
    )
    column_counts = merged.sheets.headers.select(
        "workspace_id", F.size("header").alias("n_columns")
    )
    return merged.sheets.as_table(ROW_KEY, output_columns).join(
        column_counts, "workspace_id"
    )


def file_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workspace's match counts and added columns, or why its files could not be merged."""
    output = Output(spark, make_scratch_path(spark, "merge"))
    report = merge_files(
        read_documents(spark, data_dir, "result_files"), output, make_stamp()
    ).report
    return report.select(
        "workspace_id", "problem", "key", "added_columns", "n_matched", "n_unmatched"
    )
