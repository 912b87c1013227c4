"""Queries that run the crawl's batch jobs end to end, from feeds and pages to saved results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.execution import materialize, run_concurrently
from hiremill.functions.csv_text import get_cell_by_header
from hiremill.operators.enrich import build_current_postings
from hiremill.operators.jobs import assemble_jobs
from hiremill.operators.worklist import preview_worklists
from hiremill.plans.crawl import crawl_runs
from hiremill.plans.export import export_folders
from hiremill.plans.full_run import full_run
from hiremill.plans.ingest import ingest_feeds
from hiremill.plans.merge import merge_saved_datasets
from hiremill.plans.output import Output
from hiremill.plans.publish import publish_saved, served_cells
from hiremill.plans.scrape import scrape_jobs
from hiremill.plans.snapshot_tables import build_snapshot_tables
from hiremill.schemas import JOB_COLUMNS, JOB_HEADERS
from hiremill.sinks.serving import SERVING_TABLES, FolderTarget
from hiremill.sinks.stamped import make_stamp
from hiremill.sources.file_records import parse_file_records
from hiremill.sources.result_files import read_workspace_folders
from hiremill.sources.tables import CrawlInputs, read_table
from hiremill.storage import make_scratch_path

# Columns selected from the merged result: crawl position, job fields and company fields.
JOB_OPENING_COLUMNS = """
    run_id position pos company_ord
    company job_name link_url job_id status salary_min salary_max location is_remote
    company_id website team_size batch tags""".split()


def _set_up_workflow(
    spark: SparkSession, data_dir: str, workflow_name: str
) -> tuple[CrawlInputs, Output]:
    return CrawlInputs.from_folder(spark, data_dir), Output(
        spark, make_scratch_path(spark, workflow_name)
    )


def ingest_company_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded feeds and return the resulting daily company snapshots."""
    inputs, output = _set_up_workflow(spark, data_dir, "ingest")
    ingest_feeds(inputs.feeds(), output, make_stamp())
    fields = [
        "id",
        "slug",
        "name",
        "long_description",
        "team_size",
        "tags",
        "careers_url",
    ]
    return output.companies.read().select(
        "workspace_id", "snapshot_date", "ord", "feed_id", *fields
    )


def scrape_company_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape every captured listing and return the full job records from the daily jobs output."""
    inputs, output = _set_up_workflow(spark, data_dir, "scrape")
    scrape_jobs(inputs.listing_pages(), inputs.detail_pages(), output)
    return output.jobs.read().select(
        "page_id", "pos", "snapshot_date", *JOB_COLUMNS, "status"
    )


def refresh_company_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the per-company output: the latest non-empty listing per company and day."""
    inputs, output = _set_up_workflow(spark, data_dir, "company-jobs")
    output.company_jobs.update(
        materialize(assemble_jobs(inputs.listing_pages(), inputs.detail_pages()))
    )
    return output.company_jobs.read().select(
        "company_key",
        "snapshot_date",
        "pos",
        "page_id",
        "job_name",
        "link_url",
        "job_id",
        "status",
    )


def batch_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the jobs of every company in each run's range and return the outcome per company."""
    inputs, output = _set_up_workflow(spark, data_dir, "crawl")
    crawl_runs(inputs, output, make_stamp())
    return output.outcomes.read().select(
        "run_id", "position", "slug", "outcome", "n_jobs", "n_ok"
    )


def hiring_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return open jobs with their company, salary and remote status."""
    report = full_run(*_set_up_workflow(spark, data_dir, "full-run"), make_stamp())
    report.raise_on_failure()
    return report.merged.select(JOB_OPENING_COLUMNS)


def preview_saved_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the worklist of each workspace's latest saved feed, with the positions used as start indexes."""
    inputs, output = _set_up_workflow(spark, data_dir, "preview")
    ingest_feeds(inputs.feeds(), output, make_stamp())
    worklists = preview_worklists(output.companies.read_newest())
    return (
        inputs.feeds()
        .select("workspace_id")
        .distinct()
        .join(worklists, "workspace_id", "left")
        .fillna({"total": 0})
    )


def stepwise_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, crawl, merge and publish in sequence and return the served jobs with all company columns."""
    inputs, output = _set_up_workflow(spark, data_dir, "stepwise")
    target = FolderTarget(spark, f"{output.root}/serving")
    stamp = make_stamp()
    ingest_feeds(inputs.feeds(), output, stamp)
    crawl_runs(inputs, output, stamp)
    merge_report = merge_saved_datasets(output, stamp).report
    publish_saved(output, target, stamp)

    added_cells = F.filter(
        "cells", lambda cell: ~cell["name"].isin(JOB_HEADERS) & (cell["value"] != "")
    )
    name_value_pairs = F.transform(
        added_cells, lambda cell: F.concat_ws("=", cell["name"], cell["value"])
    )
    selected_headers = ["company", "job_name", "link_url", "location"]
    served_jobs = served_cells(target, SERVING_TABLES["merged"]).join(
        merge_report, "workspace_id"
    )
    return served_jobs.select(
        "workspace_id",
        F.col("jobs_snapshot_date").alias("jobs_date"),
        F.col("companies_snapshot_date").alias("companies_date"),
        *(
            get_cell_by_header("cells.name", "cells.value", name).alias(name)
            for name in selected_headers
        ),
        F.sort_array(name_value_pairs).alias("added_cells"),
    )


def export_result_folders(
    spark: SparkSession, data_dir: str, stamp: str = "20251001_120000"
) -> DataFrame:
    """Run ingest, crawl and merge, export each workspace's dated files for downstream tools and return their records."""
    inputs, output = _set_up_workflow(spark, data_dir, "export")
    run_concurrently(
        spark,
        lambda: ingest_feeds(inputs.feeds(), output, stamp),
        lambda: crawl_runs(inputs, output, stamp),
    )
    merge_saved_datasets(output, stamp)
    export_dir = f"{output.root}/workspaces"
    export_folders(output, export_dir, stamp)
    return parse_file_records(
        read_workspace_folders(spark, export_dir),
        ["slug", "long_description", "link_url", "job_id"],
    )


def build_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both snapshot tables from freshly crawled data and return each posting joined to its company."""
    inputs, output = _set_up_workflow(spark, data_dir, "snapshot-tables")
    run_concurrently(
        spark,
        lambda: ingest_feeds(inputs.feeds(), output, make_stamp()),
        lambda: scrape_jobs(inputs.listing_pages(), inputs.detail_pages(), output),
    )
    tables_dir = f"{output.root}/tables"
    build_snapshot_tables(output, tables_dir)

    jobs, companies = (
        read_table(spark, tables_dir, name)
        for name in ("job_snapshots", "company_snapshots")
    )
    posting_history = jobs.groupBy("link_url").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count("*").alias("n_records"),
        *(F.max_by(name, "row_id").alias(name) for name in ("job_id", "apply_url")),
    )
    return posting_history.join(
        build_current_postings(jobs, companies).drop("row_id", "industry"), "link_url"
    )
