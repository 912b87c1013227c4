"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.plans.output import Output
from hiremill.sources.tables import stream_table
from hiremill.storage import make_scratch_path
from hiremill.streaming import companies, crawl_monitor, pages


def incremental_job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily jobs from streamed listings and flag those present in the per-company output."""
    output = Output(spark, make_scratch_path(spark, "job-stream"))
    listing_pages, detail_pages = (
        stream_table(spark, data_dir, name)
        for name in ("listing_pages", "detail_pages")
    )
    jobs = pages.ingest_jobs(listing_pages, detail_pages, output).drain()
    current_jobs = output.company_jobs.read().select("page_id", "pos", "company_key")
    fields = [
        "company",
        "job_name",
        "link_url",
        "job_id",
        "salary_min",
        "salary_max",
        "location",
        "is_remote",
    ]
    return jobs.join(current_jobs, ["page_id", "pos"], "left").select(
        "page_id",
        "pos",
        "snapshot_date",
        *fields,
        "status",
        F.isnotnull("company_key").alias("is_current")
    )


def stream_company_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feeds of all workspaces and return the current company table."""
    feeds = stream_table(spark, data_dir, "company_feeds")
    return companies.company_directory(
        feeds, make_scratch_path(spark, "company-stream")
    ).drain()


def stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per posting, emitted when it first appears on a listing page."""
    listing_pages = stream_table(spark, data_dir, "listing_pages")
    return pages.posting_alerts(
        listing_pages, make_scratch_path(spark, "alerts")
    ).drain()


def stream_attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join job links to their detail pages, regardless of arrival order."""
    listing_pages, detail_pages = (
        stream_table(spark, data_dir, name)
        for name in ("listing_pages", "detail_pages")
    )
    joined_links = pages.paired_links(
        listing_pages, detail_pages, make_scratch_path(spark, "pairs")
    ).drain()
    return joined_links.select("page_id", "pos", "link_url", "detail_page_id", "job_id")


def stream_crawl_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live counters for each run, including its restart position."""
    tasks = stream_table(spark, data_dir, "crawl_tasks")
    return crawl_monitor.run_counters(
        tasks, make_scratch_path(spark, "counters")
    ).drain()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site health metrics in ten-minute windows."""
    attempts = stream_table(spark, data_dir, "fetch_attempts")
    return crawl_monitor.site_health(
        attempts, make_scratch_path(spark, "health")
    ).drain()


def stream_refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of URLs whose latest request ended in a terminal failure."""
    attempts = stream_table(spark, data_dir, "fetch_attempts")
    return crawl_monitor.refetch_queue(
        attempts, make_scratch_path(spark, "refetch")
    ).drain()
