"""Queries on the crawler's operational data: runs, tasks, requests, logs and loads."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.operators.fetches import resolve_requests, map_urls_to_companies
from hiremill.operators.worklist import unfinished_companies
from hiremill.reports import crawls, fetches
from hiremill.sources.feeds import scan_companies
from hiremill.sources.tables import read_documents, read_table


def _read_crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    companies = scan_companies(
        read_documents(spark, data_dir, "company_feeds"), fields=()
    )
    return (
        read_table(spark, data_dir, "crawl_runs"),
        read_table(spark, data_dir, "crawl_tasks"),
        companies,
    )


def resolve_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final result of each request under the crawler's retry policy."""
    return resolve_requests(read_table(spark, data_dir, "fetch_attempts"))


def derive_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the company slug and label from each requested URL."""
    return map_urls_to_companies(read_table(spark, data_dir, "fetch_attempts"))


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's counts of available, processed, succeeded and failed companies, and its success rate."""
    return crawls.run_summary(*_read_crawl_tables(spark, data_dir))


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cumulative success and failure counts after every company."""
    return crawls.run_progress(read_table(spark, data_dir, "crawl_tasks"))


def crawl_time_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's remaining companies and estimate its remaining time from its throughput."""
    return crawls.time_left(*_read_crawl_tables(spark, data_dir))


def pending_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's companies that no run has completed, i.e. the backlog for a restart."""
    return unfinished_companies(*_read_crawl_tables(spark, data_dir))


def log_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's key log lines: the last results on success, the first errors on failure."""
    return crawls.task_digests(
        read_table(spark, data_dir, "crawl_tasks"),
        read_table(spark, data_dir, "task_lines"),
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring error messages with the number of tasks and companies affected by each."""
    tasks = read_table(spark, data_dir, "crawl_tasks")
    log_lines = read_table(spark, data_dir, "task_lines")
    return crawls.recurring_errors(tasks, log_lines)


def crawl_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the crawl duration per company, grouped by day and result."""
    return crawls.task_timing(read_table(spark, data_dir, "crawl_tasks"))


def silent_crawl_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies reported as crawled although some of their pages were never fetched."""
    tasks = read_table(spark, data_dir, "crawl_tasks")
    attempts = read_table(spark, data_dir, "fetch_attempts")
    return fetches.find_silent_failures(tasks, attempts)


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive fetch failures within a run, which suggest outages or rate limiting."""
    return fetches.find_failure_streaks(read_table(spark, data_dir, "fetch_attempts"))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily latency percentiles for listing and detail requests."""
    return fetches.latency_percentiles(read_table(spark, data_dir, "fetch_attempts"))


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each past load, per serving table and overall."""
    return crawls.load_summary(read_table(spark, data_dir, "load_batches"))
