"""Queries on the job market and the posting lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.plans.sketches import estimate_distinct, save_sketches
from hiremill.queries.enrichment import enrich_jobs_by_slug
from hiremill.reports import lifecycle, market
from hiremill.sources.tables import read_table
from hiremill.storage import make_scratch_path


def best_paid_remote_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paying open remote jobs per industry."""
    return market.top_paying_remote_postings(enrich_jobs_by_slug(spark, data_dir))


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay quartiles by industry and required experience, counting each posting once."""
    return market.pay_quartiles(enrich_jobs_by_slug(spark, data_dir))


def hiring_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings, companies, remote share and pay by industry, funding stage and job type, with subtotals."""
    return market.build_hiring_cube(enrich_jobs_by_slug(spark, data_dir))


def demand_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hiring demand and pay by company tag."""
    return market.tag_demand(enrich_jobs_by_slug(spark, data_dir))


def jobs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate jobs by crawl and location, including remote work."""
    return market.location_demand(read_table(spark, data_dir, "job_snapshots"))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty companies by openings per crawl, with their openings in the previous crawl."""
    return market.top_employers(read_table(spark, data_dir, "job_snapshots"))


def frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that each account for at least 0.5% of all job records."""
    return market.frequent_titles(read_table(spark, data_dir, "job_snapshots"))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of postings and hiring companies, per crawl and cumulatively."""
    scratch_path = make_scratch_path(spark, "sketches")
    save_sketches(read_table(spark, data_dir, "job_snapshots"), scratch_path)
    return estimate_distinct(spark, scratch_path)


def posting_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postings opened, retained, reopened and closed between consecutive crawls."""
    return lifecycle.compute_turnover(read_table(spark, data_dir, "job_snapshots"))


def posting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each posting was continuously listed."""
    return lifecycle.compute_listing_spells(
        read_table(spark, data_dir, "job_snapshots")
    )


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose advertised pay increased or decreased."""
    return lifecycle.find_pay_changes(read_table(spark, data_dir, "job_snapshots"))


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that were removed and reposted under a new URL, a sign that they are hard to fill."""
    return lifecycle.find_repostings(read_table(spark, data_dir, "job_snapshots"))
