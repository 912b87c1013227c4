"""Build the enriched table by joining the latest job snapshot to the latest company snapshot."""

import logging

from pyspark.sql import DataFrame

from hiremill.functions.job_fields import is_remote
from hiremill.operators.enrich import enrich_by_name
from hiremill.operators.snapshots import get_latest_snapshot
from hiremill.sinks.stamped import StampedDataset

log = logging.getLogger(__name__)


def enrich_latest_jobs(
    jobs: DataFrame, companies: DataFrame, root: str, stamp: str
) -> DataFrame:
    """Join the latest jobs to the latest companies by name, then save and return the result with all columns."""
    latest_jobs = get_latest_snapshot(jobs).withColumn(
        "is_remote", is_remote("location")
    )
    # Shared columns take the company's value, so rename its row ID and date to preserve the job's.
    latest_companies = get_latest_snapshot(companies).withColumnsRenamed(
        {"row_id": "company_row_id", "snapshot_date": "companies_date"}
    )
    enriched = enrich_by_name(latest_jobs, latest_companies)
    log.info(
        "the join added the columns %s",
        [name for name in enriched.columns if name not in latest_jobs.columns],
    )
    return StampedDataset(jobs.sparkSession, f"{root}/enriched_jobs").save(
        enriched, stamp
    )
