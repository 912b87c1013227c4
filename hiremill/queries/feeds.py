"""Queries on the downloaded company feeds and the worklists derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.operators.snapshots import get_latest_snapshot
from hiremill.operators.worklist import build_worklist, slice_directory
from hiremill.reports.quality import schema_drift
from hiremill.sources.feeds import (
    ALL_FIELDS,
    flatten_records,
    scan_companies,
    scan_feeds,
    unusable_feeds,
)
from hiremill.sources.tables import read_documents, read_table

# Company directory slices as (offset, limit): a preview, a middle range, and everything after the preview.
DIRECTORY_RANGES = {"preview": (0, 10), "range": (20, 100), "rest": (10, 0)}


def company_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per company in each feed, with its position in the feed."""
    return scan_companies(read_documents(spark, data_dir, "company_feeds")).select(
        "feed_id", "ord", *ALL_FIELDS
    )


def unusable_company_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded feeds that contain no companies, with the reason for each."""
    return unusable_feeds(
        scan_feeds(read_documents(spark, data_dir, "company_feeds"), fields=())
    )


def company_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's companies in crawl order, with their listing page URLs."""
    return build_worklist(
        scan_companies(
            read_documents(spark, data_dir, "company_feeds"), ["name", "description"]
        )
    )


def worklist_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the latest company directory by position, to preview or split a crawl."""
    return slice_directory(
        get_latest_snapshot(read_table(spark, data_dir, "company_snapshots")),
        DIRECTORY_RANGES,
    )


def flatten_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feeds' company objects into values keyed by dot-separated column name."""
    companies = scan_companies(
        read_documents(spark, data_dir, "company_feeds"), fields=()
    )
    return flatten_records(companies.select("feed_id", "ord", "record"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in each day's feeds, and when each was added or removed."""
    return schema_drift(
        scan_companies(read_documents(spark, data_dir, "company_feeds"), fields=())
    )
