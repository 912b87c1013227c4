"""Queries that extract links and fields from captured pages."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.functions.detail_page import ATTRIBUTE_KEYS
from hiremill.operators import details, links
from hiremill.operators.changes import summarize_page_changes
from hiremill.sources.tables import read_documents, read_table


def extract_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and link of every complete job card on the listing pages."""
    return links.job_cards(read_documents(spark, data_dir, "listing_pages"))


def extract_job_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every anchor that links to one of the company's own postings, with the best available title."""
    return links.job_anchors(read_documents(spark, data_dir, "listing_pages"))


def discover_job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing page's job links from its cards, falling back to anchors if no card yields a link."""
    return links.extract_job_links(
        read_documents(spark, data_dir, "listing_pages")
    ).drop("fetched_at")


def extract_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's job id and apply URL."""
    return details.with_job_id(read_table(spark, data_dir, "detail_pages")).select(
        "page_id", "job_id", "apply_url"
    )


def extract_embedded_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract salary, equity, experience, school year and visa from each page's embedded JSON, all or nothing."""
    return details.with_attributes(read_table(spark, data_dir, "detail_pages")).select(
        "page_id", *ATTRIBUTE_KEYS
    )


def recover_embedded_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each embedded attribute independently, to handle pages with a null or misplaced key."""
    pages = read_table(spark, data_dir, "detail_pages")
    return details.with_recovered_attributes(pages).select(
        "page_id", *ATTRIBUTE_KEYS, "recovered"
    )


def extract_labelled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's location, job type and remote flag."""
    pages = read_table(spark, data_dir, "detail_pages")
    return details.with_labelled_fields(pages).select(
        "page_id", "location", "job_type", "is_remote"
    )


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company's hiring description and the job description from each detail page."""
    pages = read_table(spark, data_dir, "detail_pages")
    return details.with_descriptions(pages).select(
        "page_id", "hiring_description", "job_description"
    )


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which detail pages changed between captures, so that only those need to be re-extracted."""
    return summarize_page_changes(read_table(spark, data_dir, "detail_pages"))
