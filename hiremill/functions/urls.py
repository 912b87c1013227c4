"""Parse and build job board URLs of the form ``<site>/companies/<slug>/jobs/<posting>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.functions.text import capitalize, capture
from hiremill.schemas import UNKNOWN_COMPANY

# Matches the end of a posting URL, capturing the company slug and the posting's path segment.
POSTING_PATH_PATTERN = r"/companies/([^/]+)/jobs/([^/]+)\z"


def extract_company_slug(url: Column | str) -> Column:
    """Return the path segment after ``/companies/`` unchanged, or null if there is none."""
    return capture(url, "/companies/([^/]+)")


def slug_to_company_name(slug: Column | str) -> Column:
    """Return the company name used in job records: the capitalized slug, or ``UNKNOWN_COMPANY`` for null."""
    return F.coalesce(capitalize(slug), F.lit(UNKNOWN_COMPANY))


def is_listing_url(url: Column | str) -> Column:
    return F.endswith(url, F.lit("/jobs"))


def to_listing_url(company_url: Column) -> Column:
    """Convert a company URL to the URL of its job listing page."""
    return F.when(is_listing_url(company_url), company_url).otherwise(
        F.concat(F.rtrim(company_url, F.lit("/")), F.lit("/jobs"))
    )


def listing_url(slug: Column | str, board: JobBoard = DEFAULT_BOARD) -> Column:
    return to_listing_url(F.concat(F.lit(f"{board.site_url}/companies/"), slug))


def to_absolute_url(href: Column, board: JobBoard = DEFAULT_BOARD) -> Column:
    return F.when(href.startswith("http"), href).otherwise(
        F.concat(F.lit(board.site_url), href)
    )


def apply_url(job_id: Column | str, board: JobBoard = DEFAULT_BOARD) -> Column:
    return F.concat(F.lit(board.apply_url), job_id)
