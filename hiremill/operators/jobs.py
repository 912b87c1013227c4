"""Build job records from captured pages.

Links and details are extracted in the stage that scans the pages, so only the extracted fields are
shuffled, never the HTML. Unreferenced pages are not parsed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import materialize
from hiremill.functions.detail_page import ATTRIBUTE_KEYS
from hiremill.functions.job_fields import experience_text
from hiremill.functions.text import null_if_empty
from hiremill.operators import details
from hiremill.operators.keyed import join_skewed, prefilter_by_keys
from hiremill.operators.links import extract_job_links, with_links
from hiremill.operators.records import with_salary_bounds
from hiremill.schemas import JOB_COLUMNS

PAGE_KEY = ["run_id", "url"]
# A run may capture a URL more than once; deduplication keeps the last capture in this order.
CAPTURE_ORDER = ["fetched_at", "page_id"]
# The job fields that come from the detail page rather than from the link.
DETAIL_COLUMNS = JOB_COLUMNS[JOB_COLUMNS.index("apply_url") :]
VISIT_KEY = ["run_id", "position"]


def has_html() -> Column:
    return F.coalesce(F.col("html") != "", F.lit(False))


def addresses(rows: DataFrame, url_column: str) -> DataFrame:
    return rows.select("run_id", F.col(url_column).alias("url"))


def get_latest_captures(pages: DataFrame) -> DataFrame:
    """Return the latest capture per run and URL, using partial aggregation to deduplicate before the shuffle."""
    values = F.struct(*(column for column in pages.columns if column not in PAGE_KEY))
    latest = pages.groupBy(PAGE_KEY).agg(
        F.max_by(values, F.struct(*CAPTURE_ORDER)).alias("_last")
    )
    return latest.select(*PAGE_KEY, "_last.*")


def page_listings(
    listing_pages: DataFrame, board: JobBoard = DEFAULT_BOARD
) -> DataFrame:
    """Return ``company``, ``links`` and ``has_html`` for the latest capture per run and listing."""
    parsed = with_links(listing_pages.withColumn("has_html", has_html()), board)
    return get_latest_captures(
        parsed.select(*PAGE_KEY, *CAPTURE_ORDER, "has_html", "company", "links")
    )


def page_details(detail_pages: DataFrame, board: JobBoard = DEFAULT_BOARD) -> DataFrame:
    """Return the details and ``status`` of the latest capture per run and URL.

    In order of precedence, the status is ``fetch_failed``, ``parse_error``, ``no_id`` or ``ok``.
    An unparseable salary invalidates the page: all its details are set to null.
    """
    status = (
        F.when(~has_html(), "fetch_failed")
        .when(F.col("parse_failed"), "parse_error")
        .when(F.isnull("job_id"), "no_id")
        .otherwise("ok")
    )
    parse_succeeded = ~F.col("parse_failed")
    extracted = (
        detail_pages.transform(details.with_job_id, board)
        .transform(details.with_attributes)
        .transform(details.with_labelled_fields, board)
        .transform(details.with_descriptions, board)
        .withColumns({name: null_if_empty(name) for name in ATTRIBUTE_KEYS})
        .withColumn("min_experience", experience_text("min_experience"))
        .transform(with_salary_bounds)
        .select(
            *PAGE_KEY,
            *CAPTURE_ORDER,
            F.when(parse_succeeded, F.struct(*DETAIL_COLUMNS)).alias("details"),
            status.alias("status"),
        )
    )
    return get_latest_captures(extracted).select(
        *PAGE_KEY, *CAPTURE_ORDER, "details.*", "status"
    )


def attach_details(
    links: DataFrame, detail_pages: DataFrame, board: JobBoard = DEFAULT_BOARD
) -> DataFrame:
    """Apply ``with_details`` to raw detail pages, prefiltering to the linked pages before parsing."""
    links = materialize(links)
    linked_pages = prefilter_by_keys(detail_pages, addresses(links, "link_url"))
    return with_details(links, page_details(linked_pages, board)).drop("detail_capture")


def with_details(
    links: DataFrame,
    parsed_details: DataFrame,
    join_fn: Callable[..., DataFrame] = join_skewed,
) -> DataFrame:
    """Join links to the output of ``page_details``, recording the source capture in ``detail_capture``.

    Links without a detail page are kept with status ``fetch_failed``.
    """
    capture = F.struct(*CAPTURE_ORDER).alias("detail_capture")
    details_by_link = parsed_details.select(
        "run_id", F.col("url").alias("link_url"), capture, *DETAIL_COLUMNS, "status"
    )
    jobs = join_fn(links, details_by_link, ["run_id", "link_url"], "left")
    return jobs.withColumns(
        {
            "is_remote": F.when(F.isnull("status"), False).otherwise(
                F.col("is_remote")
            ),
            "status": F.coalesce("status", F.lit("fetch_failed")),
        }
    )


def assemble_jobs(
    listing_pages: DataFrame, detail_pages: DataFrame, board: JobBoard = DEFAULT_BOARD
) -> DataFrame:
    """Build one job record per link on each listing page, keyed by ``page_id`` and ``pos``."""
    return attach_details(extract_job_links(listing_pages, board), detail_pages, board)


def join_visit_links(visits: DataFrame, listings: DataFrame) -> DataFrame:
    """Join planned visits to their links from ``page_listings`` and add each visit's ``outcome``.

    A visit without links keeps one row with a null ``pos``. Its outcome is ``fetch_failed`` if
    the run has no usable capture of the listing, and ``no_jobs`` otherwise.
    """
    outcome = (
        F.when(F.size("links") > 0, "ok")
        .when(F.col("has_html"), "no_jobs")
        .otherwise("fetch_failed")
    )
    passthrough_columns = [*visits.columns, *CAPTURE_ORDER, "company"]
    return (
        join_skewed(
            visits,
            listings.withColumnRenamed("url", "listing_url"),
            ["run_id", "listing_url"],
        )
        .withColumn("outcome", outcome)
        .select(
            *passthrough_columns,
            "outcome",
            F.posexplode_outer("links").alias("pos", "link"),
        )
        .select(
            *passthrough_columns, "outcome", "pos", "link.job_name", "link.link_url"
        )
    )


def summarize_visits(visit_jobs: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate links and their details to one row per visit, counting all jobs and those with status ``ok``."""
    return visit_jobs.groupBy(*VISIT_KEY, "slug", "outcome", *extra_group_columns).agg(
        F.count("pos").alias("n_jobs"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
    )
