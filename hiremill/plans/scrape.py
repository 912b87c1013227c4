"""Extract jobs from captured pages and save them, for one company or for all available listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import materialize_and_count, run_concurrently
from hiremill.functions.urls import to_listing_url
from hiremill.operators.jobs import addresses
from hiremill.operators.links import extract_job_links
from hiremill.plans.output import Output
from hiremill.sinks.daily_jobs import repartition_by_day_and_bucket
from hiremill.sinks.page_store import PageLookup, build_run_predicate


def scrape_jobs(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    output: Output,
    company_url: str | None = None,
    append: bool = False,
    board: JobBoard = DEFAULT_BOARD,
) -> DataFrame:
    """Extract, save and return the jobs from all listings, or only from those of ``company_url``.

    The jobs overwrite their date partitions, or are appended to them if ``append`` is set. In both modes,
    the per-company output for the day is overwritten. Nothing is written if no jobs are found. Detail pages
    already in the page store are not read again.
    """
    if company_url is not None:
        listing_pages = listing_pages.filter(
            F.col("url") == to_listing_url(F.lit(company_url))
        )
    page_store, (links, n_links) = output.pages(board), materialize_and_count(
        extract_job_links(listing_pages, board)
    )
    run_predicate = build_run_predicate(links)
    if n_links == 0:
        return page_store.attach_details(links, run_predicate)
    page_store.details.add_new(
        detail_pages,
        output.next_sitting,
        PageLookup(addresses(links, "link_url"), run_predicate),
    )
    jobs = repartition_by_day_and_bucket(
        page_store.attach_details(links, run_predicate, n_links), n_links
    )
    write_daily_jobs = output.jobs.append if append else output.jobs.replace_days
    run_concurrently(
        output.spark,
        lambda: write_daily_jobs(jobs),
        lambda: output.company_jobs.update(jobs),
    )
    return jobs
