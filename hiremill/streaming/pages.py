"""Streaming extraction of job postings from captured listing and detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import (
    materialize,
    materialize_and_count,
    spread,
    run_concurrently,
)
from hiremill.functions.detail_page import job_id
from hiremill.operators.jobs import has_html
from hiremill.operators.keyed import get_latest_per_key
from hiremill.operators.links import extract_job_links
from hiremill.operators.ordering import with_previous_value
from hiremill.plans.output import Output
from hiremill.sinks.daily_jobs import repartition_by_day_and_bucket
from hiremill.sinks.page_store import build_run_predicate
from hiremill.sinks.stored_table import KeyedTable
from hiremill.streaming.job import StreamJob

# A detail page matches a listing only if it was captured at most this long after the listing.
MAX_PAGE_DELAY_SECONDS = 300

_PAGE_JOIN_KEYS = ["run_id", "link_url"]
_CAPTURE_SCHEMA = "run_id bigint, link_url string, page_id bigint, fetched_at timestamp"


def extract_details(
    detail_pages: DataFrame, output: Output, board: JobBoard = DEFAULT_BOARD
) -> StreamJob:
    """Extract incoming detail pages into the page store. The checkpoint tracks processed files across restarts."""
    detail_store = output.pages(board).details

    def process_batch(batch_df: DataFrame, _: int) -> None:
        detail_store.add(spread(batch_df, "page_id"), output.next_sitting)

    return StreamJob(
        detail_pages.writeStream.foreachBatch(process_batch),
        f"{detail_store.root}_stream",
        detail_store.read,
    )


def ingest_jobs(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    output: Output,
    board: JobBoard = DEFAULT_BOARD,
) -> StreamJob:
    """Append each incoming listing's jobs to the daily jobs table and overwrite its per-company output.

    Two streams are chained. For every micro-batch of listings, ``extract_details`` first processes all
    available detail pages, and the links are then joined to its store. Each page is therefore read once,
    even if its run spans many batches. A listing's detail pages must arrive before the listing itself.
    """
    page_store, details_stream, last_saved_batch_id = (
        output.pages(board),
        extract_details(detail_pages, output, board),
        None,
    )

    def write_daily_jobs(jobs: DataFrame, may_be_replay: bool) -> None:
        if may_be_replay and output.jobs.exists():
            output.jobs.remove_parts(jobs.select("snapshot_date", "page_id"))
        output.jobs.append(jobs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_saved_batch_id
        # A batch can be a replay of an interrupted one only if it does not directly follow a completed batch.
        may_be_replay, last_saved_batch_id = last_saved_batch_id != batch_id - 1, None
        extracted_links = extract_job_links(spread(batch_df, "page_id"), board)
        (links, n_links), _ = run_concurrently(
            output.spark,
            lambda: materialize_and_count(extracted_links),
            details_stream.catch_up,
        )
        jobs = repartition_by_day_and_bucket(
            page_store.attach_details(links, build_run_predicate(links), n_links),
            n_links,
        )
        run_concurrently(
            output.spark,
            lambda: write_daily_jobs(jobs, may_be_replay),
            lambda: output.company_jobs.update(jobs),
        )
        last_saved_batch_id = batch_id

    return StreamJob(
        listing_pages.writeStream.foreachBatch(process_batch),
        f"{output.root}/job_stream",
        output.jobs.read,
    )


def posting_alerts(
    listing_pages: DataFrame, root: str, board: JobBoard = DEFAULT_BOARD
) -> StreamJob:
    """Emit one alert per company and link the first time that pair is seen.

    Links are anti-joined against the stored alerts, so batch replays are idempotent. Each task
    deduplicates its links before the shuffle.
    """
    key_cols = ["company", "link_url"]
    schema = "company string, link_url string, page_id bigint, job_name string"
    alerts_table = KeyedTable(
        listing_pages.sparkSession, f"{root}/alerts", key_cols, schema
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        links = extract_job_links(spread(batch_df, "page_id"), board).select(
            *alerts_table.schema.names, "pos"
        )
        latest_links = materialize(
            get_latest_per_key(links, key_cols, ["page_id", "pos"])
        )
        alerts_table.upsert(
            latest_links.join(
                alerts_table.read(matching=latest_links), key_cols, "left_anti"
            )
        )

    return StreamJob(
        listing_pages.writeStream.foreachBatch(process_batch), root, alerts_table.read
    )


def paired_links(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    root: str,
    board: JobBoard = DEFAULT_BOARD,
) -> StreamJob:
    """Join each job link to the first usable detail page captured within ``MAX_PAGE_DELAY_SECONDS`` after it.

    The detail columns are null until a matching page arrives. A stream-stream outer join would require a
    watermark and so would drop late rows. Instead, both sides are stored without their HTML, and each
    micro-batch recomputes the matches for the affected URLs.
    """
    spark = listing_pages.sparkSession
    page_schema = f"{_CAPTURE_SCHEMA}, job_id string"
    pages_table = KeyedTable(
        spark, f"{root}/pages", [*_PAGE_JOIN_KEYS, "page_id"], page_schema
    )
    pair_schema = f"{_CAPTURE_SCHEMA}, pos int, detail_page_id bigint, job_id string"
    pairs_table = KeyedTable(
        spark, f"{root}/table", [*_PAGE_JOIN_KEYS, "page_id", "pos"], pair_schema
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_rows = materialize(batch_df)
        stored_links = pairs_table.read(
            matching=new_rows.select(*_PAGE_JOIN_KEYS)
        ).drop("detail_page_id", "job_id")
        stored_rows = stored_links.unionByName(
            pages_table.read(matching=new_rows.select(*_PAGE_JOIN_KEYS)),
            allowMissingColumns=True,
        )
        run_concurrently(
            spark,
            lambda: pairs_table.upsert(
                _match_links_to_next_page(new_rows.unionByName(stored_rows).distinct())
            ),
            lambda: pages_table.upsert(new_rows.filter("pos IS NULL")),
        )

    links = extract_job_links(listing_pages, board).select(
        *_PAGE_JOIN_KEYS, "page_id", "fetched_at", "pos"
    )
    captures = detail_pages.filter(has_html()).select(
        "run_id",
        F.col("url").alias("link_url"),
        "page_id",
        "fetched_at",
        job_id("html", board).alias("job_id"),
    )
    links_and_pages = links.unionByName(captures, allowMissingColumns=True)
    return StreamJob(
        links_and_pages.writeStream.foreachBatch(process_batch), root, pairs_table.read
    )


def _match_links_to_next_page(links_and_pages: DataFrame) -> DataFrame:
    """Match each link to the next page captured for its run and URL within the delay limit (a forward as-of join).

    Rows are sorted newest first, so the closest preceding page in that order is the first one captured
    at or after the link. Page rows have a null ``pos``.
    """
    is_page = F.isnull("pos")
    with_page_struct = links_and_pages.withColumn(
        "page", F.when(is_page, F.struct("page_id", "fetched_at", "job_id"))
    )
    newest_first = [F.desc("fetched_at"), F.asc_nulls_first("pos"), F.desc("page_id")]
    delay_micros = F.unix_micros("next_page.fetched_at") - F.unix_micros("fetched_at")
    matched_page = F.when(
        delay_micros <= MAX_PAGE_DELAY_SECONDS * 1_000_000, F.col("next_page")
    )
    links = with_previous_value(
        with_page_struct, _PAGE_JOIN_KEYS, newest_first, "page", "next_page"
    ).filter(~is_page)
    return links.withColumns(
        {"detail_page_id": matched_page["page_id"], "job_id": matched_page["job_id"]}
    )
