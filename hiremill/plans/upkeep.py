"""Compact the crawl's state tables.

Every crawl session and micro-batch appends files to the page store and the page usage index, leaving
superseded rows in place. Processing late-arriving pages does the same to the merged result's revisions.
Compaction rewrites these tables without the superseded rows and adds buckets to stores that have grown. It does
not affect the results of later jobs. Like any writer, it must not run concurrently with others on the same output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import run_concurrently
from hiremill.frames import create_small_df
from hiremill.operators.jobs import VISIT_KEY
from hiremill.operators.keyed import join_skewed
from hiremill.plans.late_pages import compact_revisions
from hiremill.plans.output import Output


def compact_pages(
    output: Output, n_buckets: int | None = None, board: JobBoard = DEFAULT_BOARD
) -> DataFrame:
    """Compact the four tables, and return each one's ``rows_before`` and ``rows_after``.

    Each table is committed atomically and independently, so the job is safe to interrupt at any point. Tables
    that do not exist yet are skipped. No files are deleted, so in-flight readers can finish.
    """
    if n_buckets is not None and n_buckets < 1:
        raise ValueError("the number of buckets must be positive")
    page_store = output.pages(board)
    tasks = {
        # An interrupted crawl session may have saved jobs under a listing that has since been superseded.
        "listings": lambda: page_store.listings.compact(n_buckets, keep_traces=True),
        "details": lambda: page_store.details.compact(n_buckets),
        "page_uses": lambda: _compact_usage_records(output),
        "revisions": lambda: compact_revisions(output),
    }
    row_counts = [
        (name, *counts)
        for name, counts in zip(tasks, run_concurrently(output.spark, *tasks.values()))
    ]
    return create_small_df(
        output.spark,
        row_counts,
        "table_name string, rows_before bigint, rows_after bigint",
    )


def _compact_usage_records(output: Output) -> tuple[int, int]:
    """Keep only usage records from the session in each visit's outcome, deduplicating retries to the last attempt."""
    usage_index = output.page_uses
    join_keys = [*VISIT_KEY, "sitting"]

    def drop_superseded(usage_records: DataFrame) -> DataFrame:
        committed = join_skewed(
            usage_records,
            output.outcomes.read().select(join_keys),
            join_keys,
            "left_semi",
        )
        return committed.groupBy(*join_keys, "url", "is_listing").agg(
            F.max("used").alias("used")
        )

    if sizes_before := usage_index.folder_sizes:
        usage_index.fold(sizes_before, drop_superseded)
    return sum(sizes_before.values()), sum(usage_index.folder_sizes.values())
