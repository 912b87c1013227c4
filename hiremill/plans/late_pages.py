"""Incrementally update a saved full run with late-arriving pages.

The cost scales with the new pages, not with the history. Only new pages are parsed as HTML, only the affected
visits are reprocessed, and the merged result is not rewritten: each pass saves just those visits' rows as a
*revision*, which ``read_merged`` overlays on the full run's result (merge-on-read). Revisions are periodically
compacted into one, so a reader opens only a few regardless of how many passes have run.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import materialize_and_count
from hiremill.operators.jobs import VISIT_KEY
from hiremill.operators.keyed import join_skewed
from hiremill.plans.crawl import VISIT_PART, settle, store_pages
from hiremill.plans.full_run import (
    JOBS_BACKUP,
    MERGED_COMPANIES,
    MERGED_JOBS,
    MERGED_RUNS,
    merge_with_directory,
)
from hiremill.plans.output import Output
from hiremill.sinks.stamped import StampedDataset

MERGE_REVISIONS = "merge_revisions"
# Number of revisions a merged result can accumulate before they are compacted.
MAX_REVISIONS = 16

# Marks a compacted revision, which supersedes all earlier ones and sorts directly after the last of them.
_COMPACTED_MARKER = "-folded-"


def apply_late_pages(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    output: Output,
    stamp: str,
    board: JobBoard = DEFAULT_BOARD,
) -> DataFrame:
    """Update the saved jobs and the latest merged result as if these pages had arrived on time.

    Any pages may be passed, in any batches and more than once: a page that is already stored, or is
    superseded by a later capture, has no effect. Returns the new outcomes of the visits that were revised
    in the merged result. After an interruption, the next call completes the work, even if it is given no
    pages. Stamps must increase with each pass.
    """
    base_stamp = _latest_merge_stamp(output)
    store_pages(listing_pages, detail_pages, output, board)
    batch_id = output.next_sitting
    jobs = settle(output, board=board)
    revised_outcomes = _build_merge_revision(output, base_stamp, stamp, batch_id, jobs)
    if (
        len(_active_revision_stamps(_revisions_dataset(output, base_stamp)))
        > MAX_REVISIONS
    ):
        compact_revisions(output)
    return revised_outcomes


def read_merged(output: Output) -> DataFrame:
    """Read the latest full run's merged result, replacing each revised visit's rows with its latest revision."""
    base_stamp = _latest_merge_stamp(output)
    merged = output.stamped(MERGED_JOBS).read(base_stamp)
    revisions = _revisions_dataset(output, base_stamp)
    if not (stamps := _active_revision_stamps(revisions)):
        return merged
    revised = output.spark.read.schema(merged.schema).parquet(
        *map(revisions.folder, stamps)
    )
    latest_batches = _latest_sitting_per_visit(revised)
    unchanged = join_skewed(
        merged, latest_batches.select(VISIT_KEY), VISIT_KEY, "left_anti"
    )
    return unchanged.union(
        join_skewed(
            revised.filter("pos IS NOT NULL"),
            latest_batches,
            latest_batches.columns,
            "left_semi",
        )
    )


def compact_revisions(output: Output) -> tuple[int, int]:
    """Compact the latest merge's revisions into one without superseded rows, and return row counts before and after.

    ``read_merged`` returns the same rows throughout, even after an interruption. No files are deleted.
    """
    base_stamp = output.stamped(MERGED_JOBS).newest_stamp()
    if base_stamp is None or not (
        stamps := _active_revision_stamps(
            revisions := _revisions_dataset(output, base_stamp)
        )
    ):
        return 0, 0
    revised = compacted = output.spark.read.parquet(*map(revisions.folder, stamps))
    if len(stamps) > 1:
        latest_batches = _latest_sitting_per_visit(revised)
        current_rows = join_skewed(
            revised, latest_batches, latest_batches.columns, "left_semi"
        ).hint("rebalance")
        # An interrupted attempt leaves an incomplete folder behind, so use a unique name each time.
        compacted = revisions.save(
            current_rows, f"{stamps[-1]}{_COMPACTED_MARKER}{uuid.uuid4().hex}"
        )
    return revised.count(), compacted.count()


def with_revision_flags(merged: DataFrame, output: Output) -> DataFrame:
    """Add ``redone`` (the visit was reprocessed) and ``old_status`` (from the full run) to ``read_merged`` rows.

    ``old_status`` is null for a job that comes from a different capture of its listing.
    """
    job_key = [*VISIT_KEY, "page_id", "pos"]
    backup = output.stamped(JOBS_BACKUP).read(_latest_merge_stamp(output))
    joined = merged.join(
        backup.select(*job_key, F.struct("sitting", "status").alias("_old")),
        job_key,
        "left",
    )
    flag_cols = {
        "redone": ~F.col("_old.sitting").eqNullSafe(F.col("sitting")),
        "old_status": F.col("_old.status"),
    }
    return joined.withColumns(flag_cols).drop("_old")


def _build_merge_revision(
    output: Output, base_stamp: str, stamp: str, batch_id: int, batch_jobs: DataFrame
) -> DataFrame:
    """Save a revision for the visits reprocessed since the last merge or revision, and return their outcomes.

    Each revised visit also gets a marker row with a null ``pos``, which acts as a tombstone if it has no jobs left.
    ``batch_jobs`` were just saved by the current batch, whose ``sitting`` is ``batch_id``. Only jobs from
    earlier batches that were never merged are read back from storage.
    """
    revisions = _revisions_dataset(output, base_stamp)
    runs = output.stamped(MERGED_RUNS).read(base_stamp)
    last_stamp = revisions.newest_stamp()
    (last_merged_batch_id,) = (
        (revisions.read(last_stamp) if last_stamp else runs)
        .select(F.max("sitting"))
        .first()
    )
    recent_outcomes = output.outcomes.read(
        recent=F.col("sitting") > last_merged_batch_id
    )
    revised_outcomes, n_revised = materialize_and_count(
        join_skewed(recent_outcomes, runs.select("run_id"), ["run_id"], "left_semi")
    )
    if n_revised:
        if last_stamp and stamp <= last_stamp:
            raise ValueError(
                f"the stamp {stamp} does not follow that of the last revision, {last_stamp}"
            )
        jobs = join_skewed(
            batch_jobs, revised_outcomes.select(VISIT_PART), VISIT_PART, "left_semi"
        )
        earlier_outcomes = revised_outcomes.filter(F.col("sitting") < batch_id)
        jobs = jobs.unionByName(
            output.jobs.read_parts(earlier_outcomes.select(VISIT_PART))
        )
        merged = merge_with_directory(
            jobs,
            output.stamped(MERGED_COMPANIES).read(base_stamp),
            narrow_to=revised_outcomes,
        )
        revisions.save(
            merged.unionByName(
                revised_outcomes.select(*VISIT_KEY, "sitting"), allowMissingColumns=True
            ),
            stamp,
        )
    return revised_outcomes


def _active_revision_stamps(revisions: StampedDataset) -> list[str]:
    """Return the stamps of the latest compacted revision and all later revisions, oldest first."""
    stamps = []
    for stamp in revisions.newest_first():
        stamps.append(stamp)
        if _COMPACTED_MARKER in stamp:
            break
    return stamps[::-1]


def _latest_sitting_per_visit(revised: DataFrame) -> DataFrame:
    return revised.groupBy(VISIT_KEY).agg(F.max("sitting").alias("sitting"))


def _latest_merge_stamp(output: Output) -> str:
    if (stamp := output.stamped(MERGED_JOBS).newest_stamp()) is None:
        raise FileNotFoundError(f"no full run has been saved under {output.root}")
    return stamp


def _revisions_dataset(output: Output, base_stamp: str) -> StampedDataset:
    return output.stamped(f"{MERGE_REVISIONS}/{base_stamp}")
