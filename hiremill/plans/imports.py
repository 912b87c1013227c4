"""Import single files that are too large for one process: a CSV job archive and a JSON Lines feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import materialize, run_concurrently
from hiremill.functions.urls import listing_url
from hiremill.plans.output import Output
from hiremill.schemas import JOB_HEADERS
from hiremill.sources.csv_files import cast_job_fields
from hiremill.sources.feeds import ALL_FIELDS, scan_feed_lines
from hiremill.sources.large_csv import read_large_csv
from hiremill.sources.lines import with_row_number, read_lines

IMPORTED_JOBS = "imported_jobs"
IMPORTED_COMPANIES = "imported_companies"
REJECTED_LINES = "reports/set_aside_lines"


class ImportedFeed(NamedTuple):
    """A feed's saved ``objects`` and its rejected lines (``set_aside``). Together they cover every ``ord``."""

    objects: DataFrame
    set_aside: DataFrame


def import_jobs(
    path: str, output: Output, stamp: str, split_bytes: int | None = None
) -> DataFrame:
    """Save the records of one job CSV file as a typed table with a 1-based ``record_no``, and return it.

    Columns are matched by exact header name, using the first of any duplicates. Missing columns are null.
    """
    _, header, records = read_large_csv(output.spark, path, split_bytes)
    cells = [
        F.get("cells", header.index(name) if name in header else -1)
        for name in JOB_HEADERS
    ]
    return output.stamped(IMPORTED_JOBS).save(
        records.select("record_no", *cast_job_fields(cells)), stamp
    )


def import_feed(
    path: str,
    output: Output,
    stamp: str,
    board: JobBoard = DEFAULT_BOARD,
    split_bytes: int | None = None,
) -> ImportedFeed:
    """Save the objects of one JSON Lines file as an ordered work list, without shuffling any lines.

    ``ord`` is the 0-based line number. Each object keeps its raw ``record`` alongside the typed fields; those
    with a slug also get a consecutive ``position`` and a ``listing_url``. All other lines are rejected
    and saved with their ``state`` and ``text``, with invalid UTF-8 bytes replaced by U+FFFD.
    """
    lines = with_row_number(read_lines(output.spark, path, split_bytes), "ord")
    parsed = materialize(scan_feed_lines(lines.select("split", "ord", "line")))
    companies = with_row_number(parsed.filter("state = 'company'"), "position")
    objects = companies.unionByName(
        parsed.filter("state = 'no_slug'"), allowMissingColumns=True
    ).select(
        "ord",
        "state",
        "position",
        listing_url("slug", board).alias("listing_url"),
        *ALL_FIELDS,
        "text"
    )
    rejected_lines = parsed.filter("state IN ('malformed', 'not_object')").select(
        "ord", "state", "text"
    )
    saved = run_concurrently(
        output.spark,
        lambda: output.stamped(IMPORTED_COMPANIES).save(
            objects.withColumnRenamed("text", "record"), stamp
        ),
        lambda: output.stamped(REJECTED_LINES).save(rejected_lines, stamp),
    )
    return ImportedFeed(*saved)
