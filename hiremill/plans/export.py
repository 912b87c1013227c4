"""Export each workspace's saved results as single dated files, with the names that downstream tools expect."""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import materialize, materialize_as_table, run_concurrently
from hiremill.frames import string_array_literal
from hiremill.functions.csv_text import join_cells
from hiremill.functions.text import empty_if_null
from hiremill.operators.jobs import VISIT_KEY
from hiremill.operators.keyed import join_skewed
from hiremill.operators.records import to_export_format
from hiremill.operators.sheets import Sheets, companies_to_sheets
from hiremill.plans.merge import read_latest_merge
from hiremill.plans.output import Output
from hiremill.schemas import JOB_HEADERS
from hiremill.sinks.files import JSON_OPTIONS
from hiremill.sinks.named_files import (
    estimate_file_size,
    is_large_file,
    write_files,
    write_json_arrays,
)
from hiremill.sources.feeds import with_leaves

_DAY = ["workspace_id", "snapshot_date"]
_SERIES_KEY = ["workspace_id", "name"]
_FILE_KEY = [*_SERIES_KEY, "dated", "form"]
_JOBS_FILE_PREFIX = "all_jobs"


def export_folders(output: Output, root: str, stamp: str) -> None:
    """Write the following files to ``<root>/<workspace_id>/result``, where D is a date formatted as ``yyyyMMdd``:

    - ``all_hiring_companies_D.json`` and ``.csv`` for every snapshot, in feed order. The JSON preserves
      nesting and unknown keys. The CSV starts with a byte order mark, and is skipped if it has no columns.
    - ``all_jobs_D.json`` and ``.csv`` for every day with crawled jobs, in crawl order and export format.
    - ``all_jobs_company_info_<stamp>.csv`` with the records of the latest merge, if there are any.

    Files with the same names are overwritten; all others are kept. Consumers treat the most recently
    modified file as current, so each workspace's latest dates are written after its older ones.
    """
    storage.create_folder(output.spark, root)
    lines = _company_lines(output).union(_job_lines(output))
    if merged := read_latest_merge(output, keep_empty=False):
        lines = lines.union(_sheet_lines(merged, "all_jobs_company_info", F.lit(stamp)))

    lines = materialize(lines)
    files = materialize_as_table(_list_files(lines))
    lines = lines.union(_job_header_lines(files))
    latest_files = files.filter("is_newest").select(_FILE_KEY)
    large_files = (
        files.filter(is_large_file(output.spark, "size"))
        .select(_path(), "size", "is_newest")
        .collect()
    )
    older_large_sizes = {
        path: size for path, size, is_newest in large_files if not is_newest
    }
    latest_large_sizes = {
        path: size for path, size, is_newest in large_files if is_newest
    }

    _write(
        join_skewed(lines, latest_files, _FILE_KEY, "left_anti"),
        root,
        older_large_sizes,
    )
    if not storage.qualify_path(output.spark, root).startswith("file:"):
        # Object store modification times have one-second resolution.
        time.sleep(1)
    _write(
        join_skewed(lines, latest_files, _FILE_KEY, "left_semi"),
        root,
        latest_large_sizes,
    )


def _list_files(lines: DataFrame) -> DataFrame:
    """Return each file with its estimated ``size`` and an ``is_newest`` flag within its workspace and name prefix."""
    files = lines.groupBy(_FILE_KEY).agg(estimate_file_size().alias("size"))
    is_newest = F.isnotnull("workspace_id") & (
        F.col("dated") == F.max("dated").over(Window.partitionBy(_SERIES_KEY))
    )
    return files.withColumn("is_newest", is_newest)


def _write(lines: DataFrame, root: str, large_sizes: Mapping[str, int]) -> None:
    def write_format(file_format: str, writer: Callable[..., None]) -> None:
        format_sizes = {
            path: size
            for path, size in large_sizes.items()
            if path.endswith(file_format)
        }
        writer(
            lines.filter(F.col("form") == file_format).select(_path(), "place", "line"),
            root,
            format_sizes,
        )

    run_concurrently(
        lines.sparkSession,
        lambda: write_format("csv", write_files),
        lambda: write_format("json", write_json_arrays),
    )


def _path() -> Column:
    return F.format_string("%d/result/%s_%s.%s", *_FILE_KEY).alias("path")


def _company_lines(output: Output) -> DataFrame:
    companies = materialize(
        with_leaves(output.companies.read().select(*_DAY, "ord", "record"))
    )
    sheets = companies_to_sheets(companies, _DAY)
    prefix = "all_hiring_companies"
    non_empty_sheets = Sheets(
        sheets.headers.filter("size(header) > 0"),
        sheets.records.filter("size(cells) > 0"),
    )
    json_lines = _build_export_lines(
        companies, prefix, _format_snapshot_date(), "json", ["ord"], F.col("record")
    )
    return json_lines.union(
        _sheet_lines(
            non_empty_sheets,
            prefix,
            _format_snapshot_date(),
            start="\N{BYTE ORDER MARK}",
        )
    )


def _job_lines(output: Output) -> DataFrame:
    """Serialize each job as JSON and CSV. Every JSON field except the remote flag is a string, empty if missing."""
    sort_cols = [*VISIT_KEY, "pos"]
    jobs = to_export_format(
        output.jobs.read().filter("workspace_id IS NOT NULL"), *_DAY, *sort_cols
    )
    values = (
        jobs[key].cast("boolean") if key == "is_remote" else empty_if_null(key)
        for key in JOB_HEADERS
    )
    json_line = F.to_json(
        F.struct(*(value.alias(key) for value, key in zip(values, JOB_HEADERS))),
        JSON_OPTIONS,
    )
    stacked_formats = F.stack(
        F.lit(2),
        F.lit("json"),
        json_line,
        F.lit("csv"),
        join_cells(F.array(*JOB_HEADERS)),
    )
    serialized_jobs = jobs.select(
        *_DAY, *sort_cols, stacked_formats.alias("form", "line")
    )
    return _build_export_lines(
        serialized_jobs,
        _JOBS_FILE_PREFIX,
        _format_snapshot_date(),
        F.col("form"),
        sort_cols,
        F.col("line"),
    )


def _job_header_lines(files: DataFrame) -> DataFrame:
    job_files = files.filter(
        (F.col("name") == _JOBS_FILE_PREFIX) & (F.col("form") == "csv")
    )
    return _build_export_lines(
        job_files,
        _JOBS_FILE_PREFIX,
        F.col("dated"),
        "csv",
        [],
        join_cells(string_array_literal(JOB_HEADERS)),
    )


def _sheet_lines(
    sheets: Sheets, prefix: str, date_suffix: Column, start: str = ""
) -> DataFrame:
    headers = _build_export_lines(
        sheets.headers,
        prefix,
        date_suffix,
        "csv",
        [],
        F.concat(F.lit(start), join_cells("header")),
    )
    return headers.union(
        _build_export_lines(
            sheets.records,
            prefix,
            date_suffix,
            "csv",
            ["record_no"],
            join_cells("cells"),
        )
    )


def _build_export_lines(
    rows: DataFrame,
    prefix: str,
    date_suffix: Column,
    file_format: Column | str,
    sort_cols: list[str],
    line: Column,
) -> DataFrame:
    """Project rows to a file key, sort key and line. Headers pass empty ``sort_cols`` so that they sort first."""
    sort_key = F.array(*sort_cols).cast("array<bigint>")
    projected = rows.select(
        "workspace_id", F.lit(prefix), date_suffix, F.lit(file_format), sort_key, line
    )
    return projected.toDF(*_SERIES_KEY, "dated", "form", "place", "line")


def _format_snapshot_date() -> Column:
    return F.replace(F.col("snapshot_date").cast("string"), F.lit("-"))
