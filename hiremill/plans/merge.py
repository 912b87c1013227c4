"""Merge each workspace's current jobs with its current companies, regardless of their schemas.

All workspaces are merged in a single join, with each record represented as an array of cell values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize, run_concurrently
from hiremill.functions.text import empty_if_null
from hiremill.operators.enrich import DROPPED_COLUMNS, NAME_COLUMNS, RENAMED_COLUMNS
from hiremill.operators.keyed import join_skewed, left_join_many_to_many
from hiremill.operators.open_columns import cells_at_positions, first_header_positions
from hiremill.operators.ordering import with_row_numbers
from hiremill.operators.sheets import Sheets
from hiremill.plans.output import Output
from hiremill.sinks.sheet_files import read_sheets, write_sheets
from hiremill.sources.csv_files import files_to_sheets, split_csv_records
from hiremill.sources.encodings import decode_files
from hiremill.sources.result_files import select_current_files

BACKUP_HEADERS = "job_files_backup/headers"
BACKUP_RECORDS = "job_files_backup/records"
MERGED_FILES = "merged_files"
MERGE_REPORTS = "reports/merges"

ROW_KEY = ["workspace_id", "job_row", "company_row"]


@dataclass(frozen=True)
class MergeResult:
    """The merged sheets, whose records include ``ROW_KEY``, and a ``report`` with one row per workspace."""

    sheets: Sheets
    report: DataFrame


def merge_files(files: DataFrame, output: Output, stamp: str) -> MergeResult:
    """Run ``merge_sheets`` on each workspace's current jobs and companies files, in any encoding."""
    current_files = select_current_files(files, ["companies", "jobs"]).select(
        "workspace_id", "dataset", "path", "content"
    )
    parsed_files = materialize(split_csv_records(decode_files(current_files)))
    return merge_sheets(
        files_to_sheets(parsed_files, "jobs"),
        files_to_sheets(parsed_files, "companies"),
        files,
        output,
        stamp,
    )


def merge_saved_datasets(output: Output, stamp: str) -> MergeResult:
    """Run ``merge_sheets`` on each workspace's latest day of saved jobs and its latest company snapshot."""
    latest_sheets = output.newest_sheets()
    workspaces = latest_sheets["jobs"].headers.unionByName(
        latest_sheets["companies"].headers
    )
    return merge_sheets(
        latest_sheets["jobs"], latest_sheets["companies"], workspaces, output, stamp
    )


def read_latest_merge(output: Output, keep_empty: bool = True) -> Sheets | None:
    """Read the latest merge result from its CSV files, or return ``None`` if no merge has run."""
    merges = output.stamped(MERGED_FILES)
    stamp = merges.newest_stamp()
    return (
        read_sheets(output.spark, merges.folder(stamp), keep_empty) if stamp else None
    )


def merge_sheets(
    jobs: Sheets, companies: Sheets, workspaces: DataFrame, output: Output, stamp: str
) -> MergeResult:
    """Back up the jobs, left-join them to the companies by name, and save each workspace's result as CSV.

    Follows the same rules as ``operators.enrich.enrich_by_name``. Any of ``workspaces`` that lacks a sheet
    or a join key column is skipped, and the reason is saved in the report's ``problem`` column. Additional
    metadata columns in the headers are also reported, as ``jobs_<column>`` and ``companies_<column>``.
    """
    _, job_records, layouts = run_concurrently(
        output.spark,
        lambda: output.stamped(BACKUP_HEADERS).save(jobs.headers, stamp),
        lambda: output.stamped(BACKUP_RECORDS).save(jobs.records, stamp),
        lambda: materialize(_resolve_merge_layouts(workspaces, jobs, companies)),
    )
    valid_layouts = layouts.filter("problem IS NULL")
    rows = materialize(_join_records(job_records, companies.records, valid_layouts))

    def save_files() -> Sheets:
        numbered = with_row_numbers(
            rows, ["workspace_id"], ["job_row", "company_row"], "record_no"
        )
        sheets = Sheets(valid_layouts.select("workspace_id", "header"), numbered)
        write_sheets(sheets, output.stamped(MERGED_FILES).folder(stamp))
        return sheets

    def save_report() -> DataFrame:
        return output.stamped(MERGE_REPORTS).save(
            _build_merge_report(layouts, rows), stamp
        )

    return MergeResult(*run_concurrently(output.spark, save_files, save_report))


def _resolve_merge_layouts(
    workspaces: DataFrame, jobs: Sheets, companies: Sheets
) -> DataFrame:
    """Return each workspace's company join ``key``, merged ``header`` and source column names, or its ``problem``."""

    def prefix_header_columns(sheets: Sheets, prefix: str) -> DataFrame:
        headers = sheets.headers.withColumn(
            "header", F.transform("header", empty_if_null)
        )
        return headers.toDF(
            *(
                column if column == "workspace_id" else f"{prefix}_{column}"
                for column in headers.columns
            )
        )

    def apply_renames(name: Column) -> Column:
        return F.coalesce(
            *(F.when(name == old, new) for old, new in RENAMED_COLUMNS.items()), name
        )

    problem = (
        F.when(F.isnull("jobs_header"), "no jobs file")
        .when(F.isnull("companies_header"), "no companies file")
        .when(
            F.array_position("jobs_header", "company") == 0,
            "the jobs have no company column",
        )
        .when(F.isnull("key"), "the companies have no name column")
    )
    source_columns = F.array_except(
        F.concat("jobs_header", "companies_header"), F.lit(list(DROPPED_COLUMNS))
    )
    return (
        workspaces.select("workspace_id")
        .distinct()
        .join(prefix_header_columns(jobs, "jobs"), "workspace_id", "left")
        .join(prefix_header_columns(companies, "companies"), "workspace_id", "left")
        .withColumn(
            "key",
            F.get(F.array_intersect(F.lit(list(NAME_COLUMNS)), "companies_header"), 0),
        )
        .withColumn("problem", problem)
        .withColumn("names", F.when(F.isnull("problem"), source_columns))
        .withColumn("renamed", F.transform("names", apply_renames))
        # If renaming produces duplicate column names, keep the first.
        .withColumn("header", F.array_distinct("renamed"))
        .withColumn(
            "sources",
            cells_at_positions(first_header_positions("header", "renamed"), "names"),
        )
        .drop("names", "renamed")
    )


def _align_records(
    records: DataFrame, layouts: DataFrame, header_column: str, key_name: Column
) -> DataFrame:
    """Reorder one join side's cells to match the merged header, and extract the join key as ``name``."""
    positions = layouts.select(
        "workspace_id",
        first_header_positions("sources", header_column).alias("places"),
        F.array_position(header_column, key_name).cast("int").alias("key_place"),
    )
    join_key = F.get("cells", F.col("key_place") - 1)
    joined = join_skewed(records, positions, ["workspace_id"], "inner")
    return joined.select(
        "workspace_id",
        "record_no",
        join_key.alias("name"),
        cells_at_positions("places").alias("cells"),
    )


def _join_records(
    job_records: DataFrame, company_records: DataFrame, layouts: DataFrame
) -> DataFrame:
    jobs = _align_records(job_records, layouts, "jobs_header", F.lit("company"))
    companies = _align_records(
        company_records, layouts, "companies_header", F.col("key")
    ).selectExpr(
        "workspace_id", "name", "record_no AS company_row", "cells AS company_cells"
    )
    merged_cells = F.zip_with(
        "company_cells",
        "cells",
        lambda company_cell, job_cell: F.coalesce(company_cell, job_cell),
    )
    joined = left_join_many_to_many(
        jobs.withColumnRenamed("record_no", "job_row"),
        companies,
        ["workspace_id", "name"],
    )
    return joined.select(*ROW_KEY, F.coalesce(merged_cells, "cells").alias("cells"))


def _build_merge_report(layouts: DataFrame, rows: DataFrame) -> DataFrame:
    match_counts = rows.groupBy("workspace_id").agg(
        F.count("company_row").alias("n_matched"),
        F.count_if(F.isnull("company_row")).alias("n_unmatched"),
    )
    with_added_columns = layouts.withColumn(
        "added_columns", F.array_except("header", "jobs_header")
    )
    summary = with_added_columns.drop(
        "header", "sources", "jobs_header", "companies_header"
    )
    return summary.join(match_counts, "workspace_id", "left").fillna(0)
