"""Backfill the ``job_snapshots`` table from the workspaces' historical result folders.

A workspace usually holds several copies of a day's jobs, any of which may be truncated or missing. Each
day is loaded once, from the highest-priority copy that still has records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import materialize, run_concurrently
from hiremill.frames import to_struct_type, evaluate_once, posexplode_computed_array
from hiremill.functions import csv_text, json_values
from hiremill.functions.text import empty_if_null, matches_fully
from hiremill.operators.keyed import join_skewed
from hiremill.operators.open_columns import cells_at_positions, first_header_positions
from hiremill.operators.ordering import with_running_totals
from hiremill.operators.snapshots import list_dates
from hiremill.plans.snapshot_tables import ROW_IDS_PER_DAY
from hiremill.schemas import JOB_FIELDS, TABLES
from hiremill.sinks.files import partitioned_writer
from hiremill.sinks.stamped import StampedDataset
from hiremill.sources.csv_files import split_csv_records
from hiremill.sources.encodings import decode_files, decode_utf8_files
from hiremill.sources.result_files import RESULT_FOLDER, recency_sort_key
from hiremill.sources.tables import table_path

# File name pattern for each source type, highest priority first. Only the last type spans multiple files.
SOURCE_PATTERNS = {
    "csv": r"all_jobs_[0-9]{8}\.csv",
    "json": r"all_jobs_[0-9]{8}\.json",
    "backup": r"all_jobs_[0-9]{8}_backup\.csv",
    "company_files": r"jobs_info/[^/]+_[0-9]{8}\.json",
}

_DAY = ["snapshot_date", "workspace_id"]
_STRING_FIELD_HEADERS = {
    column: header for column, header, data_type in JOB_FIELDS if data_type == "string"
}
# The table's columns, plus each row's lineage and a digest of all files in the copy selected for its day.
_SCHEMA = f"""{TABLES["job_snapshots"]},
    workspace_id bigint, source string, file_id bigint, record_no bigint, copy_digest bigint"""


def backfill_jobs(files: DataFrame, data_dir: str, stamp: str) -> DataFrame:
    """Write the preferred copy of each workspace and day to ``job_snapshots`` in ``data_dir``, and return the table.

    Among duplicate files of one source type, the most recently modified is used. Strings are loaded
    unchanged, and missing values become empty strings. An existing partition is overwritten unless it came
    from the same files or from a higher-priority source. Input files are not modified; those without
    records are reported in ``unusable_files_dataset``.
    """
    spark = files.sparkSession
    path = table_path(data_dir, "job_snapshots")
    parsed = materialize(_parse(files))
    problem = (
        F.when(F.isnull("records"), "unreadable")
        .when(F.size("records") == 0, "no record")
        .alias("problem")
    )
    unusable = parsed.select("workspace_id", "file_id", "path", problem).filter(
        "problem IS NOT NULL"
    )

    def write_partitions() -> None:
        selected_files = _with_first_row_ids(_select_preferred_copies(parsed), path)
        rows = _extract_records(parsed.join(selected_files, "file_id")).select(
            to_struct_type(_SCHEMA).names
        )
        partitioned_writer(rows.hint("rebalance", *_DAY), _DAY).parquet(path)

    run_concurrently(
        spark,
        write_partitions,
        lambda: unusable_files_dataset(spark, data_dir).save(unusable, stamp),
    )
    return spark.read.schema(_SCHEMA).parquet(path)


def unusable_files_dataset(spark: SparkSession, data_dir: str) -> StampedDataset:
    return StampedDataset(spark, f"{data_dir}/reports/unusable_job_files")


def _parse(files: DataFrame) -> DataFrame:
    """Parse job files with a valid date into raw ``records`` and, for CSV, the field positions (``places``)."""
    source_matches = (
        F.when(matches_fully("path", f"(?:{RESULT_FOLDER})?{pattern}"), source_type)
        for source_type, pattern in SOURCE_PATTERNS.items()
    )
    source = F.coalesce(*source_matches)
    snapshot_date = F.regexp_replace(
        "path", r"(?s)\A.*_([0-9]{4})([0-9]{2})([0-9]{2})[^0-9]+\z", "$1-$2-$3"
    ).try_cast("date")
    metadata_cols = {
        "source": source,
        "snapshot_date": snapshot_date,
        "digest": F.xxhash64("file_id", "modified_at", "content"),
    }
    job_files = files.withColumns(metadata_cols).filter(
        "source IS NOT NULL AND year(snapshot_date) > 0"
    )

    is_csv = F.col("path").endswith(".csv")
    field_positions = first_header_positions(
        F.lit(list(_STRING_FIELD_HEADERS.values())), "header"
    )
    objects = F.filter(
        json_values.parse_array_items(F.col("text")), json_values.is_object
    )
    csv_files = (
        split_csv_records(decode_files(job_files.filter(is_csv)))
        .withColumn("places", field_positions)
        .drop("header", "encoding")
    )
    json_files = (
        decode_utf8_files(job_files.filter(~is_csv))
        .withColumn("records", objects)
        .drop("text")
    )
    return csv_files.unionByName(json_files, allowMissingColumns=True)


def _select_preferred_copies(parsed: DataFrame) -> DataFrame:
    """Return the files of each day's preferred copy, comparing only file metadata and record counts."""
    preference = F.struct(
        _source_priority("source"),
        F.when(F.col("source") != "company_files", recency_sort_key()),
    )
    usable = parsed.filter("size(records) > 0").withColumns(
        {"n_records": F.size("records"), "preference": preference}
    )
    copies = usable.groupBy(*_DAY, "preference").agg(
        F.bit_xor("digest").alias("copy_digest")
    )
    preferred_copies = copies.groupBy(_DAY).agg(
        F.min(F.struct("preference", "copy_digest")).alias("best")
    )
    selected_files = join_skewed(usable, preferred_copies, _DAY, "inner").filter(
        "preference = best.preference"
    )
    return selected_files.select(
        *_DAY, "source", "file_id", "modified_at", "n_records", "best.copy_digest"
    )


def _with_first_row_ids(selected_files: DataFrame, path: str) -> DataFrame:
    """Return the files that change the table, each with its first row ID.

    IDs continue from the date's highest stored ID, in file modification order.
    """
    last_id = F.unix_date("snapshot_date") * ROW_IDS_PER_DAY
    if storage.exists(selected_files.sparkSession, path):
        selected_files = materialize(selected_files)
        stored = selected_files.sparkSession.read.schema(_SCHEMA).parquet(path)
        stored = stored.filter(F.col("snapshot_date").isin(list_dates(selected_files)))
        stored_copies = stored.groupBy(_DAY).agg(
            F.first(F.struct("source", "copy_digest")).alias("stored")
        )
        should_overwrite = (
            _source_priority("source") <= _source_priority("stored.source")
        ) & (F.col("copy_digest") != F.col("stored.copy_digest"))
        changed_files = join_skewed(selected_files, stored_copies, _DAY).filter(
            F.isnull("stored") | should_overwrite
        )
        selected_files = join_skewed(
            changed_files,
            stored.groupBy("snapshot_date").agg(F.max("row_id").alias("last")),
            _DAY[:1],
        )
        last_id = F.coalesce("last", last_id)
    totals = with_running_totals(
        selected_files,
        ["snapshot_date"],
        ["modified_at", "file_id"],
        {"so_far": F.col("n_records")},
    )
    return totals.select(
        "file_id",
        "copy_digest",
        (last_id + totals.so_far - totals.n_records + 1).alias("first_id"),
    )


def _extract_records(selected_files: DataFrame) -> DataFrame:
    is_csv = F.isnotnull("places")
    record = F.col("record")
    parsed_cols = {
        "cells": csv_text.split_cells(F.when(is_csv, record)),
        "members": json_values.members(
            F.when(~is_csv, record), _STRING_FIELD_HEADERS.values()
        ),
    }
    string_cols = {
        column: empty_if_null(
            F.coalesce(
                F.col("picked")[index],
                json_values.get_member(F.col("members"), key, "string"),
            )
        )
        for index, (column, key) in enumerate(_STRING_FIELD_HEADERS.items())
    }
    index = F.col("index").cast("bigint")
    lineage_cols = {
        "row_id": F.col("first_id") + index,
        "record_no": index + 1,
        "saved_at": F.col("modified_at"),
    }
    records = posexplode_computed_array(
        selected_files, "records", "index", "record"
    ).withColumns(parsed_cols)
    selected_cells = evaluate_once(
        F.col("cells"), lambda cells: cells_at_positions("places", cells)
    )
    return records.withColumn("picked", selected_cells).withColumns(
        string_cols | lineage_cols
    )


def _source_priority(source_col: str) -> Column:
    return F.array_position(F.lit(list(SOURCE_PATTERNS)), F.col(source_col))
