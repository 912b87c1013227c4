"""Build the ``job_snapshots`` and ``company_snapshots`` tables from the crawl jobs' output.

These tables feed the market reports, histories and models. Both are partitioned by day and refreshed
incrementally: a run rewrites only the partitions whose source files have changed since the previous run.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import run_concurrently
from hiremill.frames import to_struct_type
from hiremill.functions import json_values
from hiremill.functions.text import capture
from hiremill.operators.ordering import with_row_numbers
from hiremill.operators.records import with_placeholders
from hiremill.plans.output import Output
from hiremill.schemas import TABLES
from hiremill.sinks.company_files import CompanySnapshots
from hiremill.sinks.daily_jobs import DailyJobs
from hiremill.sinks.files import days_to_partitions, overwrite_partitions
from hiremill.sources.folders import read_folder
from hiremill.sources.tables import table_path

# row_id = epoch day * ROW_IDS_PER_DAY + row number within the day, so partitions can be rebuilt independently.
ROW_IDS_PER_DAY = 10**12


def build_snapshot_tables(output: Output, data_dir: str) -> None:
    """Refresh both tables in ``data_dir`` from the saved daily jobs and company snapshots."""
    run_concurrently(
        output.spark,
        lambda: _refresh_table(
            data_dir, "job_snapshots", output.jobs, _to_job_snapshots
        ),
        lambda: _refresh_table(
            data_dir, "company_snapshots", output.companies, _to_company_snapshots
        ),
    )


def _to_job_snapshots(jobs: DataFrame) -> DataFrame:
    numbered = _with_row_ids(jobs, ["fetched_at", "page_id", "pos", "position"])
    return with_placeholders(numbered).withColumnRenamed("fetched_at", "saved_at")


def _to_company_snapshots(companies: DataFrame) -> DataFrame:
    """Add row ids and parse each data column from its JSON key. Missing keys and type mismatches yield null."""
    fields = to_struct_type(TABLES["company_snapshots"]).fields[2:]
    json_keys = [
        "isHiring" if field.name == "is_hiring" else field.name for field in fields
    ]
    numbered = _with_row_ids(companies, ["fetched_at", "feed_id", "ord"])
    parsed = numbered.withColumn(
        "members",
        json_values.members(json_values.add_type_markers("record"), json_keys),
    )
    values = (
        json_values.get_typed_member(parsed.members, key, field.dataType)
        for key, field in zip(json_keys, fields)
    )
    return parsed.select(
        "row_id",
        "snapshot_date",
        *(value.alias(field.name) for value, field in zip(values, fields)),
    )


def _with_row_ids(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered = with_row_numbers(rows, ["snapshot_date"], order_by, "row_id")
    return numbered.withColumn(
        "row_id", F.unix_date("snapshot_date") * ROW_IDS_PER_DAY + F.col("row_id")
    )


def _refresh_table(
    data_dir: str,
    table_name: str,
    source: DailyJobs | CompanySnapshots,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite changed partitions. Digests are committed after the write, so the next run retries an interrupted one."""
    state_store = storage.VersionedJsonStore(
        source.spark, f"{data_dir}/_built/{table_name}", {"days": {}}
    )
    last_state = state_store.newest()
    current_digests = _compute_partition_digests(source.spark, source.json_path)
    changed_days = sorted(
        {
            date.fromisoformat(day)
            for day, _ in last_state["days"].items() ^ current_digests.items()
        }
    )
    if changed_days or not last_state["version"]:
        rows = transform(source.read(changed_days)).select(
            to_struct_type(TABLES[table_name]).names
        )
        overwrite_partitions(
            rows,
            ["snapshot_date"],
            days_to_partitions(changed_days),
            DataFrameWriter.parquet,
            table_path(data_dir, table_name),
        )
        state_store.record(last_state | {"days": current_digests})


def _compute_partition_digests(spark: SparkSession, path: str) -> dict[str, int]:
    """Hash each date partition's file names. This detects changes because writes never reuse a file name."""
    if not storage.exists(spark, path):
        return {}
    files = read_folder(spark, path).withColumn(
        "day", capture("path", r"\Asnapshot_date=([^/]+)/")
    )
    return dict(
        files.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(F.bit_xor(F.xxhash64("path")))
        .collect()
    )
