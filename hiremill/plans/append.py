"""Append saved JSON job files to each workspace's daily jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.execution import materialize, run_concurrently
from hiremill.operators.keyed import join_skewed
from hiremill.operators.ordering import with_running_totals
from hiremill.schemas import JOB_COLUMNS
from hiremill.sinks.stamped import StampedDataset
from hiremill.sinks.stored_table import StoredTable
from hiremill.sources.json_files import explode_job_objects, parse_job_files

_DAY = ["workspace_id", "day_stamp"]


def append_job_files(files: DataFrame, root: str, stamp: str) -> DataFrame:
    """Append the records of daily and company files to the stored jobs, and return all stored jobs.

    Within a workspace and day, ``seq`` continues from the stored maximum: records from the daily file
    come first, then those from company files in modification order. Records are never deduplicated,
    but each ``file_id`` is ingested only once, so the job is idempotent. Unreadable files are treated
    as empty, reported and left unmodified. Only the days that receive new records are read.
    """
    spark = files.sparkSession
    table = StoredTable(
        spark, f"{root}/appended_jobs", cluster_by=["day_stamp", "workspace_id", "seq"]
    )
    parsed = materialize(parse_job_files(files))
    unreadable = parsed.filter("objects IS NULL").select(
        "workspace_id", "file_id", "path"
    )
    run_concurrently(
        spark,
        lambda: table.append(_assign_sequence_numbers(parsed, table)),
        lambda: unreadable_files(spark, root).save(unreadable, stamp),
    )
    return table.read()


def unreadable_files(spark: SparkSession, root: str) -> StampedDataset:
    return StampedDataset(spark, f"{root}/reports/unreadable_files")


def _assign_sequence_numbers(parsed: DataFrame, table: StoredTable) -> DataFrame:
    """Assign ``seq`` to new records. Offsets are summed per file, not per record, before the records are exploded."""
    record_counts = parsed.filter("size(objects) > 0").selectExpr(
        *_DAY, "is_daily", "modified_at", "file_id", "size(objects) AS n"
    )
    if table.exists():
        existing_jobs = table.read(
            matching=record_counts.select("day_stamp", "workspace_id")
        )
        ingested_files = materialize(
            existing_jobs.groupBy(*_DAY, "file_id").agg(F.max("seq").alias("seq"))
        )
        max_seq_per_day = ingested_files.groupBy(*_DAY).agg(
            F.max("seq").alias("n_stored")
        )
        record_counts = join_skewed(
            record_counts.join(ingested_files, "file_id", "left_anti"),
            max_seq_per_day,
            _DAY,
        )
    else:
        record_counts = record_counts.withColumn("n_stored", F.lit(0))
    totals = with_running_totals(
        record_counts,
        _DAY,
        [F.desc("is_daily"), "modified_at", "file_id"],
        {"so_far": F.col("n")},
    )
    offsets = totals.selectExpr(
        "file_id", "zeroifnull(n_stored) + so_far - n AS n_before"
    )
    records = explode_job_objects(parsed.join(offsets, "file_id"))
    return records.selectExpr(
        *_DAY, "n_before + record_no AS seq", "file_id", *JOB_COLUMNS
    )
