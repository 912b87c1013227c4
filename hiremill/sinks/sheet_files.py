"""Read and write sheets as UTF-8 CSV, each in its own directory and with its exact header.

Spark's CSV writer uses one header for all files and rejects column names that differ only in case, so
records are formatted here and written through ``named_files``.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import materialize
from hiremill.frames import to_struct_type, create_empty_df
from hiremill.functions.csv_text import join_cells
from hiremill.operators.sheets import Sheets
from hiremill.sinks.named_files import write_small_files
from hiremill.sources.csv_files import explode_records, split_csv_records

# Each file is read back as a single value, so cap its size.
RECORDS_PER_PART = 10_000
_PART_FILE_NAME = "part-00000.csv"
_PART_KEY = ["workspace_id", "part"]
_PART_TEXT_SCHEMA = "text string, workspace_id bigint, part bigint"
_TASK_BYTES, _OPENING_BYTES = 16 << 20, 32 << 10


def replace_sheets(sheets: Sheets, keys: Sequence[str], path: str) -> None:
    """Write one file per value of ``keys``, overwriting that sheet's previous file. Each must fit in one task."""
    write_small_files(_to_csv_lines(sheets, keys), path)


def write_sheets(
    sheets: Sheets, path: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Write ``workspace_id=<id>/part=<n>`` partitions under a new directory. Each part repeats the header."""
    if storage.exists(sheets.records.sparkSession, path):
        raise FileExistsError(path)
    records = sheets.records.withColumn(
        "part", F.expr(f"(record_no - 1) div {records_per_part}")
    )
    record_counts = records.groupBy("workspace_id").count()
    part_numbers = F.expr(f"sequence(0, greatest(count - 1, 0) div {records_per_part})")
    headers = sheets.headers.join(record_counts, "workspace_id", "left").withColumn(
        "part", F.explode(part_numbers)
    )
    write_small_files(_to_csv_lines(Sheets(headers, records), _PART_KEY), path)
    storage.create_text(records.sparkSession, f"{path}/_SUCCESS", "")


def read_sheets(spark: SparkSession, path: str, keep_empty: bool = True) -> Sheets:
    """Read ``write_sheets`` output. If ``keep_empty`` is false, sheets with no records are excluded."""
    parts = materialize(split_csv_records(_read_part_files(spark, path)))
    record_offset = F.sum("size").over(
        Window.partitionBy("workspace_id").orderBy("part")
    ) - F.col("size")
    offsets = parts.select(*_PART_KEY, F.size("records").alias("size")).select(
        *_PART_KEY, record_offset.alias("before")
    )
    records = explode_records(parts.join(offsets, _PART_KEY))
    included_parts = parts if keep_empty else parts.filter(F.size("records") > 0)
    return Sheets(
        included_parts.filter("part = 0").select("workspace_id", "header"),
        records.selectExpr("workspace_id", "before + record_no AS record_no", "cells"),
    )


def _read_part_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file into a ``text`` value, using a separate session tuned for many small directories.

    By default Spark launches one listing task per directory and packs small files into tasks by file count,
    which assigns all the largest files to one task.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        # Spark rejects changes to application-wide settings, which the new session shares anyway.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    reader_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", _TASK_BYTES)
    reader_session.conf.set("spark.sql.files.openCostInBytes", _OPENING_BYTES)
    file_contents = reader_session.read.text(path, wholetext=True).withColumnRenamed(
        "value", "text"
    )
    return create_empty_df(spark, _PART_TEXT_SCHEMA).union(
        file_contents.to(to_struct_type(_PART_TEXT_SCHEMA))
    )


def _to_csv_lines(sheets: Sheets, keys: Sequence[str]) -> DataFrame:
    headers = sheets.headers.select(
        *keys, F.lit(0).alias("record_no"), join_cells("header").alias("line")
    )
    lines = headers.union(
        sheets.records.select(*keys, "record_no", join_cells("cells"))
    )
    path = F.concat_ws(
        "/",
        *(F.concat(F.lit(f"{key}="), lines[key].cast("string")) for key in keys),
        F.lit(_PART_FILE_NAME),
    )
    return lines.select(path.alias("path"), F.col("record_no").alias("place"), "line")
