"""Read the lines of a single file of any size in parallel byte-range splits, preserving line order."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.frames import create_empty_df

MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 128 << 20


def read_lines(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Return each ``line`` as bytes, with the byte offset of its ``split`` and its 0-based ``index`` in that split.

    Only a line feed ends a line, and a leading UTF-8 byte order mark is dropped. Each task reads one
    split, in order. The default is one split per core, with the split size clamped between
    ``MIN_SPLIT_BYTES`` and ``MAX_SPLIT_BYTES``.
    """
    bytes_per_core = (
        storage.get_file_size(spark, path) // spark.sparkContext.defaultParallelism + 1
    )
    split_bytes = split_bytes or min(
        max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    # Spark recomputes file splits for every action, based on the current executor count and the config of
    # the session that opened the file. A dedicated session keeps the splits identical across passes.
    reader_session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        reader_session.conf.set(f"spark.sql.files.{setting}", split_bytes)
    reader_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = reader_session.read.text(
        re.sub(r"([][{}*?\\])", r"\\\1", path), lineSep="\n"
    ).select(
        "_metadata.file_block_start",
        _row_index_in_partition(),
        F.col("value").cast("binary"),
    )
    return create_empty_df(spark, "split bigint, index bigint, line binary").union(
        lines
    )


def with_row_number(lines: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based row number in file order, without shuffling the rows.

    Each partition must still hold exactly one ``split``, in order. Only one row per partition is broadcast.
    """
    split_offset = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("split")
    ) - F.col("count")
    offsets = (
        lines.groupBy("split").count().select("split", split_offset.alias("_before"))
    )
    joined = lines.withColumn(output_col, _row_index_in_partition()).join(
        F.broadcast(offsets), "split", "left"
    )
    return joined.withColumn(output_col, F.col(output_col) + F.col("_before")).drop(
        "_before"
    )


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
