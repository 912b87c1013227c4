"""Hash-bucketed ``snapshot_date=<day>/bucket=<number>`` partitions, with a bucket count that scales with the data.

Partitioning by key would create millions of small files, and a fixed bucket count suits only one data
volume. Instead, each write hashes its keys into ``n`` buckets numbered ``n`` to ``2n - 1``, where ``n`` is a
power of two sized to the write. A key lookup reads one partition for each ``n`` used on that date.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.operators.snapshots import list_dates

BUCKET_ROWS_SETTING = "spark.hiremill.rowsPerBucket"
BUCKET_ROWS = 100_000
PARTITION_COLUMNS = ["snapshot_date", "bucket"]


def get_rows_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_ROWS_SETTING, str(BUCKET_ROWS)))


def compute_bucket_count(spark: SparkSession, n_rows: int) -> int:
    return 1 << (max(n_rows - 1, 0) // get_rows_per_bucket(spark)).bit_length()


def assign_bucket(key: Column | str, n_buckets: int) -> Column:
    return (n_buckets + F.pmod(F.xxhash64(key), F.lit(n_buckets))).cast("int")


def list_partitions(
    spark: SparkSession, root: str, days: Iterable[date]
) -> set[tuple[date, int]]:
    entries = (
        (day, name)
        for day in days
        for name in storage.list_names(spark, f"{root}/snapshot_date={day}")
    )
    return {
        (day, int(name.removeprefix("bucket=")))
        for day, name in entries
        if name.startswith("bucket=")
    }


def find_partitions_for_keys(
    lookup_keys: DataFrame, key: str, root: str
) -> set[tuple[date, int]]:
    """Return the existing partitions that may contain a ``snapshot_date`` and ``key`` pair from ``lookup_keys``."""
    existing_partitions = list_partitions(
        lookup_keys.sparkSession, root, list_dates(lookup_keys)
    )
    bucket_counts = {
        1 << (bucket.bit_length() - 1) for _, bucket in existing_partitions
    }
    if bucket_counts <= {1}:
        return existing_partitions
    candidates = lookup_keys.select(
        "snapshot_date",
        F.explode(F.array(*(assign_bucket(key, n) for n in bucket_counts))),
    )
    return existing_partitions & set(map(tuple, candidates.distinct().collect()))
