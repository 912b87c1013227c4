"""Per-run outputs, stored in directories named by a timestamp with second precision."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hiremill import storage


def make_stamp(run_time: datetime | None = None) -> str:
    """Format ``run_time`` (default: now) as a UTC ``yyyyMMdd_HHmmss`` timestamp."""
    return (run_time or datetime.now(UTC)).astimezone(UTC).strftime("%Y%m%d_%H%M%S")


class StampedDataset:
    """A dataset with one directory per timestamp, under a dedicated root to isolate it from other datasets.

    Each timestamp is write-once; writing it again raises an error.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folder(self, timestamp: str) -> str:
        return f"{self.root}/{timestamp}"

    def save(self, rows: DataFrame, timestamp: str) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
        rows.write.parquet(self.folder(timestamp))
        return self.spark.read.schema(rows.schema).parquet(self.folder(timestamp))

    def is_complete(self, timestamp: str) -> bool:
        return storage.exists(self.spark, f"{self.folder(timestamp)}/_SUCCESS")

    def newest_first(self) -> Iterator[str]:
        """Iterate over the timestamps of completed writes, latest first. Success markers are checked lazily."""
        return filter(
            self.is_complete, reversed(storage.list_names(self.spark, self.root))
        )

    def newest_stamp(self) -> str | None:
        """Return the timestamp of the latest completed write, if any."""
        return next(self.newest_first(), None)

    def read(self, timestamp: str | None = None) -> DataFrame:
        """Read the Parquet data for ``timestamp`` (default: the latest completed write)."""
        timestamp = timestamp or self.newest_stamp()
        if timestamp is None:
            raise FileNotFoundError(f"nothing has been saved under {self.root}")
        return self.spark.read.parquet(self.folder(timestamp))
