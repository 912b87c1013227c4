"""Shared building blocks for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hiremill.sinks.stored_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its stored output.

    The checkpoint is stored under ``root``, so a job recreated with the same root resumes where it stopped.
    None of these jobs sets a watermark, so late rows are never dropped.
    """

    writer: DataStreamWriter
    root: str
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="1 minute"``."""
        return (
            self.writer.option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def drain(self) -> DataFrame:
        """Process all available data and return the stored output."""
        self.catch_up()
        return self.read()


def materialize_aggregates(
    aggregates: DataFrame, keys: list[str], root: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregation into a stored table. Batch replays are idempotent."""
    table = KeyedTable(
        aggregates.sparkSession, f"{root}/table", keys, aggregates.schema
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(writer, root, table.read)
