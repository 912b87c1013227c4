"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming queries keep state for every row they have counted, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoints once the DataFrames that reference them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many similar plans, and the default codegen cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("hiremill").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
