"""Incrementally maintain the company table from a stream of feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.execution import materialize, spread
from hiremill.operators.keyed import get_latest_per_key
from hiremill.sinks.stored_table import KeyedTable
from hiremill.sources.feeds import scan_feeds, unusable_feeds
from hiremill.streaming.job import StreamJob

_FIELDS = ["id", "name", "website", "team_size"]
_COMPANY_SCHEMA = """
    slug string, feed_id bigint, id bigint, name string, website string, team_size bigint,
    first_seen timestamp, last_seen timestamp, n_feeds bigint"""


def get_rejected_feeds_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table where ``company_directory`` records rejected feeds."""
    schema = "feed_id bigint, workspace_id bigint, fetched_at timestamp, problem string"
    return KeyedTable(spark, f"{root}/unusable_feeds", ["feed_id"], schema)


def company_directory(feeds: DataFrame, root: str) -> StreamJob:
    """Build a job that keeps one row per slug with the values from its latest feed, regardless of arrival order."""
    spark = feeds.sparkSession
    table = KeyedTable(spark, f"{root}/table", ["slug"], _COMPANY_SCHEMA)
    rejected_table = get_rejected_feeds_table(spark, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip batches replayed after a restart: merging one again would double-count its feeds.
        if batch_id <= table.progress.get("batch_id", -1):
            return
        scanned_feeds = materialize(scan_feeds(spread(batch_df, "feed_id"), _FIELDS))
        rejected_table.upsert(unusable_feeds(scanned_feeds))
        table.merge(
            _to_company_updates(scanned_feeds), _merge_by_slug, {"batch_id": batch_id}
        )

    return StreamJob(feeds.writeStream.foreachBatch(process_batch), root, table.read)


def _to_company_updates(scanned_feeds: DataFrame) -> DataFrame:
    """Keep the last entry per slug and feed, and convert it to a company row with ``n_feeds`` set to 1."""
    entries = scanned_feeds.filter("slug IS NOT NULL").select(
        "slug", "feed_id", "ord", "fetched_at", *_FIELDS
    )
    return get_latest_per_key(entries, ["slug", "feed_id"], ["ord"]).selectExpr(
        "slug",
        "feed_id",
        *_FIELDS,
        "fetched_at AS first_seen",
        "fetched_at AS last_seen",
        "1L AS n_feeds",
    )


def _merge_by_slug(rows: DataFrame) -> DataFrame:
    aggregated = rows.groupBy("slug").agg(
        F.max_by(F.struct("feed_id", *_FIELDS), F.struct("last_seen", "feed_id")).alias(
            "newest"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_feeds").alias("n_feeds"),
    )
    return aggregated.select("*", "newest.*").drop("newest")
