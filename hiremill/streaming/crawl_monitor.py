"""Streaming metrics for running crawls: progress, site health and URLs to refetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize_as_table
from hiremill.operators.fetches import (
    classify_attempt,
    filter_attempts_within_limit,
    decision,
    find_failed_urls,
)
from hiremill.reports.crawls import task_succeeded
from hiremill.sinks.stored_table import KeyedTable
from hiremill.streaming.job import StreamJob, materialize_aggregates

_REQUEST_SCHEMA = "url string, request_id bigint, outcome string, http_status int, started_at timestamp"


def run_counters(tasks: DataFrame, root: str) -> StreamJob:
    """Build a job that tracks each run's success, failure and timeout counts and the index to resume from."""
    is_failed = ~task_succeeded()
    counters = (
        tasks.dropDuplicates(["task_id"])
        .groupBy("run_id")
        .agg(
            F.count_if(~is_failed).alias("n_succeeded"),
            F.count_if(is_failed).alias("n_failed"),
            F.count_if(is_failed & (F.col("error") == "timeout")).alias("n_timeouts"),
            (F.max("ord").cast("bigint") + 1).alias("next_index"),
            F.max_by("slug", F.struct("ord", "task_id")).alias("last_slug"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )
    return materialize_aggregates(counters, ["run_id"], root)


def site_health(
    attempts: DataFrame, root: str, window: str = "10 minutes"
) -> StreamJob:
    """Build a job that aggregates attempts over tumbling windows of ``started_at``.

    Each window has counts of successful, deferred and failed attempts and of retries, and the mean response time.
    """
    attempt_status = classify_attempt()
    window_metrics = (
        attempts.dropDuplicates(["request_id", "attempt"])
        .groupBy(F.window("started_at", window)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(attempt_status == "ok").alias("n_good"),
            F.count_if(attempt_status == "deferred").alias("n_deferred"),
            F.count_if(attempt_status == "failed").alias("n_failed"),
            F.count_if(F.col("attempt") > 1).alias("n_retries"),
            F.avg("elapsed_ms").alias("mean_ms"),
        )
    )
    return materialize_aggregates(window_metrics, ["window_start"], root)


def refetch_queue(attempts: DataFrame, root: str) -> StreamJob:
    """Build a job that tracks the URLs whose latest request failed permanently.

    The streaming state holds each request's decision, which a late-arriving attempt may change. Each
    micro-batch upserts the changed decisions and recomputes the queue entries for the affected URLs.
    This handles inserts, updates and deletes uniformly and makes batch replays idempotent.
    """
    spark = attempts.sparkSession
    requests_table = KeyedTable(
        spark, f"{root}/requests", ["url", "request_id"], _REQUEST_SCHEMA
    )
    queue_table = KeyedTable(
        spark, f"{root}/table", ["url"], f"{_REQUEST_SCHEMA}, n_lost bigint"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Use the caller's session: unlike a stateful stream's, it has adaptive query execution to handle skewed URLs.
        updates = materialize_as_table(batch_df, spark)
        # If a request's attempts have different URLs, it counts only toward the URL of the deciding attempt.
        requests_table.upsert(
            updates, deleted=F.expr("url != decided_url OR outcome = 'incomplete'")
        )
        affected_urls = updates.select("url").distinct()
        entries = find_failed_urls(requests_table.read(matching=affected_urls)).join(
            affected_urls, "url", "right"
        )
        queue_table.upsert(entries, deleted=F.isnull("request_id"))

    decisions = (
        filter_attempts_within_limit(attempts)
        .groupBy("request_id")
        .agg(decision().alias("decision"), F.collect_set("url").alias("urls"))
        .select("request_id", "urls", "decision.*")
        .withColumnRenamed("url", "decided_url")
        .withColumn("url", F.explode("urls"))
    )
    return StreamJob(
        decisions.writeStream.outputMode("update").foreachBatch(process_batch),
        root,
        queue_table.read,
    )
