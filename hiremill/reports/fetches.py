"""Fetch reports: failed requests, outages and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.functions.dates import to_utc_date
from hiremill.functions.urls import is_listing_url
from hiremill.operators.fetches import (
    FAILURE_OUTCOMES,
    classify_attempt,
    resolve_requests,
)
from hiremill.operators.ordering import with_row_numbers, with_running_totals

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000

# Tie-break order for events with the same timestamp, so a task's interval includes both endpoints.
_TASK_START, _REQUEST, _TASK_END = range(3)


def find_silent_failures(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return tasks that exited with code 0 even though a request made while they ran failed.

    To avoid a range join, task boundaries and requests are unioned into one timeline per run with
    running request counts. A task's count is the running total at its end minus the total at its start.
    """
    is_failed = F.col("outcome").isin(*FAILURE_OUTCOMES)
    counters = {
        "n_requests": F.isnotnull("outcome"),
        "n_lost": is_failed,
        "n_lost_listings": is_failed & F.col("is_listing"),
    }
    request_events = resolve_requests(attempts).select(
        "run_id",
        F.col("request_id").alias("id"),
        F.lit(_REQUEST).alias("event"),
        F.col("started_at").alias("instant"),
        "outcome",
        is_listing_url("url").alias("is_listing"),
    )
    task_events = (
        tasks.filter("exit_code = 0 AND started_at <= finished_at")
        .select("task_id", "run_id", "slug", "started_at", "finished_at")
        .distinct()
        .selectExpr(
            "run_id",
            "task_id AS id",
            f"stack(2, {_TASK_START}, started_at, {_TASK_END}, finished_at) AS (event, instant)",
            "slug",
        )
    )
    timeline = task_events.unionByName(request_events, allowMissingColumns=True)
    sign = F.when(F.col("event") == _TASK_END, 1).otherwise(-1)
    return (
        with_running_totals(timeline, ["run_id"], ["instant", "event", "id"], counters)
        .filter(F.col("event") != _REQUEST)
        .groupBy("id", "run_id", "slug")
        .agg(*(F.sum(sign * F.col(name)).alias(name) for name in counters))
        .filter("n_lost > 0")
        .selectExpr(
            "id AS task_id",
            "run_id",
            "slug",
            "n_requests",
            "n_lost",
            "n_lost_listings > 0 AS listing_lost",
        )
    )


def find_failure_streaks(attempts: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Return each run's streaks of at least ``min_attempts`` consecutive failed attempts.

    Uses gaps and islands: failures in the same streak share the same running count of successful attempts.
    """
    order_by = ["started_at", "request_id", "attempt"]
    classified_attempts = attempts.select(
        "run_id", *order_by, (classify_attempt() == "ok").alias("good")
    ).distinct()
    streaks = (
        with_running_totals(
            classified_attempts, ["run_id"], order_by, {"n_good": F.col("good")}
        )
        .filter("NOT good")
        .groupBy("run_id", "n_good", F.expr("n_good < n_good_total AS recovered"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("started_at").alias("ended_at"),
            F.count("*").alias("n_attempts"),
            F.count_distinct("request_id").alias("n_requests"),
        )
        .filter(F.col("n_attempts") >= min_attempts)
    )
    return with_row_numbers(streaks, ["run_id"], ["n_good"], "streak_no").select(
        "run_id",
        F.col("streak_no").cast("int"),
        "started_at",
        "ended_at",
        "n_attempts",
        "n_requests",
        "recovered",
    )


def latency_percentiles(attempts: DataFrame) -> DataFrame:
    """Compute approximate daily latency percentiles for listing and detail pages."""
    page_kind = F.when(is_listing_url("url"), "listing").otherwise("detail")
    return (
        attempts.filter("elapsed_ms IS NOT NULL")
        .select(
            "request_id",
            "attempt",
            to_utc_date("started_at").alias("fetch_day"),
            page_kind.alias("page_kind"),
            "elapsed_ms",
        )
        .distinct()
        .groupBy("fetch_day", "page_kind")
        .agg(
            F.count("*").alias("n_attempts"),
            F.percentile_approx(
                "elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
            ).alias("ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
        .selectExpr(
            "fetch_day",
            "page_kind",
            "n_attempts",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
            "max_ms",
        )
    )
