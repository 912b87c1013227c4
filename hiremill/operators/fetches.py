"""The crawler's retry policy, applied to logged HTTP request attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.functions.urls import slug_to_company_name, extract_company_slug
from hiremill.operators.keyed import join_skewed

MAX_ATTEMPTS = 3
GATEWAY_TIMEOUT = 504
FAILURE_OUTCOMES = ("failed", "exhausted")


def classify_attempt() -> Column:
    """Classify an attempt as ``ok``, ``deferred`` (a retryable timeout) or ``failed``."""
    error = F.col("error")
    status = F.col("http_status")
    return (
        F.when(error.isNull() & (status < 400), "ok")
        .when(
            (error == "timeout") | (error.isNull() & (status == GATEWAY_TIMEOUT)),
            "deferred",
        )
        .otherwise("failed")
    )


def filter_attempts_within_limit(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("attempt").between(1, MAX_ATTEMPTS))


def decision() -> Column:
    """Aggregate a request's attempts within the retry limit into its ``outcome`` and the attempt that determined it.

    The first non-deferred attempt determines the outcome. If all are deferred, the last one is used and the
    request is ``exhausted``, or ``incomplete`` if retries remain. Duplicate rows do not affect the result.
    """
    result = classify_attempt()
    attempt = F.col("attempt")
    is_deferred = result == "deferred"
    outcome = (
        F.when(~is_deferred, result)
        .when(attempt == MAX_ATTEMPTS, "exhausted")
        .otherwise("incomplete")
    )
    precedence = F.struct(is_deferred, F.when(is_deferred, -attempt).otherwise(attempt))
    attempt_details = F.struct(
        outcome.alias("outcome"),
        "attempt",
        "run_id",
        "url",
        "started_at",
        "http_status",
    )
    return F.min_by(attempt_details, precedence)


def resolve_requests(attempts: DataFrame) -> DataFrame:
    """Return one row per request, with the fields of ``decision`` as columns."""
    resolved = (
        filter_attempts_within_limit(attempts)
        .groupBy("request_id")
        .agg(decision().alias("decision"))
    )
    return resolved.select("request_id", "decision.*")


def find_failed_urls(requests: DataFrame) -> DataFrame:
    """Return each URL's latest completed request if it failed; ``n_lost`` counts failures since the last success."""
    sort_key = F.struct("started_at", "request_id")
    last_successes = (
        requests.filter("outcome = 'ok'")
        .groupBy("url")
        .agg(F.max(sort_key).alias("last_success"))
    )
    return (
        join_skewed(
            requests.filter(F.col("outcome").isin(*FAILURE_OUTCOMES)),
            last_successes,
            ["url"],
        )
        .filter(F.isnull("last_success") | (sort_key > F.col("last_success")))
        .groupBy("url")
        .agg(
            F.max_by(
                F.struct("request_id", "outcome", "http_status", "started_at"), sort_key
            ).alias("last"),
            F.count("*").alias("n_lost"),
        )
        .select("url", "last.*", "n_lost")
    )


def map_urls_to_companies(attempts: DataFrame) -> DataFrame:
    """Return each distinct requested URL with the ``slug`` and ``company`` name derived from it."""
    urls = attempts.select("url").distinct()
    return urls.withColumn("slug", extract_company_slug("url")).withColumn(
        "company", slug_to_company_name("slug")
    )
