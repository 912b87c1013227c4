"""Posting lifecycle reports across crawls: openings, closures, pay changes and repostings.

Arrays and window partitions for a posting or role are bounded to one entry per crawl date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.dates import get_next_date, get_date_index
from hiremill.functions.pay import parse_pay_midpoint_k
from hiremill.functions.text import normalize_title
from hiremill.operators.keyed import join_skewed
from hiremill.operators.snapshots import RECENCY_ORDER, calendar, deduplicate_per_date
from hiremill.schemas import UNKNOWN_COMPANY


def compute_listing_spells(jobs: DataFrame) -> DataFrame:
    """Return one row per spell: a maximal sequence of consecutive crawls in which a posting was listed."""

    def find_spell_boundaries(offset: int) -> Column:
        return F.sort_array(
            F.array_except(
                "crawls",
                F.transform("crawls", lambda crawl_index: crawl_index - offset),
            )
        )

    spells = F.arrays_zip(
        find_spell_boundaries(-1).alias("first"), find_spell_boundaries(1).alias("last")
    )
    first_index = F.col("spell.first")
    last_index = F.col("spell.last")
    return (
        jobs.groupBy("link_url")
        .agg(F.collect_set("snapshot_date").alias("dates"))
        .withColumn("calendar", calendar(jobs))
        .withColumn(
            "crawls", F.transform("dates", lambda day: get_date_index("calendar", day))
        )
        .select("link_url", "calendar", F.posexplode(spells).alias("index", "spell"))
        .select(
            "link_url",
            (F.col("index") + 1).alias("spell_no"),
            F.get("calendar", first_index).alias("first_seen"),
            F.get("calendar", last_index).alias("last_seen"),
            F.get("calendar", last_index + 1).alias("closed_on"),
            (last_index - first_index + 1).cast("bigint").alias("n_crawls"),
        )
        .withColumn(
            "days_listed",
            F.datediff(F.coalesce("closed_on", "last_seen"), "first_seen"),
        )
    )


def compute_turnover(jobs: DataFrame) -> DataFrame:
    """Count the open, new, retained, relisted and closed postings for each crawl date."""
    snapshot_date = F.col("snapshot_date")
    is_listed = F.array_contains("dates", snapshot_date)
    was_listed = F.array_contains("following_dates", snapshot_date)
    is_new = snapshot_date == F.array_min("dates")
    return (
        jobs.groupBy("link_url")
        .agg(F.collect_set("snapshot_date").alias("dates"))
        .withColumn("calendar", calendar(jobs))
        .withColumn(
            "following_dates",
            F.array_compact(
                F.transform("dates", lambda day: get_next_date("calendar", day))
            ),
        )
        .withColumn(
            "snapshot_date", F.explode(F.array_union("dates", "following_dates"))
        )
        .groupBy("snapshot_date")
        .agg(
            F.count_if(is_listed).alias("n_open"),
            F.count_if(is_new).alias("n_new"),
            F.count_if(is_listed & was_listed).alias("n_kept"),
            F.count_if(~was_listed & ~is_new).alias("n_returned"),
            F.count_if(~is_listed).alias("n_closed"),
        )
    )


def find_pay_changes(jobs: DataFrame) -> DataFrame:
    """Return every increase or decrease in a posting's stated pay, ignoring records without parsable pay."""
    jobs_with_pay = jobs.withColumn(
        "pay_k", parse_pay_midpoint_k("salary_range")
    ).filter("pay_k IS NOT NULL")
    posting_window = Window.partitionBy("link_url").orderBy("snapshot_date")
    return (
        deduplicate_per_date(jobs_with_pay, "link_url", ["company", "pay_k"])
        .select(
            "link_url",
            "snapshot_date",
            "company",
            F.lag("snapshot_date").over(posting_window).alias("previous_date"),
            F.lag("pay_k").over(posting_window).alias("previous_pay_k"),
            "pay_k",
        )
        .filter("pay_k != previous_pay_k")
        .withColumn(
            "direction",
            F.when(F.col("pay_k") > F.col("previous_pay_k"), "raised").otherwise("cut"),
        )
    )


def find_repostings(jobs: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Return postings that appeared within ``max_gap_days`` after the company closed one with the same title.

    Closed postings are deduplicated to one per role and closing date, avoiding a pairwise self-join of postings.
    """
    role_keys = ["company_key", "title"]
    postings = materialize(
        jobs.groupBy("link_url")
        .agg(
            F.min_by(F.struct("company", "job_name"), F.struct(*RECENCY_ORDER)).alias(
                "first"
            ),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .filter(F.col("first.company") != UNKNOWN_COMPANY)
        .withColumns(
            {
                "company_key": F.lower("first.company"),
                "title": normalize_title("first.job_name"),
            }
        )
        .filter("title IS NOT NULL")
        .drop("first")
    )
    closings = (
        postings.groupBy(*role_keys, F.col("last_seen").alias("closed"))
        .agg(F.min("link_url").alias("previous_url"))
        .withColumn(
            "next_closed",
            F.lead("closed").over(Window.partitionBy(*role_keys).orderBy("closed")),
        )
    )
    gap_days = F.datediff("first_seen", "closed")
    as_of_condition = gap_days.between(1, max_gap_days) & F.expr(
        "next_closed IS NULL OR next_closed >= first_seen"
    )
    return join_skewed(postings, closings, role_keys, "inner", as_of_condition).select(
        "link_url", *role_keys, "first_seen", "previous_url", gap_days.alias("gap_days")
    )
