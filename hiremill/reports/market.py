"""Job market reports on employers, locations and pay.

``postings`` always refers to the output of ``operators.enrich.build_current_postings``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.dates import get_previous_date
from hiremill.functions.job_fields import experience_years, places
from hiremill.functions.text import normalize_title, null_if_empty, normalize_tags
from hiremill.operators.keyed import join_skewed, top_n_per_group
from hiremill.operators.snapshots import calendar, deduplicate_per_date
from hiremill.schemas import UNKNOWN_COMPANY

UNKNOWN = "Unknown"


def top_paying_remote_postings(postings: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` highest-paying open remote postings per industry."""
    remote_postings = postings.filter(
        "is_open AND is_remote AND pay_k IS NOT NULL"
    ).fillna(UNKNOWN, ["industry"])
    return top_n_per_group(
        remote_postings, ["industry"], [F.desc("pay_k"), "link_url"], count
    ).select(
        "industry",
        "place",
        "link_url",
        "company_key",
        "company_name",
        "job_name",
        "location",
        "pay_k",
    )


def pay_quartiles(postings: DataFrame) -> DataFrame:
    """Compute exact pay quartiles by industry and required experience.

    ``pay_k`` is a multiple of 0.5 below 10,000, so the aggregation buffer of ``percentile`` holds
    at most 20,000 value counts regardless of group size.
    """
    years = F.col("years")
    experience_band = (
        F.when(years >= 8, "8+")
        .when(years >= 5, "5-7")
        .when(years >= 2, "2-4")
        .when(years >= 0, "0-1")
    )
    return (
        postings.filter("pay_k IS NOT NULL")
        .fillna(UNKNOWN, ["industry"])
        .withColumn("years", experience_years("min_experience"))
        .groupBy(
            "industry", experience_band.otherwise("unknown").alias("experience_band")
        )
        .agg(
            F.count("*").alias("n_postings"),
            F.count_distinct("company_key").alias("n_companies"),
            F.avg("pay_k").alias("mean_k"),
            F.percentile("pay_k", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
        .selectExpr(
            "* EXCEPT (quartiles)",
            "quartiles[0] AS p25_k",
            "quartiles[1] AS median_k",
            "quartiles[2] AS p75_k",
        )
    )


def _aggregate_by_company(postings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate postings per company to reduce the row count before a cube or tag explode multiplies it."""
    return postings.groupBy("company_key", *group_cols).agg(
        F.count("*").alias("n_postings"),
        F.count_if("is_open").alias("n_open"),
        F.count_if("is_remote").alias("n_remote"),
        F.count("pay_k").alias("n_paid"),
        F.sum("pay_k").alias("total_pay_k"),
    )


def _mean_pay() -> Column:
    return F.try_divide(F.sum("total_pay_k"), F.sum("n_paid")).alias("mean_pay_k")


def build_hiring_cube(postings: DataFrame) -> DataFrame:
    """Aggregate hiring metrics by industry, funding stage and job type, including all subtotals.

    Rolled-up dimensions are null, and ``level`` is the grouping ID, with one bit set for each of them.
    """
    dimensions = ["industry", "latest_funding_stage", "job_type"]
    filled_dimensions = [
        F.coalesce(null_if_empty(column), F.lit(UNKNOWN)).alias(column)
        for column in dimensions
    ]
    return (
        _aggregate_by_company(postings, *filled_dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("n_postings").alias("n_postings"),
            F.sum("n_open").alias("n_open"),
            F.count_distinct("company_key").alias("n_companies"),
            (F.sum("n_remote") / F.sum("n_postings")).alias("remote_share"),
            _mean_pay(),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def tag_demand(postings: DataFrame) -> DataFrame:
    """Compute posting counts, hiring company counts and mean pay per company tag."""
    return (
        _aggregate_by_company(postings, "tags")
        .withColumn("tag", F.explode(normalize_tags("tags")))
        .groupBy("tag")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_postings", "n_open", "n_remote")
            ),
            F.count("*").alias("n_companies"),
            _mean_pay(),
        )
    )


def location_demand(jobs: DataFrame) -> DataFrame:
    """Count postings and companies per date and location, with each location's share of that date's postings."""
    posting_locations = deduplicate_per_date(
        jobs, "link_url", ["company", "location"]
    ).select(
        "snapshot_date",
        "company",
        F.posexplode_outer(places("location")).alias("index", "place"),
    )
    location_counts = materialize(
        posting_locations.fillna({"index": 0, "place": UNKNOWN})
        .groupBy("snapshot_date", "place")
        .agg(
            F.count("*").alias("n_postings"),
            F.count_distinct(F.lower("company")).alias("n_companies"),
            # Each posting has exactly one location at index 0, so the same pass also yields the posting total.
            F.count_if(F.col("index") == 0).alias("n_first"),
        )
    )
    daily_totals = location_counts.groupBy("snapshot_date").agg(
        F.sum("n_first").alias("n_total")
    )
    return join_skewed(location_counts, daily_totals, ["snapshot_date"]).selectExpr(
        "snapshot_date",
        "place",
        "n_postings",
        "n_companies",
        "n_postings / n_total AS share",
    )


def top_employers(jobs: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` companies by postings per date, with their posting count on the previous crawl date."""
    company_window = Window.partitionBy("company_key").orderBy("snapshot_date")
    previous_date = get_previous_date("calendar", "snapshot_date")
    in_previous_crawl = F.lag("snapshot_date").over(company_window) == previous_date
    previous_count = F.when(
        in_previous_crawl, F.lag("n_postings").over(company_window)
    ).when(previous_date.isNotNull(), 0)
    company_counts = (
        jobs.filter(F.col("company") != UNKNOWN_COMPANY)
        .groupBy("snapshot_date", F.lower("company").alias("company_key"))
        .agg(F.count_distinct("link_url").alias("n_postings"))
        .withColumn("calendar", calendar(jobs))
        .withColumn("previous_postings", previous_count)
    )
    return top_n_per_group(
        company_counts, ["snapshot_date"], [F.desc("n_postings"), "company_key"], count
    ).select("snapshot_date", "place", "company_key", "n_postings", "previous_postings")


def frequent_titles(
    jobs: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find titles that make up at least ``min_share`` of all records, in one pass with a fixed-size sketch.

    The error in a title's estimated share is at most ``3.5 / max_items_tracked``, which is less than half
    the ``tolerance``. So every frequent title is returned, and none below ``min_share - tolerance``.
    """
    # Size top_k for the maximum possible number of frequent titles, plus one slot for the null title.
    top_k = int(1 / (min_share - tolerance)) + 1
    max_items_tracked = int(10 / tolerance)
    return (
        jobs.select(normalize_title("job_name").alias("title"))
        .selectExpr(
            f"approx_top_k(title, {top_k}, {max_items_tracked}) AS top",
            "count(title) AS n_total",
        )
        .select(F.inline("top").alias("title", "n_estimate"), "n_total")
        .filter(
            F.isnotnull("title")
            & (F.col("n_estimate") >= F.col("n_total") * (min_share - tolerance / 2))
        )
    )
