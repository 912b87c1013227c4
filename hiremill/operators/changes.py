"""Change detection across snapshots of postings, companies and captured pages.

Postings and companies are deduplicated to one row per date before window functions are applied, so
each window partition has at most as many rows as there are dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.dates import get_next_date, get_previous_date
from hiremill.operators.jobs import CAPTURE_ORDER, has_html
from hiremill.operators.ordering import with_previous_value
from hiremill.operators.snapshots import calendar, deduplicate_per_date

# Job columns exposed in the serving table, in alphabetical order.
SERVED_COLUMNS = [
    "company",
    "job_id",
    "job_name",
    "job_type",
    "location",
    "salary_range",
]
# Tracked company columns: a change in any of them starts a new version.
VERSIONED_COLUMNS = ["slug", "name", "team_size", "latest_funding_stage"]


def diff_job_snapshots(jobs: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots of postings.

    Nulls are treated as empty strings. Inserts and updates carry the new values of ``SERVED_COLUMNS``.
    """
    date_window = Window.partitionBy("link_url").orderBy("snapshot_date")
    in_previous_snapshot = F.lag("snapshot_date").over(
        date_window
    ) == get_previous_date("calendar", "snapshot_date")
    next_date = get_next_date("calendar", "snapshot_date")
    states = (
        deduplicate_per_date(jobs, "link_url", SERVED_COLUMNS)
        .fillna("", SERVED_COLUMNS)
        .select(
            "link_url",
            "snapshot_date",
            F.struct("row_id", *SERVED_COLUMNS).alias("new"),
            calendar(jobs).alias("calendar"),
        )
        .withColumns(
            {
                "old": F.when(in_previous_snapshot, F.lag("new").over(date_window)),
                "gone_on": F.when(
                    ~F.lead("snapshot_date").over(date_window).eqNullSafe(next_date),
                    next_date,
                ),
            }
        )
    )
    # Emit one transition into each state, plus a delete if the posting is missing from the next snapshot.
    transitions = states.selectExpr(
        "link_url",
        "stack(2, snapshot_date, old, new, gone_on, new, NULL) AS (snapshot_date, old, new)",
    ).filter("snapshot_date IS NOT NULL")

    changed_columns = [
        F.when(F.col(f"old.{column}") != F.col(f"new.{column}"), column)
        for column in SERVED_COLUMNS
    ]
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return transitions.select(
        "snapshot_date",
        "link_url",
        action.alias("action"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        F.col("old.row_id").alias("old_row_id"),
        F.col("new.row_id").alias("new_row_id"),
        *(f"new.{column}" for column in SERVED_COLUMNS),
    ).filter("action != 'update' OR size(changed_columns) > 0")


def company_versions(
    snapshots: DataFrame, open_versions: DataFrame | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of ``VERSIONED_COLUMNS`` per company ``id``, with each version's ``seen_on`` dates.

    ``open_versions`` holds the current versions from earlier snapshots. They are extended or closed,
    and returned with the new versions. A company's absence from a snapshot does not count as a change.
    """
    observations = deduplicate_per_date(
        snapshots.filter("id IS NOT NULL"), "id", VERSIONED_COLUMNS
    ).select(
        "id",
        F.lit(1).alias("version"),
        F.col("snapshot_date").alias("valid_from"),
        *VERSIONED_COLUMNS,
        F.array("snapshot_date").alias("seen_on"),
    )
    if open_versions is not None:
        observations = observations.unionByName(open_versions.drop("valid_to"))

    date_window = Window.partitionBy("id").orderBy("valid_from")
    tracked_values = F.struct(*VERSIONED_COLUMNS)
    has_changed = tracked_values != F.lag(tracked_values).over(date_window)
    seen_dates = F.sort_array(F.flatten(F.collect_list("seen_on")))
    return (
        observations.withColumn("changed", has_changed)
        .withColumn(
            "version",
            (
                F.first("version").over(date_window)
                + F.count_if("changed").over(date_window)
            ).cast("int"),
        )
        .groupBy("id", "version", *VERSIONED_COLUMNS)
        .agg(F.min("valid_from").alias("valid_from"), seen_dates.alias("seen_on"))
        .select(
            "id",
            "version",
            "valid_from",
            F.lead("valid_from").over(date_window).alias("valid_to"),
            *VERSIONED_COLUMNS,
            "seen_on",
        )
    )


def summarize_page_changes(pages: DataFrame) -> DataFrame:
    """Summarize how often and when each URL's content changed, comparing pages by SHA-256 digest."""
    captures = pages.filter(has_html()).select(
        "url", *CAPTURE_ORDER, F.unhex(F.sha2("html", 256)).alias("digest")
    )
    has_changed = F.col("digest") != F.col("previous_digest")
    return (
        with_previous_value(
            materialize(captures), ["url"], CAPTURE_ORDER, "digest", "previous_digest"
        )
        .groupBy("url")
        .agg(
            F.count("*").alias("n_captures"),
            F.count_distinct("digest").alias("n_versions"),
            F.count_if(has_changed).alias("n_changes"),
            F.max(F.when(has_changed, F.col("fetched_at"))).alias("last_changed_at"),
            F.max_by("page_id", F.struct(*CAPTURE_ORDER)).alias("latest_page_id"),
        )
    )
