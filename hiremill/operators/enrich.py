"""Joins from jobs to companies: by display name, by slug, and as of the crawl date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.frames import column_named
from hiremill.functions.job_fields import is_remote
from hiremill.functions.pay import parse_pay_midpoint_k
from hiremill.operators.keyed import (
    join_skewed,
    get_latest_per_key,
    left_join_many_to_many,
)
from hiremill.operators.snapshots import (
    RECENCY_ORDER,
    get_latest_companies,
    deduplicate_per_date,
    latest_date_subquery,
)

# Candidate columns for a company's display name, in order of preference.
NAME_COLUMNS = ("company", "name", "company_name", "Company", "Name")
# Columns to rename and drop in the joined output.
RENAMED_COLUMNS = {"id": "company_id"}
DROPPED_COLUMNS = ("name", "isHiring", "url", "api")


def enrich_by_name(
    jobs: DataFrame, companies: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join jobs to every company whose display name exactly matches the job's ``company``.

    Both sides must also match on ``extra_join_keys``. Duplicate company names fan out rows, and null
    keys never match. For columns on both sides, the company's value takes precedence unless it is null.
    All columns pass through except ``DROPPED_COLUMNS`` and ``is_hiring``, and ``id`` becomes ``company_id``.
    """
    name_column = next(
        (column for column in NAME_COLUMNS if column in companies.columns), None
    )
    if "company" not in jobs.columns or name_column is None:
        raise ValueError(
            f"jobs need the column 'company', and companies one of {NAME_COLUMNS}"
        )

    join_keys = [*extra_join_keys, "company"]
    company_columns = {
        name: value
        for name, value in _build_output_columns(companies).items()
        if name.lower() not in join_keys
    }
    company_struct = F.struct(
        *(
            value.alias(f"_{index}")
            for index, value in enumerate(company_columns.values())
        )
    )
    company_lookup = companies.select(
        *extra_join_keys,
        column_named(name_column).alias("company"),
        company_struct.alias("_match"),
    )

    output_columns = _build_output_columns(jobs)
    for index, name in enumerate(company_columns):
        company_value = F.col(f"_match._{index}")
        output_columns[name] = (
            F.coalesce(company_value, output_columns[name])
            if name in output_columns
            else company_value
        )
    return (
        left_join_many_to_many(jobs, company_lookup, join_keys)
        .select(*output_columns.values())
        .toDF(*output_columns)
    )


def _build_output_columns(rows: DataFrame) -> dict[str, Column]:
    output_columns = {}
    for name in rows.columns:
        if name not in (*DROPPED_COLUMNS, "is_hiring"):
            output_columns.setdefault(
                RENAMED_COLUMNS.get(name, name), column_named(name)
            )
    return output_columns


def build_current_postings(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the analysis table: the latest record per ``link_url``, joined to its company by slug.

    ``is_open`` flags postings present in the latest crawl, and ``pay_k`` is the annual pay in thousands
    of dollars where it is clearly stated. The join neither drops nor duplicates postings.
    """
    job_columns = ["job_name", "job_type", "location", "min_experience"]
    latest_jobs = get_latest_per_key(
        jobs.select(
            "link_url", *RECENCY_ORDER, "company", "salary_range", *job_columns
        ),
        ["link_url"],
        RECENCY_ORDER,
    )
    postings = latest_jobs.select(
        "link_url",
        "row_id",
        F.lower("company").alias("company_key"),
        *job_columns,
        (F.col("snapshot_date") == latest_date_subquery(jobs)).alias("is_open"),
        is_remote("location").alias("is_remote"),
        parse_pay_midpoint_k("salary_range").alias("pay_k"),
    )
    company_lookup = get_latest_companies(
        companies,
        ["id", "name", "industry", "latest_funding_stage", "team_size", "tags"],
    )
    company_lookup = company_lookup.withColumnsRenamed(
        {"id": "company_id", "name": "company_name"}
    )
    return join_skewed(postings, company_lookup, ["company_key"])


def enrich_as_of(
    jobs: DataFrame, companies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the company ``columns`` as of each job's crawl date (a point-in-time join), and their ``age_days``.

    Company rows are first deduplicated to one per date, each valid until the next. At most one can
    match a job, so the joined rows do not need to be ranked afterwards.
    """
    keyed_companies = companies.filter("slug IS NOT NULL").withColumn(
        "company_key", F.lower("slug")
    )
    company_history = deduplicate_per_date(
        keyed_companies, "company_key", ["id", *columns]
    ).select(
        "company_key",
        F.col("snapshot_date").alias("_known_from"),
        F.lead("snapshot_date")
        .over(Window.partitionBy("company_key").orderBy("snapshot_date"))
        .alias("_known_until"),
        F.col("row_id").alias("company_row_id"),
        F.col("id").alias("company_id"),
        *columns,
    )
    as_of_condition = F.expr(
        "snapshot_date >= _known_from AND (_known_until IS NULL OR snapshot_date < _known_until)"
    )
    return (
        join_skewed(
            jobs.withColumn("company_key", F.lower("company")),
            company_history,
            ["company_key"],
            where=as_of_condition,
        )
        .withColumn("age_days", F.datediff("snapshot_date", "_known_from"))
        .drop("_known_from", "_known_until")
    )
