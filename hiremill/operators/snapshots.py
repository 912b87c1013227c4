"""Operators for tables with one snapshot per ``snapshot_date``, where later rows have a higher ``row_id``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.operators.keyed import get_latest_per_key

RECENCY_ORDER = ["snapshot_date", "row_id"]


def latest_date_subquery(snapshots: DataFrame) -> Column:
    """Return the latest date as a scalar subquery, which Spark evaluates first and pushes down into scans."""
    return snapshots.select(F.max("snapshot_date")).scalar()


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("snapshot_date") == latest_date_subquery(snapshots))


def _distinct_dates(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.sort_array(F.collect_set(column)))


def calendar(rows: DataFrame, column: str = "snapshot_date") -> Column:
    """Return the sorted distinct dates as an array. It has at most one entry per day, regardless of table size."""
    return _distinct_dates(rows, column).scalar()


def list_dates(rows: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Collect the sorted distinct dates into a Python list."""
    return _distinct_dates(rows, column).first()[0]


def deduplicate_per_date(
    snapshots: DataFrame, key: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Keep the last appended row for each ``key`` and date, projected to ``columns``."""
    return get_latest_per_key(
        snapshots.select(key, *RECENCY_ORDER, *columns),
        [key, "snapshot_date"],
        ["row_id"],
    )


def get_latest_companies(
    companies: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each ``company_key`` (the lowercased slug), projected to ``columns``."""
    keyed = companies.filter("slug IS NOT NULL").select(
        F.lower("slug").alias("company_key"), *RECENCY_ORDER, *columns
    )
    return get_latest_per_key(keyed, ["company_key"], RECENCY_ORDER).drop(
        *RECENCY_ORDER
    )
