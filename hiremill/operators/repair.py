"""Forward-fill job records left blank by a failed fetch or an error."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.operators.keyed import join_skewed
from hiremill.schemas import FAILED_JOB_ID, MISSING_JOB_ID

DETAILS = """
    salary_range equity_range min_experience min_school_year visa job_type location hiring_description
    job_description""".split()
_REPAIR_COLUMNS = ["apply_url", "job_id", *DETAILS]
_POSTING_DAY_KEY = ["link_url", "snapshot_date"]


def is_failed_record() -> Column:
    """Return true for error records, and for records without an id whose details are all null or empty."""
    is_blank = F.concat_ws("", *DETAILS) == ""
    return (
        F.col("job_id").eqNullSafe(FAILED_JOB_ID)
        | F.col("job_id").eqNullSafe(MISSING_JOB_ID) & is_blank
    )


def repair_jobs(jobs: DataFrame) -> DataFrame:
    """Fill the id, apply URL and details of each failed snapshot row from its posting's latest intact row.

    That source row, the *donor*, is from the same date or an earlier one. Adds ``state`` (``intact``,
    ``repaired`` or ``unrepaired``) and, for repaired rows, ``donor_row_id`` and ``age_days``. Donors are
    selected from a narrow aggregate with one row per posting and date; intact rows pass through unshuffled.
    """
    latest_intact = F.max(
        F.when(~is_failed_record(), F.struct("snapshot_date", "row_id"))
    )
    posting_days = jobs.groupBy(*_POSTING_DAY_KEY).agg(
        latest_intact.alias("own"), F.bool_or(is_failed_record()).alias("in_need")
    )
    donor = F.max("own").over(Window.partitionBy("link_url").orderBy("snapshot_date"))
    donor_ids = (
        posting_days.withColumn("row_id", donor["row_id"])
        .filter("in_need")
        .select(*_POSTING_DAY_KEY, "row_id")
    )
    donor_values = jobs.select(
        "row_id", F.struct("row_id", "snapshot_date", *_REPAIR_COLUMNS).alias("_donor")
    )

    failed_with_donors = join_skewed(
        jobs.filter(is_failed_record()),
        donor_ids.join(donor_values, "row_id").drop("row_id"),
        _POSTING_DAY_KEY,
    )
    is_repaired = F.isnotnull("_donor")
    filled_columns = {
        name: F.when(is_repaired, F.col(f"_donor.{name}")).otherwise(F.col(name))
        for name in _REPAIR_COLUMNS
    }
    audit_columns = {
        "state": F.when(is_repaired, "repaired").otherwise("unrepaired"),
        "donor_row_id": F.col("_donor.row_id"),
        "age_days": F.datediff("snapshot_date", "_donor.snapshot_date"),
    }
    intact = jobs.filter(~is_failed_record()).withColumn("state", F.lit("intact"))
    return intact.unionByName(
        failed_with_donors.withColumns(filled_columns | audit_columns).drop("_donor"),
        allowMissingColumns=True,
    )
