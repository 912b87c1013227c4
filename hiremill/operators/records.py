"""Normalise, validate and format job records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill import schemas
from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.functions import pay
from hiremill.functions.escapes import decode_json_escapes, decode_html_entities
from hiremill.functions.job_fields import experience_text, experience_years, is_remote
from hiremill.functions.text import is_digits, is_not_blank, null_if_empty, strip
from hiremill.functions.urls import POSTING_PATH_PATTERN, apply_url


def with_salary_bounds(jobs: DataFrame) -> DataFrame:
    """Parse the first two numbers of ``salary_range`` into ``salary_min`` and ``salary_max``, and add ``parse_failed``."""
    first = F.get("_numbers", 0)
    second = F.get("_numbers", 1)
    parse_succeeded = ~F.col("parse_failed")
    return (
        jobs.withColumn("_numbers", pay.extract_salary_numbers("salary_range"))
        .withColumn("parse_failed", pay.has_salary_parse_error("_numbers"))
        .withColumns(
            {
                "salary_min": F.when(parse_succeeded, first),
                "salary_max": F.when(parse_succeeded, F.coalesce(second, first)),
            }
        )
        .drop("_numbers")
    )


def with_experience(jobs: DataFrame) -> DataFrame:
    """Normalise ``min_experience`` to the number it contains, if any, and add that number as ``experience_years``."""
    return jobs.withColumns(
        {
            "min_experience": experience_text("min_experience"),
            "experience_years": experience_years("min_experience"),
        }
    )


def with_normalized_pay(jobs: DataFrame) -> DataFrame:
    """Add the salary currency, pay period and annualised bounds, and the equity bounds."""
    temp_columns = {
        "_pay": pay.extract_pay_parts("salary_range"),
        "_equity": pay.extract_equity_parts("equity_range"),
    }
    pay_columns = {
        **pay.build_pay_columns(F.col("_pay")),
        **pay.build_equity_columns(F.col("_equity")),
    }
    return jobs.withColumns(temp_columns).withColumns(pay_columns).drop(*temp_columns)


def normalize_snapshots(job_snapshots: DataFrame) -> DataFrame:
    """Conform raw snapshot rows to the schema of newly extracted jobs: 17 typed fields plus ``status``."""
    is_error = F.col("parse_failed") | (F.col("job_id") == schemas.FAILED_JOB_ID)
    status = (
        F.when(is_error, "parse_error")
        .when(is_digits("job_id"), "ok")
        .otherwise("no_id")
    )
    normalized = with_experience(with_salary_bounds(job_snapshots))
    return normalized.withColumns(
        {"is_remote": is_remote("location"), "status": status}
    )


def with_unescaped_descriptions(jobs: DataFrame) -> DataFrame:
    """Unescape both descriptions and add ``pitch_cut``, which flags a hiring description truncated at a quote."""

    def clean_text(text: Column) -> Column:
        return null_if_empty(strip(F.replace(text, F.lit("\r\n"), F.lit("\n"))))

    description_columns = {
        "hiring_description": clean_text(F.col("_pitch.text")),
        "job_description": clean_text(decode_html_entities("job_description")),
        "pitch_cut": F.col("_pitch.is_cut"),
    }
    decoded = jobs.withColumn(
        "_pitch", decode_json_escapes(decode_html_entities("hiring_description"))
    )
    return decoded.withColumns(description_columns).drop("_pitch")


def with_placeholders(jobs: DataFrame) -> DataFrame:
    """Fill ``job_id`` and ``apply_url`` with the export format's placeholders for parse errors and missing values."""

    def fill_placeholder(
        column: str, error_placeholder: str, missing_placeholder: str
    ) -> Column:
        return F.when(F.col("status") == "parse_error", error_placeholder).otherwise(
            F.coalesce(column, F.lit(missing_placeholder))
        )

    return jobs.withColumns(
        {
            "apply_url": fill_placeholder(
                "apply_url", schemas.FAILED_APPLY_URL, schemas.MISSING_APPLY_URL
            ),
            "job_id": fill_placeholder(
                "job_id", schemas.FAILED_JOB_ID, schemas.MISSING_JOB_ID
            ),
        }
    )


def format_cell(value: Column, dtype: str) -> Column:
    """Serialise a value of type ``dtype`` to the string representation used in exported files."""
    if dtype == "boolean":
        return F.initcap(value.cast("string"))
    if dtype == "double":
        return pay.plain_decimal(value)
    return F.to_json(value) if dtype.startswith("array") else value.cast("string")


def to_export_format(jobs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and the 17 job fields as strings, with export headers and placeholders applied."""
    always_exported_columns = ("company", "job_name", "link_url", "apply_url", "job_id")
    parse_succeeded = F.col("status") != "parse_error"
    cells = (
        (
            F.col(column)
            if column in always_exported_columns
            else F.when(parse_succeeded, format_cell(F.col(column), dtype))
        )
        for column, _, dtype in schemas.JOB_FIELDS
    )
    return (
        with_placeholders(jobs)
        .select(*passthrough_columns, *cells)
        .toDF(*passthrough_columns, *schemas.JOB_HEADERS)
    )


def with_validation_result(
    job_snapshots: DataFrame, board: JobBoard = DEFAULT_BOARD
) -> DataFrame:
    """Validate records for publishing, adding the sorted rejection ``reasons`` and ``accepted`` (true if there are none)."""
    latest_row_ids = (
        job_snapshots.groupBy("snapshot_date", "link_url")
        .agg(F.max("row_id").alias("row_id"))
        .select("row_id", F.lit(True).alias("_is_last"))
    )
    has_id = is_digits("job_id")
    is_error = F.col("job_id") == schemas.FAILED_JOB_ID
    rejection_rules = {
        "apply_mismatch": has_id & (F.col("apply_url") != apply_url("job_id", board)),
        "bad_link": ~F.col("link_url").rlike(POSTING_PATH_PATTERN),
        "bad_salary": pay.has_salary_parse_error(
            pay.extract_salary_numbers("salary_range")
        ),
        "error_record": is_error,
        "no_id": ~has_id & ~is_error,
        "no_title": ~is_not_blank("job_name"),
        "superseded": F.isnull("_is_last"),
        "unknown_company": F.col("company") == schemas.UNKNOWN_COMPANY,
    }
    reasons = F.array_compact(
        F.array(
            *(
                F.when(rejection_rules[reason], reason)
                for reason in sorted(rejection_rules)
            )
        )
    )
    validated = (
        job_snapshots.join(latest_row_ids, "row_id", "left")
        .withColumn("reasons", reasons)
        .drop("_is_last")
    )
    return validated.withColumn("accepted", F.size("reasons") == 0)
