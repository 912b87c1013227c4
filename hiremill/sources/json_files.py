"""Parse saved JSON job files: one array of records per day, and one per company and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.functions import json_values
from hiremill.functions.text import capture
from hiremill.schemas import JOB_FIELDS, JOB_HEADERS
from hiremill.sources.encodings import decode_utf8_files

DAILY_FILE_PATTERN = r"\Aresult/all_jobs_([0-9]{8})\.json\z"
COMPANY_FILE_PATTERN = r"\Aresult/jobs_info/[^/]+_([0-9]{8})\.json\z"

# Except for the remote flag, these files store every field as a string, including the salary bounds.
SAVED_JOB_FIELDS = [
    (column, key, data_type if data_type == "boolean" else "string")
    for column, key, data_type in JOB_FIELDS
]


def parse_job_files(files_df: DataFrame) -> DataFrame:
    """Parse the daily and per-company job files, adding ``day_stamp``, ``is_daily`` and ``objects``.

    ``objects`` is null if the file is corrupt or is not a JSON array.
    """
    daily_file_date = capture("path", DAILY_FILE_PATTERN)
    company_file_date = capture("path", COMPANY_FILE_PATTERN)
    classified_df = files_df.withColumns(
        {
            "day_stamp": F.coalesce(daily_file_date, company_file_date),
            "is_daily": daily_file_date.isNotNull(),
        }
    )
    objects = F.filter(
        json_values.parse_array_items(F.col("text")), json_values.is_object
    )
    return (
        decode_utf8_files(classified_df.filter("day_stamp IS NOT NULL"))
        .withColumn("objects", objects)
        .drop("text")
    )


def explode_job_objects(parsed_df: DataFrame) -> DataFrame:
    """Explode ``objects`` to one row each, with a 1-based ``record_no`` and the 17 job fields (null if missing)."""
    passthrough_columns = [
        column for column in parsed_df.columns if column != "objects"
    ]
    members = F.transform(
        "objects", lambda item: json_values.members(item, JOB_HEADERS)
    )
    fields = [
        json_values.get_member(F.col("members"), key, data_type).alias(column)
        for column, key, data_type in SAVED_JOB_FIELDS
    ]
    exploded_df = parsed_df.select(
        *passthrough_columns, F.posexplode(members).alias("index", "members")
    )
    return exploded_df.select(
        *passthrough_columns, (F.col("index") + 1).alias("record_no"), *fields
    )
