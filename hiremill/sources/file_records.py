"""Parse CSV and JSON files into a common record schema for validating exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.frames import posexplode_computed_array
from hiremill.functions import json_values
from hiremill.functions.csv_text import get_cell_by_header
from hiremill.functions.text import null_if_empty
from hiremill.sources.csv_files import explode_records, split_csv_records
from hiremill.sources.encodings import (
    decode_files,
    decode_utf8_files,
    has_byte_order_mark,
)


def parse_file_records(files_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per ``.csv`` record and per ``.json`` array item, numbered from 1 within each file.

    ``has_bom`` and ``n_columns`` (CSV only) are file-level metadata. Each of ``names`` becomes a column holding
    the CSV cell or JSON string with that name, or null if the value is missing, empty or not a string.
    """
    files_df = files_df.withColumn("has_bom", has_byte_order_mark(F.col("content")))
    csv_files_df, json_files_df = (
        files_df.filter(F.col("path").endswith(extension))
        for extension in (".csv", ".json")
    )
    metadata_columns = ["workspace_id", "path", "record_no", "has_bom"]

    csv_fields = (
        get_cell_by_header("header", "cells", name).alias(name) for name in names
    )
    csv_records_df = explode_records(split_csv_records(decode_files(csv_files_df)))

    arrays_df = (
        decode_utf8_files(json_files_df)
        .withColumn("items", json_values.parse_array_items(F.col("text")))
        .drop("text")
    )
    record_columns = {
        "record_no": F.col("index") + 1,
        "members": json_values.members(F.col("item"), names),
    }
    json_fields = (
        null_if_empty(json_values.get_member(F.col("members"), name, "string"))
        for name in names
    )
    json_records_df = (
        posexplode_computed_array(arrays_df, "items", "index", "item")
        .withColumns(record_columns)
        .select(*metadata_columns, F.lit(None), *json_fields)
    )
    return csv_records_df.select(
        *metadata_columns, F.size("header").alias("n_columns"), *csv_fields
    ).union(json_records_df)
