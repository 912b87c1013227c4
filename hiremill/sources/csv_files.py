"""Parse saved CSV files whose encoding and header vary per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.frames import column_named, posexplode_computed_array
from hiremill.functions import csv_text
from hiremill.functions.text import matches_fully
from hiremill.operators.open_columns import (
    column_positions,
    header_name,
    collect_header_names,
    resolve_column_names,
    expand_cells_to_columns,
)
from hiremill.operators.sheets import Sheets
from hiremill.schemas import JOB_FIELDS, JOB_HEADERS
from hiremill.sources.encodings import decode_files

_UNSIGNED_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Type inference patterns, narrowest type first. Every non-null cell in a column must match.
TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": "-?[0-9]{1,18}",
    "double": f"-?{_UNSIGNED_DECIMAL}",
}


def split_csv_records(decoded_df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``header`` cells (empty if the file has no records) and the raw data ``records``."""
    header = F.coalesce(csv_text.split_cells(F.get("records", 0)), F.array())
    data_records = F.filter("records", lambda _, index: index > 0)
    split_df = decoded_df.withColumn("records", csv_text.split_records("text")).drop(
        "text"
    )
    return split_df.withColumns({"header": header, "records": data_records})


def parse_record_cells(record: Column | str, header: Column | str = "header") -> Column:
    """Split a record into one cell per header column, padding with nulls or dropping extra cells as needed."""
    n_columns = F.size(header)
    padding = F.array_repeat(F.lit(None).cast("string"), n_columns)
    return F.slice(F.concat(csv_text.split_cells(record), padding), 1, n_columns)


def explode_records(split_df: DataFrame) -> DataFrame:
    """Explode ``split_csv_records`` output to one row per data record, with a 1-based ``record_no`` and ``cells``."""
    record_columns = {
        "record_no": F.col("index").cast("bigint") + 1,
        "cells": parse_record_cells("record"),
    }
    return (
        posexplode_computed_array(split_df, "records", "index", "record")
        .withColumns(record_columns)
        .drop("index", "record")
    )


def files_to_sheets(split_df: DataFrame, dataset: str) -> Sheets:
    """Build ``Sheets`` for ``dataset`` from ``split_csv_records`` output. Assumes at most one such file per workspace."""
    dataset_df = split_df.filter(F.col("dataset") == dataset)
    return Sheets(
        dataset_df.drop("dataset", "records"),
        explode_records(dataset_df).select("workspace_id", "record_no", "cells"),
    )


def profile_files(files_df: DataFrame) -> DataFrame:
    """Return each CSV file's encoding, header, and counts of records, non-null cells and characters."""
    split_df = split_csv_records(
        decode_files(files_df.filter(F.col("path").endswith(".csv")))
    )
    non_null_cells = F.flatten(
        F.transform(
            "records", lambda record: F.array_compact(parse_record_cells(record))
        )
    )
    return split_df.withColumn("lengths", F.transform(non_null_cells, F.length)).select(
        "file_id",
        "encoding",
        "header",
        F.size("records").cast("bigint").alias("n_records"),
        F.size("lengths").cast("bigint").alias("n_filled"),
        F.aggregate(
            "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("n_chars"),
    )


def cast_job_fields(cells: Sequence[Column]) -> list[Column]:
    """Cast cells to the 17 typed job fields. Booleans and numbers that do not match the expected format become null."""

    def cast_cell(cell: Column, data_type: str) -> Column:
        if data_type == "string":
            return cell
        pattern = (
            _UNSIGNED_DECIMAL if data_type == "double" else TYPE_PATTERNS[data_type]
        )
        return F.when(matches_fully(cell, pattern), cell.try_cast(data_type))

    return [
        cast_cell(cell, data_type).alias(name)
        for cell, (name, _, data_type) in zip(cells, JOB_FIELDS)
    ]


def read_job_records(job_files_df: DataFrame) -> DataFrame:
    """Parse daily job files into records with the 17 typed job fields, resolved by header name."""
    return (
        explode_records(split_csv_records(decode_files(job_files_df)))
        .withColumn(
            "cells", csv_text.get_cells_by_headers("header", "cells", JOB_HEADERS)
        )
        .select(
            "file_id",
            "record_no",
            *cast_job_fields(
                [F.col("cells")[index] for index in range(len(JOB_FIELDS))]
            ),
        )
    )


def read_typed_records(
    files_df: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse one dataset's files into records with a column per header, typed as in ``infer_column_types``."""
    split_df = materialize(split_csv_records(decode_files(files_df)))
    key_columns = [*file_key, "record_no"]
    columns = resolve_column_names(collect_header_names(split_df), key_columns)
    inferred_types = dict(
        _column_types(split_df).select("column_name", "inferred_type").collect()
    )
    untyped_df = expand_cells_to_columns(
        explode_records(
            split_df.withColumn("places", column_positions("header", columns))
        ),
        key_columns,
        columns,
    )
    typed_columns = (
        column_named(name)
        .cast(inferred_types.get(header_name(name), "string"))
        .alias(name)
        for name in columns
    )
    return untyped_df.select(*key_columns, *typed_columns)


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each ``dataset`` and header name across all of the dataset's files."""
    return _column_types(split_csv_records(decode_files(files_df)))


def _column_types(split_df: DataFrame) -> DataFrame:
    # Prepend a null sentinel record to each file so that header-only files are still counted.
    records_df = split_df.select(
        "dataset", "header", F.explode(F.array_prepend("records", None)).alias("record")
    )
    is_sentinel = F.col("record").isNull()
    named_cells = F.arrays_zip(
        F.when(is_sentinel, F.array_distinct("header"))
        .otherwise(F.col("header"))
        .alias("column_name"),
        F.coalesce(parse_record_cells("record"), F.array()).alias("cell"),
    )
    cells_df = records_df.select(
        "dataset", is_sentinel.alias("is_file"), F.inline(named_cells)
    )
    candidate_types = (
        F.when(F.bool_and(matches_fully("cell", pattern)), data_type)
        for data_type, pattern in TYPE_PATTERNS.items()
    )
    return (
        cells_df.filter("column_name IS NOT NULL")
        .groupBy("dataset", "column_name")
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.count_if("is_file").alias("n_files"),
            F.count("cell").alias("n_filled"),
        )
    )
