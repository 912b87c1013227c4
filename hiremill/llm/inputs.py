"""Helpers for validating and normalizing operator input, regardless of any extra columns it contains."""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.frames import column_named
from hiremill.operators.keyed import get_latest_per_key


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column_named(column).cast("string")), F.lit(""))


def deduplicate_by_id(rows: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest value for each ID.

    Checks for duplicate IDs first, to avoid shuffling the full rows when the IDs are already unique.
    """
    non_null_df = rows.filter(column_named(id_column).isNotNull())
    if (
        non_null_df.groupBy(column_named(id_column).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    keyed_df = nest_columns(
        non_null_df, id=column_named(id_column), value=column_named(value_column)
    )
    sortable_df = keyed_df.withColumn("content", F.col("row").cast("string"))
    return get_latest_per_key(sortable_df, ["id"], ["value", "content"]).select("row.*")


def select_id_and_text(
    docs_df: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` column and any ``extra_columns``."""
    doc_id = column_named(id_column).cast("bigint")
    return docs_df.select(
        doc_id.alias("doc_id"), sanitize_text(text_column).alias("text"), *extra_columns
    )


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that their names cannot collide with the added ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unnest_columns(rows: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Reverse ``nest_columns``. Each of ``result_columns`` replaces the column of the same name or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in result_columns.items()
    }
    return rows.select(*columns.values())


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    has_invalid_element = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return vector.isNotNull() & ~has_invalid_element
