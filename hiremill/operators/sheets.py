"""CSV-like datasets in which each workspace has its own schema.

Merging and publishing operate on this representation, whether the data comes from a workspace's files
or from the output of the crawl jobs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.frames import column_named, string_array_literal
from hiremill.functions.text import null_if_empty
from hiremill.operators.keyed import join_skewed
from hiremill.operators.open_columns import (
    cells_at_positions,
    column_positions,
    header_name,
    first_header_positions,
    expand_cells_to_columns,
)
from hiremill.operators.ordering import with_row_numbers
from hiremill.operators.records import format_cell


@dataclass(frozen=True)
class Sheets:
    """The headers and records of one sheet per workspace.

    ``headers`` has one row per ``workspace_id`` with its ``header``; an empty header marks an unreadable sheet.
    ``records`` has ``workspace_id``, a 1-based ``record_no`` and ``cells`` in header order, with empty cells as null.
    Both may have additional columns.
    """

    headers: DataFrame
    records: DataFrame

    def as_table(
        self, passthrough_columns: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Expand the records' cells into ``columns``. Positions are resolved once per sheet, not per record."""
        positions = self.headers.select(
            "workspace_id", column_positions("header", columns).alias("places")
        )
        return expand_cells_to_columns(
            join_skewed(self.records, positions, ["workspace_id"], "inner"),
            passthrough_columns,
            columns,
        )


def companies_to_sheets(companies: DataFrame, keys: Sequence[str]) -> Sheets:
    """Convert company ``leaves`` to sheets, with their dotted names as headers in order of first appearance.

    ``keys`` must uniquely identify a feed, so that no group is larger than its source document.
    """
    leaf_names = companies.select(
        *keys, "ord", F.posexplode_outer("leaves.column_name").alias("index", "name")
    )
    # Pack the position into a bigint so Spark can use a hash aggregate; min over a struct would sort every leaf.
    packed_position = F.shiftleft(F.col("ord").cast("bigint"), 32) + F.col("index")
    first_occurrences = leaf_names.groupBy(*keys, "name").agg(
        F.min(packed_position).alias("first")
    )
    header = F.array_compact(
        F.sort_array(F.collect_list(F.struct("first", "name")))["name"]
    )
    headers = materialize(first_occurrences.groupBy(*keys).agg(header.alias("header")))
    leaves = companies.select(*keys, "ord", "leaves.column_name", "leaves.value")
    records = leaves.join(headers, list(keys)).select(
        *keys,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("ord"))
        .cast("bigint")
        .alias("record_no"),
        F.transform(
            cells_at_positions(
                first_header_positions("header", "column_name"), "value"
            ),
            null_if_empty,
        ).alias("cells"),
    )
    return Sheets(headers, records)


def table_to_sheets(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> Sheets:
    """Convert a table's typed ``columns`` to sheets of string cells, numbering the records by ``order_by``.

    ``keys`` must uniquely identify a workspace.
    """
    dtypes = dict(rows.dtypes)
    cells = F.array(
        *(
            null_if_empty(format_cell(column_named(name), dtypes[name]))
            for name in columns
        )
    )
    numbered = with_row_numbers(
        rows.select(*keys, *order_by, cells.alias("cells")), keys, order_by, "record_no"
    )
    headers = (
        rows.select(*keys)
        .distinct()
        .withColumn("header", string_array_literal(map(header_name, columns)))
    )
    return Sheets(headers, numbered.select(*keys, "record_no", "cells"))
