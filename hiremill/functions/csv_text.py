"""Column expressions for parsing whole CSV files stored in a column.

Spark's CSV reader assumes one encoding and one header for all files and does not number records.
Saved files vary in encoding and header, so they are parsed with regular expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.frames import evaluate_once

# A quote at the start of a cell opens a quoted section. If unterminated, it extends to the end of the file.
_QUOTED_PATTERN = '"(?:[^"]+|"")*+"?'
_RECORD_PATTERN = (
    rf'((?:[^"\r\n]+|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))*+)(?:\r?\n|\z)'
)
_COMMA_AND_CELL_PATTERN = f",((?:{_QUOTED_PATTERN})?+[^,]*)"


def split_records(text: Column | str) -> Column:
    """Split CSV text into records on unquoted LF or CRLF, skipping empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def split_cells(record: Column | str) -> Column:
    """Split a record into unquoted cells, preserving whitespace. Empty cells become null."""
    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(_COMMA_AND_CELL_PATTERN), 1
        ),
        _unquote,
    )


def _unquote(cell: Column) -> Column:
    """Unquote a cell. A doubled quote parses as two adjacent quoted sections; the first keeps its closing quote."""
    unquoted = F.regexp_replace(cell, r'\G"([^"]*)(?:(")(?=")|"?)', "$1$2")
    return F.when(cell.startswith('"'), F.when(~cell.isin('"', '""'), unquoted)).when(
        cell != "", cell
    )


def join_cells(cells: Column | str) -> Column:
    """Serialize cells as a CSV record with minimal quoting. The inverse of ``split_cells``."""

    def quote(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(
            F.coalesce(cell, F.lit(""))
        )

    record = F.array_join(F.transform(cells, quote), ",")
    # Quote an empty record so that it is not skipped as an empty line on read.
    return evaluate_once(record, lambda line: F.when(line != "", line).otherwise('""'))


def get_cell_by_header(
    header: Column | str, cells: Column | str, name: Column | str
) -> Column:
    """Return the cell for the first header matching ``name``, or null. A ``str`` name is treated as a literal."""
    return F.get(cells, F.array_position(header, name).cast("int") - 1)


def get_cells_by_headers(header: str, cells: str, names: Sequence[str]) -> Column:
    """Return an array of ``get_cell_by_header`` results for ``names``. A single loop keeps generated code small."""

    def select_cells(record: Column) -> Column:
        header_names = F.lit(list(names)).cast("array<string>")
        return F.transform(
            header_names,
            lambda name: get_cell_by_header(record[header], record[cells], name),
        )

    return evaluate_once(F.struct(header, cells), select_cells)
