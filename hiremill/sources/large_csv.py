"""Read a single CSV file of any size in parallel byte-range splits, with support for multiline cells.

A task cannot know whether its split starts inside a quoted cell. A first pass therefore evaluates both
initial quote states for every split, and a prefix scan over those outcomes gives each split its actual
state and the number of records that precede it. Each task then assembles its own records locally, so
only the lines at split boundaries are shuffled. Parsing follows the rules of ``functions.csv_text``.

Quotes, commas and line endings are single bytes that never occur inside another character in UTF-8, GBK
or Latin-1, so record boundaries can be found before the encoding is known.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.execution import materialize, register_pickle_by_value
from hiremill.frames import create_small_df, posexplode_computed_array
from hiremill.functions import csv_text
from hiremill.sources.encodings import ENCODINGS, decode_as
from hiremill.sources.lines import read_lines

register_pickle_by_value(__name__)

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_UNQUOTED_CELL_PATTERN = '(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = f'(?:(?:"{_QUOTED_CONTENT_PATTERN}")?{_UNQUOTED_CELL_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}'
# Both match lines that end inside quotes: _OPENS if the line starts outside quotes, _STAYS_OPEN if it starts inside.
_OPENS = f"^{_UNCLOSED_QUOTE_PATTERN}$"
_STAYS_OPEN = f'^{_QUOTED_CONTENT_PATTERN}(?:"{_UNQUOTED_CELL_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?$'

_SPLIT_OUTCOME_SCHEMA = """
    split bigint, starts_quoted boolean, ends_quoted boolean, n_starts bigint, starts array<bigint>,
    encodings array<string>"""
_RECORD_SCHEMA = "record_no bigint, text binary"
_SPLIT_RANGE_SCHEMA = "split bigint, n_before bigint, n_starts bigint, first_start bigint, second_start bigint, last_start bigint"


class LargeCsv(NamedTuple):
    """A parsed CSV file. ``records`` excludes the header and has a 1-based ``record_no`` and ``cells`` (null if empty)."""

    encoding: str
    header: list[str | None]
    records: DataFrame


def read_large_csv(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> LargeCsv:
    """Read a CSV file with the first of ``ENCODINGS`` that decodes all of it. ``split_bytes`` never affects the result."""
    lines = read_lines(spark, path, split_bytes).withColumn(
        "line", F.concat("line", F.lit(b"\n"))
    )
    outcomes = lines.mapInArrow(
        _compute_split_outcomes, _SPLIT_OUTCOME_SCHEMA
    ).collect()
    encoding = next(
        name
        for name in ENCODINGS
        if all(name in outcome.encodings for outcome in outcomes)
    )
    ranges, n_records = _resolve_split_ranges(outcomes)

    lines_with_ranges = lines.join(
        F.broadcast(create_small_df(spark, ranges, _SPLIT_RANGE_SCHEMA)), "split"
    )
    is_inner = F.expr("(index >= second_start AND index < last_start) IS TRUE")
    inner_df = (
        lines_with_ranges.filter(is_inner)
        .select("n_before", "line")
        .mapInArrow(_assemble_inner_records, _RECORD_SCHEMA)
    )
    boundary_df = _assemble_boundary_records(lines_with_ranges.filter(~is_inner))
    if storage.read_last_byte(spark, path) != b"\n":
        n_added_bytes = (boundary_df.record_no == n_records - 1).cast("int")
        boundary_df = boundary_df.withColumn(
            "text", F.substr("text", F.lit(1), F.length("text") - n_added_bytes)
        )
    boundary_df = materialize(boundary_df)

    header = _parse_cells(boundary_df.filter("record_no = 0"), encoding).first()
    records = _parse_cells(inner_df.union(boundary_df), encoding).filter(
        "record_no > 0"
    )
    return LargeCsv(encoding, header.cells if header else [], records)


def _resolve_split_ranges(outcomes: list[Row]) -> tuple[list[tuple], int]:
    """Return each split's actual outcome as a ``_SPLIT_RANGE_SCHEMA`` row, and the total record count.

    Runs on the driver, over only two rows per task.
    """
    by_state = {(outcome.split, outcome.starts_quoted): outcome for outcome in outcomes}
    ranges, is_quoted, n_records = [], False, 0
    for split in sorted({outcome.split for outcome in outcomes}):
        outcome = by_state[split, is_quoted]
        first, second, *_ = *outcome.starts, None, None
        ranges.append(
            (
                split,
                n_records,
                outcome.n_starts,
                first,
                second,
                max(outcome.starts, default=None),
            )
        )
        is_quoted = outcome.ends_quoted
        n_records = n_records + outcome.n_starts
    return ranges, n_records


def _assemble_boundary_records(lines: DataFrame) -> DataFrame:
    """Assemble the first and last record that start in each split. Their lines may span several splits."""
    index = F.col("index")
    n_started = (
        F.when(index >= lines.last_start, lines.n_starts)
        .when(index >= lines.first_start, 1)
        .otherwise(0)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "index", "line")))[
        "line"
    ]
    text = F.array_join(sorted_lines.cast("array<string>"), "").cast("binary")
    return lines.groupBy((lines.n_before + n_started - 1).alias("record_no")).agg(
        text.alias("text")
    )


def _parse_cells(raw_records: DataFrame, encoding: str) -> DataFrame:
    decoded = raw_records.select(
        "record_no",
        csv_text.split_records(decode_as(F.col("text"), encoding)).alias("records"),
    )
    return posexplode_computed_array(decoded, "records", "index", "record").select(
        (F.col("record_no") + F.col("index")).alias("record_no"),
        csv_text.split_cells("record").alias("cells"),
    )


class _QuoteTransitions:
    """The quote state transition of each line in a sequence of consecutive lines."""

    def __init__(self, lines: pa.Array):
        self.opens, self.stays_open, self.is_blank = (
            pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
            for pattern in (_OPENS, _STAYS_OPEN, r"^\r?\n$")
        )

    def follow(self, is_quoted: bool) -> tuple[np.ndarray, bool]:
        """Return the indices of the lines that start a record, and the quote state after the last line.

        Each line preserves the state, toggles it or sets it unconditionally. The state is therefore the
        parity of the quote-opening lines since the last line that set it.
        """
        parity = np.bitwise_xor.accumulate(
            np.concatenate([[False, is_quoted], self.opens])
        )
        sets_state = np.append(True, self.opens == self.stays_open)
        states = (
            parity[1:]
            ^ parity[np.maximum.accumulate(sets_state * np.arange(len(sets_state)))]
        )
        return np.flatnonzero(~states[:-1] & ~self.is_blank), bool(states[-1])


def _compute_split_outcomes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a split's two ``_SPLIT_OUTCOME_SCHEMA`` rows, one per initial quote state.

    ``starts`` holds the line indices of only the first two record starts and the last one.
    """
    split, encodings = None, list(ENCODINGS)
    states = [False, True]
    counts = [0, 0]
    starts = [[], []]
    for batch in filter(len, batches):
        split = batch["split"][0].as_py()
        transitions = _QuoteTransitions(batch["line"])
        (text,) = _concat_lines(batch["line"], [0, len(batch)]).to_pylist()
        encodings = [name for name in encodings if _is_decodable(text, name)]
        for case in (0, 1):
            batch_starts, states[case] = transitions.follow(states[case])
            merged_starts = (
                starts[case] + batch["index"].to_numpy()[batch_starts].tolist()
            )
            starts[case], counts[case] = merged_starts[:2] + merged_starts[2:][
                -1:
            ], counts[case] + len(batch_starts)
    if split is not None:
        outcome = {
            "split": [split] * 2,
            "starts_quoted": [False, True],
            "ends_quoted": states,
            "n_starts": counts,
        }
        outcome |= {
            "starts": pa.array(starts, pa.list_(pa.int64())),
            "encodings": [encodings] * 2,
        }
        yield pa.record_batch(outcome)


def _assemble_inner_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble all of a split's records except the first and last.

    The last record of each Arrow batch is buffered because it may continue in the next batch.
    """
    pending_lines = pa.array([], pa.binary())
    record_no = None
    for batch in filter(len, batches):
        record_no = record_no or batch["n_before"][0].as_py() + 1
        lines = pa.concat_arrays([pending_lines, batch["line"]])
        starts, _ = _QuoteTransitions(lines).follow(False)
        yield pa.record_batch(
            {
                "record_no": record_no + np.arange(len(starts) - 1),
                "text": _concat_lines(lines, starts),
            }
        )
        pending_lines = lines[starts[-1] :]
        record_no = record_no + len(starts) - 1
    if record_no:
        yield pa.record_batch(
            {
                "record_no": [record_no],
                "text": _concat_lines(pending_lines, [0, len(pending_lines)]),
            }
        )


def _concat_lines(lines: pa.Array, offsets: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b""
    )


def _is_decodable(text: bytes, encoding: str) -> bool:
    try:
        return text.isascii() or bool(text.decode(encoding))
    except UnicodeDecodeError:
        return False
