"""Tables with a dynamic schema, in which every header field in the data maps to a column.

Spark and most databases cannot handle column names that are duplicated, empty or differ only in case.
Such a column gets the first unused suffix (``~1``, ``~2`` and so on), which ``header_name`` strips.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.frames import evaluate_once, string_array_literal
from hiremill.functions.text import empty_if_null

_SUFFIX = re.compile(r"~[0-9]+\Z")


def header_name(column: str) -> str:
    """Return a column's original header name by stripping its disambiguation suffix."""
    return _SUFFIX.sub("", column)


def collect_header_names(headers: DataFrame) -> list[str]:
    """Collect the names in ``header``, ordered by position, repeating each as often as any single header does."""
    labels = (
        headers.select("header")
        .distinct()
        .select(
            F.posexplode(_label_header_occurrences("header")).alias("place", "label")
        )
    )
    first_positions = (
        labels.groupBy("label")
        .agg(F.min("place").alias("place"))
        .select("place", "label")
    )
    return [header_name(label) for _, label in sorted(first_positions.collect())]


def resolve_column_names(
    names: Sequence[str], reserved: Iterable[str], existing: Sequence[str] = ()
) -> list[str]:
    """Map each of ``names`` to its column in ``existing``, or to a new unique column name."""
    columns = dict(zip(_label_occurrences(map(header_name, existing)), existing))
    used_names = {_fold_case(column) for column in (*reserved, *existing, "")}
    for name, label in zip(names, _label_occurrences(names)):
        if label not in columns:
            candidates = chain(
                [] if _SUFFIX.search(name) else [name],
                (f"{name}~{suffix}" for suffix in count(1)),
            )
            columns[label] = next(
                candidate
                for candidate in candidates
                if _fold_case(candidate) not in used_names
            )
            used_names.add(_fold_case(columns[label]))
    return [columns[label] for label in _label_occurrences(names)]


def column_positions(header: Column | str, columns: Sequence[str]) -> Column:
    """Return the 1-based position of each of ``columns`` in ``header``, or 0 if it is missing."""
    column_labels = string_array_literal(_label_occurrences(map(header_name, columns)))
    return evaluate_once(
        _label_header_occurrences(header),
        lambda header_labels: first_header_positions(column_labels, header_labels),
    )


def first_header_positions(names: Column | str, header: Column | str) -> Column:
    """Return the 1-based position of each name's first occurrence in ``header``, or 0 if it is missing."""
    return F.transform(names, lambda name: F.array_position(header, name).cast("int"))


def cells_at_positions(
    positions: Column | str, cells: Column | str = "cells"
) -> Column:
    return F.transform(positions, lambda position: F.get(cells, position - 1))


def expand_cells_to_columns(
    records: DataFrame, passthrough_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and expand ``cells`` into string ``columns``, using the positions in ``places``."""
    projected = records.select(
        *passthrough_columns, cells_at_positions("places").alias("_picked")
    )
    return projected.selectExpr(
        *passthrough_columns, *(f"_picked[{index}]" for index in range(len(columns)))
    ).toDF(*passthrough_columns, *columns)


def _fold_case(name: str) -> str:
    return "".join(char.upper().lower()[0] for char in name)


def _label_occurrences(names: Iterable[str]) -> list[str]:
    """Suffix each name with its occurrence number to disambiguate duplicates."""
    counts, labels = Counter(), []
    for name in names:
        counts[name] += 1
        labels.append(f"{name}~{counts[name]}")
    return labels


def _label_header_occurrences(header: Column | str) -> Column:
    """Apply the labelling of ``_label_occurrences`` to a header array column, treating null names as empty."""

    def label_names(names: Column) -> Column:
        def label_name(name: Column, index: Column) -> Column:
            n_preceding_other_names = F.size(
                F.array_remove(F.slice(names, 1, index), name)
            )
            return F.concat_ws("~", name, index + 1 - n_preceding_other_names)

        return F.transform(names, label_name)

    return evaluate_once(F.transform(header, empty_if_null), label_names)
