"""Count the documents that each filter removes, for every possible filter ordering.

Each document is reduced to a bitmask of the filters it fails, and the masks are pre-aggregated per group
(``part``) before the shuffle. A task therefore receives at most one row per distinct mask in a group,
regardless of the group's size. It builds a decision diagram from those rows, swaps levels to enumerate all
orderings, and reads each ordering's per-step counts from the path on which every filter passes.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value
from hiremill.frames import quote_identifier
from hiremill.llm.decision_diagram import Diagram
from hiremill.llm.inputs import sanitize_text

register_pickle_by_value(__name__)

# Eight filters have 40,320 permutations, which produces 322,560 rows per group.
MAX_FILTERS = 8

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    docs_df: DataFrame,
    failure_conditions: Mapping[str, Column],
    *,
    tallies: Mapping[str, Column] | None = None,
    separator: str = ">",
    part_column: str = "source",
) -> DataFrame:
    """Return document counts for every ``part``, ``filter_order`` and ``step`` (1-based), including zero counts.

    ``failure_conditions`` maps each filter name to the condition under which a document fails that filter.
    ``filter_order`` is the filter names joined by ``separator``. The other columns count documents in the group:

    - ``kept`` counts those remaining after the step, and ``removed`` those dropped by it;
    - ``redundant`` counts those that fail the step's filter but were removed by an earlier step;
    - ``unique_fails`` counts those that fail only this filter;
    - each entry in ``tallies`` counts the removed documents that match its condition, such as a good label;
    - ``shapley`` is the filter's removed count summed over all orderings. Dividing it by the number of
      orderings gives the filter's Shapley value: its fair share of the total removed by all filters.

    A null condition is treated as false, and a null ``part`` as the empty string. Every row is counted,
    including duplicates, and other columns are ignored. Empty input has no groups and produces no rows.
    """
    tallies = tallies or {}
    if not 1 <= len(failure_conditions) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited together")
    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failure_conditions.values())
    )
    weight = F.array(F.count("*"), *map(F.count_if, tallies.values()))
    mask_counts_df = docs_df.groupBy(
        sanitize_text(part_column).alias("part"), mask.alias("mask")
    ).agg(weight.alias("weight"))
    parts_df = mask_counts_df.groupBy("part").agg(
        F.collect_list(F.struct("mask", "weight")).alias("masks")
    )

    names = [*_COUNT_COLUMNS, *tallies, "shapley"]
    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *(f"{quote_identifier(name)} bigint" for name in names),
        ]
    )
    return parts_df.mapInArrow(
        partial(
            _audit_parts,
            filters=list(failure_conditions),
            separator=separator,
            names=names,
        ),
        schema,
    )


def _audit_parts(
    batches: Iterator[pa.RecordBatch],
    filters: Sequence[str],
    separator: str,
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, masks in zip(batch["part"], batch["masks"]):
            diagram = Diagram(
                {row["mask"]: tuple(row["weight"]) for row in masks.as_py()},
                len(filters),
            )
            orders, paths = zip(
                *(
                    (order, list(diagram.all_pass_path()))
                    for order in diagram.every_order()
                )
            )
            labels = pa.array(
                separator.join(filters[filter_id] for filter_id in order)
                for order in orders
            )
            order_indices, steps = np.divmod(
                np.arange(len(orders) * len(filters), dtype=np.int32), len(filters)
            )
            counts = _compute_step_counts(
                np.ravel(orders), steps, np.concatenate(paths)
            )
            key_columns = {
                "part": pa.repeat(part, len(steps)),
                "filter_order": labels.take(order_indices),
                "step": steps + 1,
            }
            yield pa.record_batch(key_columns | dict(zip(names, counts)))


def _compute_step_counts(
    filter_ids: np.ndarray, steps: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Compute the count columns for every step of every ordering.

    A filter removes all documents that fail it when applied first, and only its unique failures when applied last.
    """
    kept, (removed, *tally_counts) = weights[:, 0, 0], weights[:, 1].T
    removed_if_first, removed_if_last, total_removed = np.zeros(
        (3, steps.max() + 1), np.int64
    )
    for filter_counts, step_mask in (
        (removed_if_first, steps == 0),
        (removed_if_last, steps == steps.max()),
    ):
        filter_counts[filter_ids[step_mask]] = removed[step_mask]
    np.add.at(total_removed, filter_ids, removed)
    return [
        kept,
        removed,
        removed_if_first[filter_ids] - removed,
        removed_if_last[filter_ids],
        *tally_counts,
        total_removed[filter_ids],
    ]
