"""Skew-tolerant cumulative aggregates over ordered groups of any size.

A regular window processes each group in a single task. Here the rows are first range-partitioned
evenly by (group, order), and windows run per *segment*: the part of a group within one partition.
Only the first and last group of a partition can span other partitions, so the cross-partition
state is at most two rows per partition, which is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hiremill.execution import materialize

_SEGMENT_KEY = ["_slice", "_group"]


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the range-partitioned rows, with ``_slice`` (partition id) and ``_group``, and the partition count.

    Spark picks range boundaries by sampling, so the result is checkpointed to keep the partitioning stable.
    """
    repartitioned = rows.repartitionByRange(*keys, *order_by)
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned = materialize(
        repartitioned.withColumns(
            {"_slice": F.spark_partition_id(), "_group": group_key}
        )
    )
    return partitioned, max(partitioned.rdd.getNumPartitions(), 1)


def _cumulative_window(
    frame_end: int, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _preceding_segments_window() -> WindowSpec:
    return _cumulative_window(-1, ["_group"], ["_slice"])


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add running totals of integer or boolean ``measures`` within each group of ``keys``, sorted by ``order_by``.

    Two columns are added for every name in ``measures``: ``<name>``, the sum up to and including the
    current row, and ``<name>_total``, the sum over the whole group. ``order_by`` should have no ties.
    """
    bigint_measures = {
        name: F.zeroifnull(measure.cast("bigint")) for name, measure in measures.items()
    }
    partitioned, n_partitions = _range_partition(
        rows.withColumns(bigint_measures), keys, order_by
    )

    running_window, segment_window = (
        _cumulative_window(end, _SEGMENT_KEY, order_by)
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    segment_sums = {
        f"{name}_total": F.sum(name).over(segment_window) for name in measures
    }
    segment_sums |= {name: F.sum(name).over(running_window) for name in measures}
    summed = partitioned.repartitionById(n_partitions, "_slice").withColumns(
        segment_sums
    )
    if n_partitions > 1:
        summed = summed.join(
            F.broadcast(_compute_segment_offsets(partitioned, list(measures))),
            _SEGMENT_KEY,
            "left",
        )
        summed = summed.withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"_others.{name}")
                for name in segment_sums
            }
        )
    return summed.drop(*_SEGMENT_KEY, "_others")


def _compute_segment_offsets(partitioned: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the offsets to add to each segment's sums, for groups that span multiple partitions."""
    group_window = Window.partitionBy("_group")
    offsets = F.struct(
        *(F.sum(name).over(_preceding_segments_window()).alias(name) for name in names),
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"{name}_total")
            for name in names
        ),
    )
    segment_totals = partitioned.groupBy(*_SEGMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in names)
    )
    segment_offsets = segment_totals.select(
        *_SEGMENT_KEY,
        offsets.alias("_others"),
        F.count("*").over(group_window).alias("n_pieces"),
    )
    return segment_offsets.filter("n_pieces > 1").drop("n_pieces")


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add the 1-based row number within each group as ``<output_column>`` and the group size as ``<output_column>_total``."""
    return with_running_totals(rows, keys, order_by, {output_column: F.lit(1)})


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the last non-null value of ``column`` among the group's preceding rows."""
    partitioned, n_partitions = _range_partition(rows, keys, order_by)
    previous_value = F.last(column, ignorenulls=True).over(
        _cumulative_window(-1, _SEGMENT_KEY, order_by)
    )
    filled = partitioned.repartitionById(n_partitions, "_slice").withColumn(
        output_column, previous_value
    )
    if n_partitions > 1:
        is_segment_end = (
            F.lead("_slice")
            .over(Window.partitionBy(*_SEGMENT_KEY).orderBy(*order_by))
            .isNull()
        )
        carryover_value = F.last(
            F.coalesce(column, output_column), ignorenulls=True
        ).over(_preceding_segments_window())
        carryovers = (
            filled.withColumn("is_end", is_segment_end)
            .filter("is_end")
            .select(*_SEGMENT_KEY, carryover_value.alias("_inherited"))
        )
        filled = filled.join(
            F.broadcast(carryovers.filter("_inherited IS NOT NULL")),
            _SEGMENT_KEY,
            "left",
        )
        filled = filled.withColumn(
            output_column, F.coalesce(output_column, "_inherited")
        )
    return filled.drop(*_SEGMENT_KEY, "_inherited")


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's distinct values with ``frequency`` and cumulative ``rank``, for ``interpolated_quantile``."""
    frequencies = rows.groupBy(*keys, column).agg(F.count("*").alias("frequency"))
    return with_running_totals(
        frequencies, keys, [column], {"rank": F.col("frequency")}
    )


def interpolated_quantile(column: str, probability: float) -> Column:
    """Compute an exact quantile as an aggregate over ``rank_distinct_values``, in constant memory per group.

    The built-in ``percentile`` gives the same result but buffers all of a group's values in one task.
    """
    position = (F.col("rank_total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("rank") > index, F.col(column)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
