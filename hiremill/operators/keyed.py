"""Per-key deduplication, ranking, joins and filters that tolerate data skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.execution import materialize

MAX_BROADCAST_IDS = 1_000_000
MAX_PUSHDOWN_KEYS = 256
PREFILTER_SLOTS = 1 << 22


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, using partial aggregation before the shuffle."""
    value_columns = [column for column in rows.columns if column not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    # This is a sort-based aggregate. Grouping by a hash first avoids comparing long common URL prefixes.
    return (
        rows.groupBy(F.xxhash64(*keys), *keys)
        .agg(latest_row.alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just aggregated by the join key,
    as lookup tables usually are, silently disables the optimisation. Packing the join keys into a
    struct forces dedicated shuffles for the join. A right side that turns out to be small is still
    broadcast. Null keys never match, and ``where`` is an additional join condition.
    """
    join_key = F.struct(*keys)
    right = right.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    condition = join_key == F.col("_key")
    return left.join(
        right, condition if where is None else condition & where, how
    ).drop("_key")


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames that may both have hot keys.

    Spark can split skewed partitions on both sides of an inner join, but not on the right side of a
    left join, so matched and unmatched rows are computed separately.
    """
    unmatched = join_skewed(left, right.select(*keys).distinct(), keys, "left_anti")
    return join_skewed(left, right, keys, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def build_pushdown_predicate(lookup_keys: DataFrame) -> Column:
    """Build a pushdown predicate that holds for every row matching a key in ``lookup_keys``.

    Up to ``MAX_PUSHDOWN_KEYS`` keys become individual equality predicates, because only then does Parquet check
    each against its statistics, page index and Bloom filters. Above that limit, the predicate falls back to the
    first column's values, then to its range. Dense integer keys also use a range. Null keys never match.
    """
    first_column, *other_columns = lookup_keys.columns
    keys = (
        lookup_keys.dropna()
        .distinct()
        .orderBy(lookup_keys.columns)
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    )
    if len(keys) > MAX_PUSHDOWN_KEYS and other_columns:
        return build_pushdown_predicate(lookup_keys.select(first_column))
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return F.col(first_column).between(
            keys[0][0], lookup_keys.select(F.max(first_column)).first()[0]
        )
    if (
        len(keys) > 1
        and not other_columns
        and isinstance(keys[0][0], int)
        and keys[-1][0] - keys[0][0] < 2 * len(keys)
    ):
        return F.col(first_column).between(keys[0][0], keys[-1][0])
    return _any_of(
        [
            reduce(and_, (F.col(name) == value for name, value in key.asDict().items()))
            for key in keys
        ]
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the optimiser's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[: len(conditions) // 2]) | _any_of(
        conditions[len(conditions) // 2 :]
    )


def filter_by_keys(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return exactly the rows matching ``lookup_keys``, pruning the scan with ``build_pushdown_predicate``."""
    return join_skewed(
        rows.filter(build_pushdown_predicate(lookup_keys)),
        lookup_keys.distinct(),
        lookup_keys.columns,
        "left_semi",
    )


def prefilter_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, scan_predicate: Column | None = None
) -> DataFrame:
    """Return all rows matching ``lookup_keys``, plus a few false positives, without shuffling ``rows``.

    Use this before expensive parsing that is followed by an exact join. ``scan_predicate`` is pushed down to
    the scan and defaults to ``build_pushdown_predicate`` on the first column. Keys are hashed into
    ``PREFILTER_SLOTS`` slots to bound the broadcast size; the false positive rate rises as slots fill up.
    """
    slot = F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in lookup_keys.columns)),
        F.lit(PREFILTER_SLOTS),
    )
    candidates = rows.filter(
        build_pushdown_predicate(lookup_keys.select(lookup_keys.columns[0]))
        if scan_predicate is None
        else scan_predicate
    )
    occupied_slots = lookup_keys.select(slot.alias("_slot")).distinct()
    return candidates.join(
        F.broadcast(occupied_slots), slot == F.col("_slot"), "left_semi"
    )


class IdFilter:
    """Semi-join filter against a single-column id table, for rows that are expensive to shuffle or parse.

    The id range is pushed down to the scan. The distinct ids are counted and broadcast if there are
    at most ``max_broadcast_ids``; only otherwise are the rows shuffled.
    """

    def __init__(self, ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS):
        (self.column,) = ids.columns
        distinct_ids = materialize(ids.distinct())
        n_ids, *self.bounds = distinct_ids.select(
            F.count("*"), F.min(self.column), F.max(self.column)
        ).first()
        self.ids = (
            F.broadcast(distinct_ids) if n_ids <= max_broadcast_ids else distinct_ids
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        return join_skewed(
            rows.filter(F.col(self.column).between(*self.bounds)),
            self.ids,
            [self.column],
            "left_semi",
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the id table (anti join)."""
        return join_skewed(rows, self.ids, [self.column], "left_anti")
