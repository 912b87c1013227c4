"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child gets an exponential variate from the hash of the row's key and the child's name,
divided by its weight, and the smallest is selected; see Weil et al., "CRUSH" (2006). The variate depends on
nothing else, so when weights change, rows only move into subtrees that gained weight or out of those that
lost it, never between two unchanged siblings. Only built-in Spark functions are used.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.frames import column_named, evaluate_once
from hiremill.llm.inputs import nest_columns, unnest_columns
from hiremill.operators.keyed import join_skewed

# Total number of hash slices used to number rows, with a minimum of one per shard. This bounds the
# size of the broadcast offsets table and gives each task about 1.5 GB of a 100 TB input.
N_SLICES = 1 << 16

_LEVELS = ("region", "rack", "number")
_NODE_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double, below: {}>>"


class Shard(NamedTuple):
    """A leaf of the hierarchy. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region only moves rows to that shard. Adding one to an existing region moves
    rows into that region and also rebalances some among its other shards.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def get_shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. Null is a valid key, and shards of weight 0 receive no rows."""
    weights = [shard.weight for shard in layout]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")

    def select_child(children: Column) -> Column:
        def score_child(child: Column, index: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, child["name"]), 12)
                + 0.5
            ) / 2.0**52
            return F.struct(-F.ln(uniform) / child["weight"], index.alias("index"))

        return children[F.array_min(F.transform(children, score_child))["index"]][
            "below"
        ]

    tree = _build_subtrees([shard for shard in layout if shard.weight > 0], _LEVELS, "")
    node = F.from_json(
        F.lit(json.dumps(tree)),
        _NODE_SCHEMA_TEMPLATE.format(
            _NODE_SCHEMA_TEMPLATE.format(_NODE_SCHEMA_TEMPLATE.format("int"))
        ),
    )
    for _ in _LEVELS:
        node = evaluate_once(node, select_child)
    return node


def assign_shards(
    rows: DataFrame,
    layout: Sequence[Shard],
    *,
    key_column: str = "doc_id",
    id_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
    slices: int = N_SLICES,
) -> DataFrame:
    """Add ``shard``, determined only by the row's key, and ``slot``, a contiguous 0-based index within the shard.

    Slots are ordered by a hash of ``id_columns``, so each shard is in pseudorandom order. Rows are ranked
    within hash ranges and offset by the row count of the preceding ranges. This avoids sending a whole
    shard or a hot key through a single task, and ``slices`` does not affect the result.

    Every row is assigned, regardless of nulls or size. Rows with the same key and ids get adjacent slots
    in arbitrary order. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    Empty input returns an empty DataFrame.
    """
    ids = F.struct(*map(column_named, id_columns))
    slice_bits = (slices // max(len(layout), 1) or 1).bit_length() - 1
    assigned = nest_columns(
        rows, shard=get_shard_for_key(column_named(key_column), layout, seed), ids=ids
    )
    assigned = assigned.withColumn(
        "place", F.shiftrightunsigned(F.xxhash64("ids", F.lit(seed)), 1)
    )
    assigned = assigned.withColumn("slice", F.shiftright("place", 63 - slice_bits))

    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    offsets = (
        assigned.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", preceding_count.alias("offset"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("place", "ids")
    )
    # With a plain equi-join, Spark can infer a filter on the key column for the offsets, which lack that column.
    ranked = join_skewed(
        assigned.withColumn("rank", rank), F.broadcast(offsets), ["shard", "slice"]
    )
    return unnest_columns(
        ranked, {"shard": F.col("shard"), "slot": F.col("offset") + F.col("rank") - 1}
    )


def write_shards(sharded: DataFrame, path: str, run_rows: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard (``shard=N``).

    Each file holds sorted runs of ``run_rows`` consecutive slots, so many tasks can write one shard in parallel.
    All rows and columns are written unchanged. Empty input produces a directory with no partitions.
    """
    repartitioned = sharded.repartition(
        "shard", F.call_function("div", F.col("slot"), F.lit(run_rows))
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], path: str
) -> list[dict] | int:
    """Recursively build the nodes for ``levels[0]``, named by full path. With no levels left, return the shard number."""
    if not levels:
        return shards[0].number
    groups = {}
    for shard in shards:
        groups.setdefault(f"{path}/{getattr(shard, levels[0])}", []).append(shard)
    return [
        {
            "name": name,
            "weight": sum(shard.weight for shard in group),
            "below": _build_subtrees(group, levels[1:], name),
        }
        for name, group in sorted(groups.items())
    ]
