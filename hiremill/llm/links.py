"""Cluster near duplicates from verified similarity links without materialising all similar pairs.

Rows with identical content collapse into one *node*, identified by their minimum id. Nodes are compared in
*tiles*: one block of nodes against another, or against itself. A tile emits one row per linked node rather
than one per link, so a cluster of thousands of near duplicates produces thousands of rows instead of millions.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize_as_table, register_pickle_by_value
from hiremill.operators.components import connected_components, compute_component_labels
from hiremill.operators.keyed import join_skewed

register_pickle_by_value(__name__)

LINK_SUMMARY_SCHEMA = "node bigint, anchor bigint, n_links bigint"
TILES_PER_BATCH = 256


def summarize_tile(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Aggregate the links between rows ``left[i]`` and ``right[i]`` of a tile with ``node`` and ``copies`` columns.

    For each linked node, return the minimum node in its connected component within the tile and the total
    ``copies`` of its neighbours. Each link must appear exactly once.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    sorted_nodes, rank = np.unique(nodes, return_inverse=True)
    anchors = sorted_nodes[
        compute_component_labels(np.stack([rank[left], rank[right]]), len(nodes))[rank]
    ]
    return np.stack([nodes, anchors, n_links.astype(np.int64)])[:, n_links > 0]


def to_summary_batches(summaries: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Convert ``summarize_tile`` results to record batches matching ``LINK_SUMMARY_SCHEMA``."""
    for chunk in batched(summaries, TILES_PER_BATCH):
        yield pa.record_batch(
            list(np.hstack(chunk)), names=["node", "anchor", "n_links"]
        )


def assign_clusters(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return ``id``, ``class_id`` and ``n_links`` for ``members``, which has ``id``, ``node`` and the node's ``copies``."""
    summaries = materialize_as_table(summaries)
    components = connected_components(summaries.select("node", "anchor"))
    combined = summaries.unionByName(components, allowMissingColumns=True)
    nodes = combined.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.min("component").alias("component")
    )
    return join_skewed(members, nodes, ["node"]).select(
        "id",
        F.coalesce("component", "node").alias("class_id"),
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
    )


def join_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join on ``fingerprint`` to build the ``members`` for ``assign_clusters``. Unmatched rows become singleton nodes."""
    nodes = nodes.select("fingerprint", "node", "copies")
    joined = join_skewed(rows.select("id", "fingerprint"), nodes, ["fingerprint"])
    return joined.select(
        "id",
        F.coalesce("node", "id").alias("node"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def collapse_exact_duplicates(rows: DataFrame, *shared_columns: str) -> DataFrame:
    """Return one node per non-null ``fingerprint``, with its ``copies`` and the ``shared_columns`` equal across them."""
    by_fingerprint = rows.filter(F.isnotnull("fingerprint")).groupBy("fingerprint")
    shared_values = [F.any_value(name).alias(name) for name in shared_columns]
    return by_fingerprint.agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), *shared_values
    )
