"""Connected components for graphs of arbitrary diameter.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and
small-star steps rewire the edges until every component is a star centred on its minimum node. Path
lengths halve with each iteration. Between iterations, each task also contracts its partition's edges
locally, which resolves the many tiny components immediately. Neighbours are only ever aggregated to
their minimum, so high-degree nodes are not a bottleneck.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize, register_pickle_by_value, temporary_table
from hiremill.operators.keyed import join_skewed

register_pickle_by_value(__name__)

# Number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edge_list: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each node in a two-column edge list with the minimum node of its component.

    Returns ``node`` and ``component`` for every node except the minimum nodes themselves.
    """

    def contract_edges(edges: DataFrame) -> DataFrame:
        distinct_edges = edges.filter("node != parent").distinct()
        return materialize(
            distinct_edges.mapInArrow(
                lambda batches: _contract_partition_edges(batches, edges_per_chunk),
                distinct_edges.schema,
            )
        )

    src, dst = edge_list.columns
    edges = contract_edges(
        edge_list.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
    )
    while not _is_star_forest(edges):
        with temporary_table(_large_star(edges)) as large_star_edges:
            edges = contract_edges(_small_star(large_star_edges))
    return edges.withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == 0).alias("has_parent")
    )
    return degrees.filter("has_parent AND degree > 1").isEmpty()


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    with_min_parent = join_skewed(
        edges,
        _min_parent_per_node(edges).withColumnRenamed("node", "parent"),
        ["parent"],
    )
    return with_min_parent.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = join_skewed(edges, _min_parent_per_node(edges), ["node"])
    return with_min_parent.select(
        rewired_node.alias("node"), F.col("least").alias("parent")
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= edges_per_chunk:
            yield from _to_star_edges(pa.Table.from_batches(chunk)).to_batches()
            chunk = []
    if chunk:
        yield from _to_star_edges(pa.Table.from_batches(chunk)).to_batches()


def compute_component_labels(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with their component's minimum node, given ``edges`` of shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Rewrite ``edges`` so each node points directly to its component's minimum node, preserving connectivity."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    nodes = pc.unique(endpoints).sort()
    roots = compute_component_labels(
        pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
    )
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
    )
