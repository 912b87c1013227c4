"""Near-duplicate detection for embeddings using random-hyperplane locality-sensitive hashing (LSH).

In each of several hash tables, a vector's bucket is given by the signs of its projections onto random
hyperplanes. Only a *sketch* of each vector, its sign bits for 128 additional hyperplanes, is shuffled to
the tables. The full vector is sent only to buckets that contain a similar sketch, so most vectors are not
sent to any. Candidates are then compared exactly, and linked vectors are grouped into connected components.

Exact duplicates are compared only once. Oversized buckets are split into blocks, and the block pairs
(*tiles*) are processed in parallel. A pair that collides in several tables is counted only in the first.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize_as_table, register_pickle_by_value
from hiremill.frames import column_named
from hiremill.llm.inputs import is_finite_vector, deduplicate_by_id
from hiremill.llm.links import (
    LINK_SUMMARY_SCHEMA,
    TILES_PER_BATCH,
    assign_clusters,
    collapse_exact_duplicates,
    summarize_tile,
    to_summary_batches,
    join_nodes,
)
from hiremill.llm.tasks import to_list_array, to_padded_matrix, iter_sorted_groups
from hiremill.operators.keyed import join_skewed

register_pickle_by_value(__name__)

# Approximate number of vectors per block. Buckets are sized to average a quarter of this.
VECTORS_PER_BLOCK = 1024
SKETCH_BITS = 128
# Fraction of the false-negative budget (1 - recall) allocated to the sketch prefilter; the LSH tables get the rest.
_SKETCH_MISS_RATE = 0.01
_BUCKET_KEYS = ["table", "width", "code"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


def choose_lsh_params(
    n_vectors: int, threshold: float, recall: float, target_bucket_size: float
) -> tuple[int, int]:
    """Return the number of tables and hyperplanes per table needed to find a pair at ``threshold`` with probability ``recall``.

    The hyperplane count grows with the number of vectors to keep the average bucket size stable.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    n_planes = math.ceil(math.log2(max(n_vectors / target_bucket_size, 2)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_planes
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)), n_planes


def compute_hamming_tolerance(threshold: float, miss_rate: float) -> int:
    """Return the smallest sketch Hamming distance that a pair at ``threshold`` exceeds with probability at most ``miss_rate``."""
    mismatch_prob = math.acos(threshold) / math.pi
    distances = range(SKETCH_BITS + 1)
    pmf = [
        math.comb(SKETCH_BITS, bits)
        * mismatch_prob**bits
        * (1 - mismatch_prob) ** (SKETCH_BITS - bits)
        for bits in distances
    ]
    return next(bits for bits in distances if sum(pmf[bits + 1 :]) <= miss_rate)


def cluster_embeddings(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    block_vectors: int = VECTORS_PER_BLOCK,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (minimum ID in its connected component) and ``kept`` (whether it has that ID). A pair
    exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold are never linked.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked. Vectors
    of different dimensions are not linked to each other. Rows with a null ID are dropped, duplicate IDs
    keep the greatest vector, and other columns are ignored. Empty input produces no rows.
    """
    vector = column_named(vector_column)
    is_valid_vector = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    fingerprint = F.struct(
        F.xxhash64(vector).alias("high"),
        F.xxhash64(F.size(vector), vector).alias("low"),
    )
    fingerprinted_df = deduplicate_by_id(vectors_df, id_column, vector_column).select(
        column_named(id_column).cast("bigint").alias("id"),
        vector.alias("vector"),
        F.when(is_valid_vector, fingerprint).alias("fingerprint"),
    )
    sketch_miss_prob = _SKETCH_MISS_RATE * (1 - recall)
    n_tables, n_planes = choose_lsh_params(
        fingerprinted_df.count(),
        threshold,
        recall + sketch_miss_prob,
        block_vectors / 4,
    )
    lsh_columns = {
        "codes": _compute_lsh_codes(F.col("vector"), n_tables, n_planes, seed),
        "sketch": _compute_lsh_codes(F.col("vector"), SKETCH_BITS // 64, 64, seed + 1),
        "width": F.size("vector"),
    }
    nodes_df = materialize_as_table(
        collapse_exact_duplicates(fingerprinted_df, "vector").withColumns(lsh_columns)
    )

    candidates_df = materialize_as_table(
        _find_candidates(
            nodes_df,
            block_vectors,
            compute_hamming_tolerance(threshold, sketch_miss_prob),
        )
    )
    candidate_vectors_df = nodes_df.drop("width").join(candidates_df, "node")
    tiles_df = _partition_by_tile(
        candidate_vectors_df,
        "copies",
        "vector",
        F.slice("codes", 1, F.col("table")).alias("earlier_codes"),
    )
    summaries_df = tiles_df.mapInArrow(
        partial(_verify_candidates, threshold=threshold), LINK_SUMMARY_SCHEMA
    )
    return assign_clusters(join_nodes(fingerprinted_df, nodes_df), summaries_df).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64, scaling each by a power of two to avoid overflow and underflow in products."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_lsh_codes(
    vector: Column, n_tables: int, n_planes: int, seed: int
) -> Column:
    """Compute a vector's bucket code in each hash table, with one bit per hyperplane."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        codes = np.zeros((len(vectors), n_tables), np.int64)
        for dim in np.unique(dims):
            matrix = _rescale_vectors(vectors.filter(dims == dim))
            rng = np.random.default_rng(seed)
            for table in range(n_tables):
                sign_bits = matrix @ rng.standard_normal((dim, n_planes)) > 0
                codes[dims == dim, table] = sign_bits @ (1 << np.arange(n_planes))
        return to_list_array(codes)

    return hash_vectors(vector)


def _find_candidates(
    nodes_df: DataFrame, block_vectors: int, tolerance: int
) -> DataFrame:
    """Return each node's ``block`` for every tile in which its sketch is similar to another node's."""
    members_df = nodes_df.select(
        "node", "width", "sketch", F.posexplode("codes").alias("table", "code")
    )
    block_counts_df = members_df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / block_vectors).alias("n_blocks")
    )
    # Materialize the list of oversized buckets so Spark can use its actual size to decide whether to broadcast it.
    joined_df = join_skewed(
        members_df,
        materialize_as_table(block_counts_df.filter("n_blocks > 1")),
        _BUCKET_KEYS,
    )

    n_blocks = F.coalesce("n_blocks", F.lit(1))
    replicated_df = joined_df.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    replicated_df = replicated_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    keyed_df = replicated_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tiles_df = _partition_by_tile(keyed_df, "sketch")
    return tiles_df.mapInArrow(
        partial(_prefilter_by_sketch, tolerance=tolerance),
        tiles_df.drop("sketch").schema,
    )


def _partition_by_tile(
    members_df: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    return (
        members_df.select(*_TILE_KEYS, "block", "node", *extra_columns)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
    )


def _split_tile_blocks(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row indices of a tile's low and high blocks, which may be the same block."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    ]


def _prefilter_by_sketch(
    batches: Iterator[pa.RecordBatch], tolerance: int
) -> Iterator[pa.RecordBatch]:
    filtered_tiles = (
        tile.take(find_similar_sketch_rows(tile, tolerance))
        for tile in iter_sorted_groups(batches, _TILE_KEYS)
    )
    return (
        pa.concat_batches(chunk).drop_columns("sketch")
        for chunk in batched(filtered_tiles, TILES_PER_BATCH)
    )


def find_similar_sketch_rows(tile: pa.RecordBatch, tolerance: int) -> np.ndarray:
    """Return the indices of rows whose sketch is within Hamming distance ``tolerance`` of another row's in the paired block."""
    low, high = _split_tile_blocks(tile)
    distances = np.zeros((len(low), len(high)), np.uint8)
    for word in to_padded_matrix(tile["sketch"]).view(np.uint64).T:
        distances += np.bitwise_count(word[low, None] ^ word[high])
    is_similar = (distances <= tolerance) & (low[:, None] != high)
    return np.union1d(low[is_similar.any(axis=1)], high[is_similar.any(axis=0)])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    tiles = iter_sorted_groups(batches, _TILE_KEYS)
    return to_summary_batches(
        summarize_tile(tile, *_find_similar_pairs(tile, threshold)) for tile in tiles
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a tile that meet the threshold and did not collide in an earlier hash table."""
    matrix, (low, high) = _rescale_vectors(tile["vector"]), _split_tile_blocks(tile)
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = (
        matrix[low] @ matrix[high].T / np.outer(norms[low], norms[high]) >= threshold
    )
    left, right = np.nonzero(is_similar & (low[:, None] < high))
    left, right = low[left], high[right]
    for codes in to_padded_matrix(tile["earlier_codes"]).T:
        is_new = codes[left] != codes[right]
        left, right = left[is_new], right[is_new]
    return left, right
