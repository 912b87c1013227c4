"""Exact top-k maximum inner product search with pivot-based pruning.

Each vector's distances to a set of pivots are computed once. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound ``d`` on the distance between them,
so their inner product is at most ``(|q|² + |x|² - d²) / 2``. Candidates are scored in descending order of that
bound until it drops below the k-th best score; see Micó et al., "A new version of the
nearest-neighbour approximating and eliminating search algorithm" (1994).

Candidates are partitioned into cells by nearest pivot. The same bound, applied to a cell's distance ranges,
prunes cells that cannot reach the query's score threshold, which is computed from a sample. Each cell's
candidates and queries are hashed into blocks of bounded size. Each task searches one candidate block for one
query block (a tile), and only its top rows per query are merged.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize_as_table, register_pickle_by_value
from hiremill.frames import column_named, create_small_df
from hiremill.llm.inputs import is_finite_vector, deduplicate_by_id
from hiremill.llm.tasks import (
    to_list_array,
    to_padded_matrix,
    sizes_to_offsets,
    iter_sorted_groups,
)
from hiremill.operators.keyed import top_n_per_group

register_pickle_by_value(__name__)

# Each side is replicated once per block of the other, so blocks are as large as comfortably fits in a task.
VECTORS_PER_BLOCK = 16_384
# Relative tolerance by which bounds are loosened, chosen to exceed any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-6
# A component or score of this magnitude represents any value that overflows 64 bits.
_OVERFLOW_SENTINEL = 2**63 - 1
_QUERIES_PER_PRODUCT = 512


def quantize(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` for each component in double precision, clamped to the 64-bit integer range.

    Returns null if the vector is null or any component is null or not finite.
    """
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int,
    exclude_own_id: bool = True,
    n_pivots: int = 32,
    pivot_sample: int = 2048,
    block_candidates: int = VECTORS_PER_BLOCK,
    block_queries: int = VECTORS_PER_BLOCK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all of them if there are fewer.

    Vectors must contain integers; see ``quantize``. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
    and the exact ``score``, with ties broken by ascending id. The pivots and initial score thresholds
    come from at most ``pivot_sample`` candidates, which only affects performance.

    Vectors that are null or contain a null are excluded. All others are searched regardless of magnitude;
    an error is raised only if a returned score overflows 64 bits. Shorter vectors are zero-padded. Rows with
    a null id are dropped, rows that share an id are deduplicated by keeping the greatest vector, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if min(k, n_pivots, pivot_sample) < 1:
        raise ValueError("k, n_pivots and pivot_sample must be positive")
    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    sample_df = candidates.orderBy(F.xxhash64("id")).limit(pivot_sample)
    sample = to_padded_matrix(sample_df.toArrow()["vector"].combine_chunks()).astype(
        float
    )
    distances = _compute_pivot_distances(
        F.col("vector"), choose_pivots(sample, n_pivots)
    )

    spark = queries.sparkSession
    n_candidates = candidates.count()
    n_blocks = max(
        math.ceil(n_candidates / block_candidates),
        spark.sparkContext.defaultParallelism,
    )
    cell_distances = F.slice("distances", 2, min(n_blocks, n_pivots))
    cell = F.zeroifnull(F.array_position(cell_distances, F.array_min(cell_distances)))
    candidates = materialize_as_table(
        candidates.withColumn("distances", distances).withColumn("cell", cell)
    )
    cells = Cells.of(candidates)
    routed = materialize_as_table(
        cells.route(
            queries.withColumn("distances", distances), sample, k + exclude_own_id
        )
    )
    queries = routed.withColumn("cell", F.explode("cells")).drop("cells")

    tiled_vectors, n_tiles = _assign_tiles(
        queries,
        candidates,
        block_queries,
        min(block_candidates, 2 * n_candidates // n_blocks + 1),
    )
    n_partitions = max(
        min(n_tiles, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    partition_id = (F.col("tile") % n_partitions).cast("int")
    tiles = tiled_vectors.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("tile", "is_query")
    search = partial(_search_tiles, k=k, exclude_own_id=exclude_own_id)
    tile_results = tiles.mapInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_results = top_n_per_group(
        tile_results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    overflow_error = F.raise_error(
        F.format_string(
            "the score of %d for query %d exceeds 64 bits", "vec_id", "query_id"
        )
    )
    score = F.when(F.abs("score") < _OVERFLOW_SENTINEL, F.col("score")).otherwise(
        overflow_error
    )
    return top_results.select("query_id", "rank", "vec_id", score.alias("score"))


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from ``sample`` by farthest-first traversal, using the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


class Cells(NamedTuple):
    """The minimum and maximum distance from each cell's candidates to each pivot. The first pivot is the origin."""

    numbers: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def of(cls, candidates: DataFrame) -> "Cells":
        """Collect each cell's distance ranges to the driver. There are at most as many cells as pivots."""
        grouped = candidates.select("cell", F.posexplode("distances")).groupBy(
            "cell", "pos"
        )
        rows = np.array(
            sorted(grouped.agg(F.min("col"), F.max("col")).collect())
        ).reshape(-1, 4)
        cell_ids = np.unique(rows[:, 0]).astype(np.int64)
        return cls(
            cell_ids,
            *rows[:, 2:].T.reshape(
                2, len(cell_ids), int(rows[:, 1].max(initial=0)) + 1
            ),
        )

    def route(self, queries: DataFrame, sample: np.ndarray, k: int) -> DataFrame:
        """Add ``floor``, a score threshold that ``k`` sample vectors reach, and the ``cells`` that may reach it."""

        @F.arrow_udf("floor double, cells array<bigint>")
        def route_queries(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch[0]), _QUERIES_PER_PRODUCT):
                    vectors, distances = (
                        to_padded_matrix(column[start : start + _QUERIES_PER_PRODUCT])
                        for column in batch
                    )
                    thresholds = _score_lower_bounds(vectors.astype(float), sample, k)
                    should_probe = (
                        self._score_bounds(distances.astype(float))
                        >= thresholds[:, None]
                    )
                    cells = to_list_array(
                        self.numbers[should_probe.nonzero()[1]],
                        sizes_to_offsets(should_probe.sum(axis=1)),
                    )
                    yield pa.StructArray.from_arrays(
                        [thresholds, cells], ["floor", "cells"]
                    )

        return queries.withColumn("route", route_queries("vector", "distances")).select(
            *queries.columns, "route.*"
        )

    def _score_bounds(self, distances: np.ndarray) -> np.ndarray:
        min_distance = np.maximum(
            self.nearest - distances[:, None], distances[:, None] - self.farthest
        ).max(axis=2)
        squared_norm_sum = self.farthest[:, 0] ** 2 + distances[:, :1] ** 2
        return _score_upper_bound(
            squared_norm_sum, min_distance, distances.max(axis=1, keepdims=True)
        )


def _score_lower_bounds(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    if len(sample) < k:
        return np.full(len(queries), -np.inf)
    width = min(queries.shape[1], sample.shape[1])
    rounding_margin = _ROUNDING_TOLERANCE * np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(sample, axis=1)
    )
    return np.partition(queries[:, :width] @ sample[:, :width].T - rounding_margin, -k)[
        :, -k
    ]


def _score_upper_bound(
    squared_norm_sum: np.ndarray,
    min_distance: np.ndarray,
    max_pivot_distance: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product of two vectors that are at least ``min_distance`` apart."""
    min_distance = np.maximum(
        min_distance - _ROUNDING_TOLERANCE * (min_distance + max_pivot_distance), 0
    )
    return ((1 + _ROUNDING_TOLERANCE) * squared_norm_sum - min_distance**2) / 2


class PivotTable(NamedTuple):
    """A block of vectors with their squared norms and one row of ``distances`` per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    def score_bounds(self, squared_norm: float, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score, given a query's squared norm and pivot distances."""
        differences = self.distances - distances[:, None]
        min_distance = np.abs(differences, out=differences).max(axis=0).astype(float)
        return _score_upper_bound(
            self.squares + squared_norm, min_distance, distances.max()
        )

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        threshold: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores and the number of vectors scored.

        Results are only guaranteed to be complete for scores at or above ``threshold``.
        """
        squared_norm = np.square(query, dtype=float).sum()
        bounds = self.score_bounds(squared_norm, distances)
        order = _approx_argsort_desc(bounds)
        bounds = bounds[order]
        ids = scores = np.empty(0, np.int64)
        n_scored = 0
        while n_scored < len(order) and bounds[n_scored:].max() >= (
            threshold if len(scores) < k else max(threshold, scores[-1])
        ):
            batch_indices = order[n_scored : 2 * n_scored + k]
            batch_scores = (self.vectors.take(batch_indices, axis=0) @ query).astype(
                np.int64
            )
            if query.dtype == np.int64:
                for i in np.flatnonzero(
                    self.squares[batch_indices] * squared_norm >= 2.0**124
                ):
                    batch_scores[i] = _overflow_safe_dot(
                        self.vectors[batch_indices[i]], query
                    )
            eligible = (
                np.flatnonzero(batch_scores >= scores[-1])
                if len(scores) == k
                else slice(None)
            )
            ids = np.append(ids, self.ids[batch_indices[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            n_scored = n_scored + len(batch_indices)
        return ids, scores, n_scored


def _overflow_safe_dot(left: np.ndarray, right: np.ndarray) -> int:
    """Compute an inner product whose terms may overflow 64 bits.

    Returns the exact value where possible, otherwise ``_OVERFLOW_SENTINEL`` with the sign the result could have.
    """
    pairs = list(zip(left.tolist(), right.tolist()))
    if saturated_terms := [
        a * b for a, b in pairs if a * b and max(abs(a), abs(b)) >= _OVERFLOW_SENTINEL
    ]:
        return _OVERFLOW_SENTINEL if max(saturated_terms) > 0 else -_OVERFLOW_SENTINEL
    return max(
        -_OVERFLOW_SENTINEL, min(sum(a * b for a, b in pairs), _OVERFLOW_SENTINEL)
    )


def _approx_argsort_desc(bounds: np.ndarray) -> np.ndarray:
    """Argsort ``bounds`` in descending order, quantized to 16 bits of their range to allow a linear-time radix sort."""
    gaps_to_max = bounds.max(initial=-np.inf) - bounds
    return np.argsort(
        (gaps_to_max * (0xFFFF / gaps_to_max.max(initial=1))).astype(np.uint16),
        kind="stable",
    )


def choose_exact_dtype(max_squared_norm: float) -> type:
    """Return the fastest dtype in which inner products are exact. No partial sum exceeds ``max_squared_norm``."""
    return (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**53 else np.int64
    )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = deduplicate_by_id(rows, id_column, vector_column).select(
        column_named(id_column).cast("bigint").alias("id"),
        column_named(vector_column).alias("vector"),
    )
    if not vectors.schema["vector"].dataType.simpleString().endswith("int>"):
        raise ValueError(f"{vector_column} must hold whole numbers; quantize it first")
    return vectors.filter(F.forall("vector", F.isnotnull)).withColumn(
        "vector", F.col("vector").cast("array<bigint>")
    )


def _compute_pivot_distances(vector: Column, pivots: np.ndarray) -> Column:
    @F.arrow_udf("array<float>")
    def pivot_distances(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors, pivots.shape[1])
        padded_pivots = np.pad(pivots, [(0, 0), (0, matrix.shape[1] - pivots.shape[1])])
        distances = [np.linalg.norm(matrix - pivot, axis=1) for pivot in padded_pivots]
        return to_list_array(np.column_stack(distances).astype(np.float32))

    return pivot_distances(vector)


def _assign_tiles(
    queries: DataFrame, candidates: DataFrame, *block_sizes: int
) -> tuple[DataFrame, int]:
    """Replicate queries and candidates to each ``tile`` they belong to; return their union and the tile count."""
    cell_counts = [
        dict(rows.groupBy("cell").count().collect()) for rows in (queries, candidates)
    ]
    grids, n_tiles = [], 0
    for cell in sorted(cell_counts[0]):
        n_rows, n_columns = (
            math.ceil(counts[cell] / size)
            for counts, size in zip(cell_counts, block_sizes)
        )
        grids.append((cell, n_rows, n_columns, n_tiles))
        n_tiles += n_rows * n_columns
    grids = F.broadcast(
        create_small_df(
            queries.sparkSession,
            grids,
            "cell long, n_rows long, n_columns long, first long",
        )
    )

    def replicate_to_tiles(
        rows: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucketed = rows.join(grids, "cell").withColumn(
            hash_axis, F.pmod(F.xxhash64("id"), f"n_{hash_axis}s")
        )
        replicated = bucketed.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_axis}s") - 1)),
        )
        tile = F.col("first") + F.col("row") * F.col("n_columns") + F.col("column")
        return replicated.select(
            *rows.columns, tile.alias("tile"), F.lit(rows is queries).alias("is_query")
        ).drop("cell")

    tiled_vectors = replicate_to_tiles(queries, "row", "column").unionByName(
        replicate_to_tiles(candidates, "column", "row"), allowMissingColumns=True
    )
    return tiled_vectors, n_tiles


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, exclude_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, ["tile"]):
        ids = tile["id"].to_numpy()
        vectors = to_padded_matrix(tile["vector"])
        distances = to_padded_matrix(tile["distances"])
        n_candidates = tile["is_query"].false_count
        thresholds = tile["floor"].to_numpy(zero_copy_only=False)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors, dtype=float)
        vectors = vectors.astype(choose_exact_dtype(squared_norms.max()))
        table = PivotTable(
            ids[:n_candidates],
            vectors[:n_candidates],
            squared_norms[:n_candidates],
            np.ascontiguousarray(distances[:n_candidates].T),
        )
        results = [np.empty((3, 0), np.int64)]
        for row in range(n_candidates, len(tile)):
            match_ids, scores, _ = table.search(
                vectors[row], distances[row], k + exclude_own_id, thresholds[row]
            )
            matches = np.stack([np.full_like(match_ids, ids[row]), match_ids, scores])
            results.append(
                (matches[:, match_ids != ids[row]] if exclude_own_id else matches)[
                    :, :k
                ]
            )
        yield pa.record_batch(
            list(np.hstack(results)), names=["query_id", "vec_id", "score"]
        )
