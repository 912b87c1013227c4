import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hiremill.llm.embedding_dedup import (
    SKETCH_BITS,
    choose_lsh_params,
    cluster_embeddings,
    find_similar_sketch_rows,
    compute_hamming_tolerance,
)
from hiremill.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    VECTOR_SCHEMA,
    find_connected_components,
    create_df,
    collect_sorted_tuples,
)

COLUMNS = ("vec_id", "component_id", "n_links", "kept")


def brute_force(rows):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return find_connected_components(
        ids.tolist(),
        ids[np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1))].tolist(),
    )


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_sample_data_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_sorted_tuples(
        pq.read_table(data_dir / "embeddings.parquet"), "vec_id", "embedding"
    )
    assert collect_sorted_tuples(
        embedding_duplicates(spark, str(data_dir)), *COLUMNS
    ) == brute_force(rows)


def test_dense_clusters_duplicates_and_chains_match_brute_force(strained):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=32)
    chain = [rng.normal(size=32)]
    for _ in range(40):
        chain.append(make_vector_at_cosine(chain[-1], 0.96, rng))
    cluster = [
        make_vector_at_cosine(centre, rng.uniform(0.95, 0.999), rng)
        * rng.uniform(0.1, 9)
        for _ in range(150)
    ]
    vectors = [*chain, *cluster, *[centre] * 150, *rng.normal(size=(100, 32))]
    rows = [
        (int(vec_id), vector.tolist())
        for vec_id, vector in zip(rng.permutation(1000) - 500, vectors)
    ]
    result = cluster_embeddings(
        create_df(strained, rows, VECTOR_SCHEMA), block_vectors=32, recall=1 - 1e-7
    )
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force(rows)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(4)
    bases = rng.normal(size=(1000, 64))
    neighbours = [
        make_vector_at_cosine(base, 0.95 + (1e-9 if index % 2 else -1e-9), rng)
        for index, base in enumerate(bases)
    ]
    vectors_df = create_df(
        spark,
        [
            (index, vector.tolist())
            for index, vector in enumerate([*bases, *neighbours])
        ],
        VECTOR_SCHEMA,
    )
    n_links = [
        count
        for _, count in collect_sorted_tuples(
            cluster_embeddings(vectors_df), "vec_id", "n_links"
        )
    ]
    assert sum(n_links[0::2]) == 0 and np.mean(n_links[1::2]) >= 0.99


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    parallel_vectors = [[1.0, 1.0], [1e300, 1e300], [1e-300, 1e-300]]
    rows = list(
        enumerate([*invalid_vectors, *parallel_vectors, [1.0, 1.0, 0.0], [-1.0, -1.0]])
    )
    vectors_df = create_df(
        spark, [*rows, rows[12], (13, [0.0, 1.0]), (None, [1.0, 1.0])], VECTOR_SCHEMA
    )
    name_conflict_df = vectors_df.withColumns(
        {name: F.lit("old") for name in ("id", "vector", "kept", "n_links")}
    )
    expected = [
        (index, 12, 2, index == 12) if 12 <= index <= 14 else (index, index, 0, True)
        for index, _ in rows
    ]
    assert (
        collect_sorted_tuples(cluster_embeddings(name_conflict_df), *COLUMNS)
        == expected
    )


def test_candidates_require_similar_sketch_in_paired_block():
    sketches = [[0, 0], [-1, -1], [-1, -2], [3, -(2**63)], [15, 15]]
    same_block = pa.record_batch(
        {"sketch": sketches, "block": [0] * 5, "low": [0] * 5, "high": [0] * 5}
    )
    cross_block = pa.record_batch(
        {"sketch": sketches, "block": [0, 0, 0, 1, 1], "low": [0] * 5, "high": [1] * 5}
    )
    assert find_similar_sketch_rows(same_block, 2).tolist() == [1, 2]
    assert find_similar_sketch_rows(same_block, 3).tolist() == [0, 1, 2, 3]
    assert find_similar_sketch_rows(cross_block, 3).tolist() == [0, 3]
    assert find_similar_sketch_rows(cross_block[:3], 3).tolist() == []


def test_hamming_tolerance_is_minimal_for_false_negative_rate():
    hamming_distances = np.random.default_rng(5).binomial(
        SKETCH_BITS, math.acos(0.95) / math.pi, 10**6
    )
    tolerance = compute_hamming_tolerance(0.95, 0.01)
    assert (
        np.mean(hamming_distances > tolerance)
        <= 0.01
        < np.mean(hamming_distances >= tolerance)
    )


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(cluster_embeddings(create_df(spark, [], VECTOR_SCHEMA)))
        == []
    )


def test_lsh_params_bound_bucket_size_and_meet_recall_at_any_scale():
    for n_vectors in (0, 10**3, 10**6, 10**10):
        n_tables, n_planes = choose_lsh_params(n_vectors, 0.95, 0.999, 256)
        assert n_vectors / 2**n_planes <= 256
        assert (
            1 - (1 - (1 - math.acos(0.95) / math.pi) ** n_planes) ** n_tables >= 0.999
        )
