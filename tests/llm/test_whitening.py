import math
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.llm.lanczos import compute_truncated_svd
from hiremill.llm.queries import whitened_embeddings
from hiremill.llm.row_blocks import (
    CentredRowMatrix,
    iter_centred_rows,
    compute_left_vectors,
)
from hiremill.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import VECTOR_SCHEMA, create_df, collect_sorted_tuples
from tests.support import file_traffic


class LocalMatrix:
    """In-memory ``TallMatrix`` for testing the Lanczos recurrence against many different spectra."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.width = rows.shape[1]
        self.norm = np.linalg.norm(rows)
        self.n_steps = 0

    def restart(self):
        self.lefts = np.empty((0, len(self.rows)))

    def step(self, right_vector, beta):
        self.n_steps += 1
        left_vector = self.rows @ right_vector - (beta * self.lefts[-1] if beta else 0)
        left_vector -= self.lefts @ left_vector @ self.lefts
        alpha = np.linalg.norm(left_vector)
        self.lefts = np.vstack([self.lefts, left_vector / (alpha or 1)])
        return alpha, left_vector @ self.rows


def make_matrix_with_spectrum(singular_values, n_rows: int = 400) -> np.ndarray:
    """Build a mean-centred matrix with the given singular values and random singular vectors."""
    rng = np.random.default_rng(len(singular_values))
    noise = rng.normal(size=(n_rows, len(singular_values)))
    left_vectors = np.linalg.qr(noise - noise.mean(axis=0))[0]
    right_vectors = np.linalg.qr(noise[: len(singular_values)])[0]
    return left_vectors * singular_values @ right_vectors


def create_vectors_df(spark, rows: np.ndarray):
    return create_df(spark, enumerate(rows.tolist()), VECTOR_SCHEMA)


def assert_eigenvectors(model, rows: np.ndarray, n_components: int):
    covariance = np.cov(rows.T, bias=True)
    variances = np.linalg.eigvalsh(covariance)[::-1][:n_components]
    np.testing.assert_allclose(model.deviations**2, variances, rtol=1e-9)
    np.testing.assert_allclose(
        model.explained, variances / covariance.trace(), rtol=1e-9
    )
    np.testing.assert_allclose(
        model.components @ model.components.T, np.eye(n_components), atol=1e-12
    )
    residuals = model.components @ covariance - variances[:, None] * model.components
    assert np.abs(residuals).max() < 1e-11 * variances[0]


def compute_expected_rows(
    embeddings: list[tuple],
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the query's exact integer columns, plus ``whitened`` and ``explained`` from a dense eigendecomposition."""
    ids, quantized = zip(
        *(
            (vec_id, [math.floor(1024 * c) + 100_000 for c in vector])
            for vec_id, vector in embeddings
        )
    )
    column_sums = [sum(column) for column in zip(*quantized)]
    centred = np.array(quantized) - np.mean(quantized, axis=0)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(ids))
    )
    n_components = min(8, len(variances))
    exact_rows = [
        (
            vec_id,
            component + 1,
            len(ids),
            sum((len(ids) * x - total) ** 2 for x, total in zip(vector, column_sums)),
        )
        for vec_id, vector in zip(ids, quantized)
        for component in range(n_components)
    ]
    return (
        exact_rows,
        centred @ eigenvectors[:, :n_components] / np.sqrt(variances[:n_components]),
        variances[:n_components] / variances.sum(),
    )


def assert_query_equals_brute_force(spark, data_dir, embeddings):
    exact_rows, whitened, explained = compute_expected_rows(embeddings)
    result = (
        whitened_embeddings(spark, str(data_dir))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    assert (
        collect_sorted_tuples(result, "vec_id", "component", "n", "deviation")
        == exact_rows
    )
    actual = result["whitened"].to_numpy().reshape(whitened.shape)
    np.testing.assert_allclose(
        actual * np.sign((actual * whitened).sum(axis=0)), whitened, atol=1e-10
    )
    np.testing.assert_allclose(
        result["explained"].to_numpy(), np.tile(explained, len(whitened)), rtol=1e-12
    )
    (error,) = result["identity_error"].unique().to_pylist()
    assert error < 1e-12


def test_sample_data_matches_dense_eigendecomposition(spark, data_root):
    data_dir = data_root / "sf0.01"
    embeddings = collect_sorted_tuples(
        pq.read_table(data_dir / "embeddings.parquet"), "vec_id", "embedding"
    )
    assert_query_equals_brute_force(spark, data_dir, embeddings)


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(2, 1, 40),
        0.5 ** np.arange(40),
        np.ones(12),
        np.append([9, 9, 9, 7, 7], 0.8 ** np.arange(195)),
        np.append(np.linspace(2, 1, 39), 0),
        np.append([3, 2, 1], np.zeros(30)),
        np.append(1e7, np.linspace(2, 1, 20)),
    ],
    ids=[
        "flat",
        "steep",
        "all tied",
        "some tied",
        "one null direction",
        "rank three",
        "one outlier",
    ],
)
def test_lanczos_finds_top_singular_values_with_multiplicity(values):
    rows = make_matrix_with_spectrum(values)
    svd = compute_truncated_svd(LocalMatrix(rows), 8)
    np.testing.assert_allclose(svd.values, values[values > 0][:8], rtol=1e-8)
    np.testing.assert_allclose(
        svd.vectors @ svd.vectors.T, np.eye(len(svd.values)), atol=1e-13
    )
    left_vectors = rows @ svd.vectors.T / svd.values
    np.testing.assert_allclose(
        left_vectors.T @ left_vectors, np.eye(len(svd.values)), atol=1e-7
    )


def test_lanczos_converges_early_when_top_singular_values_dominate():
    matrix = LocalMatrix(make_matrix_with_spectrum(1 / np.arange(1, 385), n_rows=800))
    compute_truncated_svd(matrix, 8)
    assert matrix.n_steps < 60


def test_many_blocks_with_tied_singular_values_and_duplicate_rows(strained):
    rows = (
        np.vstack([make_matrix_with_spectrum([50, 30, 30, 8, 2]), np.zeros((200, 5))])
        + 1000.1
    )
    model = fit_whitening(create_vectors_df(strained, rows), 4, block_entries=200)
    assert model.n_vectors == 600
    assert_eigenvectors(model, rows, 4)
    assert identity_error(whiten(create_vectors_df(strained, rows), model), 4) < 1e-9


def test_left_vectors_stay_orthonormal_and_scratch_tables_are_cleaned_up(spark):
    vectors_df = create_vectors_df(
        spark, make_matrix_with_spectrum(0.05 ** np.arange(7))
    ).withColumnRenamed("embedding", "vector")
    scratch_dir = f"{storage.get_checkpoint_root(spark)}/hiremill"
    names_before = storage.list_names(spark, scratch_dir)
    with closing(
        CentredRowMatrix(vectors_df, np.zeros(7), block_entries=700)
    ) as matrix:
        np.testing.assert_allclose(
            compute_truncated_svd(matrix, 7).values, 0.05 ** np.arange(7), rtol=1e-7
        )
        steps = matrix.steps

        def recompute_left_vectors(batches):
            for rows in iter_centred_rows(batches, np.zeros(7)):
                yield pa.record_batch(
                    {"lefts": [compute_left_vectors(rows, steps).tobytes()]}
                )

        blobs = collect_sorted_tuples(
            matrix.blocks.mapInArrow(recompute_left_vectors, "lefts binary")
        )
    left_blocks = [np.frombuffer(blob).reshape(7, -1) for (blob,) in blobs]
    finalized_vectors = np.hstack(left_blocks)[:-1]
    assert (
        len(left_blocks) >= 4
        and np.abs(finalized_vectors @ finalized_vectors.T - np.eye(6)).max() < 1e-14
    )
    assert storage.list_names(spark, scratch_dir) == names_before


def test_rows_are_written_once_regardless_of_step_count(spark):
    rows = make_matrix_with_spectrum(np.linspace(2, 1, 12), n_rows=5_000)
    with file_traffic(spark) as io_stats:
        model = fit_whitening(create_vectors_df(spark, rows), 8, block_entries=600)
    assert_eigenvectors(model, rows, 8)
    assert rows.nbytes / 2 < io_stats["written"] < 1.2 * rows.nbytes


def test_edge_case_rows(spark):
    valid_vectors = [
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0],
        [-4.0],
        [],
        [0.5, 0.0, 9.0],
        [2.0, -7.0, 1.0],
    ]
    invalid_vectors = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [math.inf]]
    vectors_df = create_df(
        spark,
        zip([0, 0, None, *range(7)], valid_vectors + invalid_vectors),
        VECTOR_SCHEMA,
    )
    name_conflict_df = vectors_df.withColumns(
        {name: F.lit("old") for name in ("vector", "whitened", "block", "a.b")}
    )
    model = fit_whitening(name_conflict_df, 8)
    assert_eigenvectors(
        model, np.array([row + [0.0] * (3 - len(row)) for row in valid_vectors]), 3
    )
    whitened_df = whiten(name_conflict_df, model)
    assert (
        whitened_df.columns == name_conflict_df.columns
        and identity_error(whitened_df, 3) < 1e-12
    )
    assert collect_sorted_tuples(
        whitened_df.groupBy(F.array_size("whitened")).count()
    ) == [(None, 4), (3, 6)]


@pytest.mark.parametrize(
    ("rows", "n_components"),
    [
        ([], 0),
        ([None], 0),
        ([[]], 0),
        ([[1.0, 2.0]], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[1.0, 2.0], [3.0, 6.0]], 1),
    ],
)
def test_zero_variance_directions_produce_no_components(spark, rows, n_components):
    vectors_df = create_df(spark, enumerate(rows), VECTOR_SCHEMA)
    model = fit_whitening(vectors_df, 8)
    whitened_df = whiten(vectors_df, model)
    assert len(model.components) == len(model.explained) == n_components
    assert [
        size
        for (size,) in collect_sorted_tuples(
            whitened_df.select(F.array_size("whitened"))
        )
    ] == [None if row is None else n_components for row in rows]
    assert identity_error(whitened_df, n_components) < 1e-12


def test_query_drops_invalid_vectors_and_handles_empty_table(spark, tmp_path):
    valid_rows = list(enumerate(np.random.default_rng(1).normal(size=(9, 3)).tolist()))
    ids, vectors = zip(
        *valid_rows, (20, None), (21, [0.0, None, 1.0]), (22, [0.0, math.nan, 1.0])
    )
    table = pa.table({"vec_id": ids, "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_query_equals_brute_force(spark, tmp_path, valid_rows)
    pq.write_table(table[:0], tmp_path / "embeddings.parquet")
    assert collect_sorted_tuples(whitened_embeddings(spark, str(tmp_path))) == []
