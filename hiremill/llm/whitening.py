"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

The components are the right singular vectors of the centred data, computed by Golub-Kahan-Lanczos
bidiagonalisation over all rows without forming a covariance matrix. Applying the model requires no shuffle.
"""

import math
from contextlib import closing
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value
from hiremill.frames import column_named
from hiremill.llm.inputs import is_finite_vector
from hiremill.llm.lanczos import compute_truncated_svd
from hiremill.llm.row_blocks import ENTRIES_PER_BLOCK, CentredRowMatrix
from hiremill.llm.tasks import to_list_array, to_padded_matrix

register_pickle_by_value(__name__)


class WhiteningModel(NamedTuple):
    """Whitening parameters fitted on ``n_vectors`` vectors. All variances are population variances.

    ``components`` holds unit-norm rows, and ``deviations`` their standard deviations in descending order.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance


def fit_whitening(
    embeddings: DataFrame,
    n_components: int,
    *,
    seed: int = 0,
    block_entries: int = ENTRIES_PER_BLOCK,
    vector_column: str = "embedding",
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components on all rows, to double precision.

    The rows are materialized once and scanned at each Lanczos iteration. This takes a few dozen iterations
    if the leading variances are well separated, and up to one per dimension otherwise. Each component's
    largest-magnitude entry is positive. Tied variances yield an arbitrary orthonormal basis of their subspace.

    Vectors that are null or contain a null, NaN or infinite entry are skipped. Shorter vectors are
    zero-padded, duplicates are counted, and no other column is read. Zero-variance directions cannot be
    whitened, so fewer components may be returned: none for empty input or a single vector.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    vectors = embeddings.select(_to_double_array(vector_column).alias("vector")).filter(
        is_finite_vector(F.col("vector"))
    )
    # Prepend 1.0 to each vector so the same aggregation also yields the row count.
    entries = vectors.select(F.posexplode(F.array_prepend("vector", 1.0)))
    n_vectors, *sums = [
        total for _, total in sorted(entries.groupBy("pos").sum("col").collect())
    ] or [0]
    if not sums:
        return WhiteningModel(
            int(n_vectors), np.empty(0), np.empty((0, 0)), np.empty(0), 0.0
        )

    mean = np.array(sums) / n_vectors
    with closing(CentredRowMatrix(vectors, mean, block_entries)) as matrix:
        if not math.isfinite(matrix.norm):
            raise ValueError(
                "the variance of the vectors is too large for double precision"
            )
        singular_values, components = compute_truncated_svd(matrix, n_components, seed)
    # Use a tolerance, since even identical vectors differ from their mean by rounding error.
    has_variance = singular_values / math.sqrt(n_vectors) > 1e-14 * np.linalg.norm(mean)
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    deviations = singular_values[has_variance] / math.sqrt(n_vectors)
    return WhiteningModel(
        int(n_vectors),
        mean,
        (components * signs)[has_variance],
        deviations,
        matrix.norm**2 / n_vectors,
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, *, vector_column: str = "embedding"
) -> DataFrame:
    """Add or replace ``whitened``: the centred vector projected onto each component, divided by its standard deviation.

    The result is null for null or non-finite vectors. Vectors are zero-padded or truncated to the
    model's dimension. All rows and other columns are preserved, and empty input gives empty output.
    """
    mean = model.mean
    projection = model.components.T / model.deviations

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(
            vectors.fill_null(pa.scalar([], vectors.type)), len(mean)
        )[:, : len(mean)]
        return pc.if_else(
            vectors.is_valid(), to_list_array((matrix - mean) @ projection), None
        )

    vector = _to_double_array(vector_column)
    return embeddings.withColumn(
        "whitened", project(F.when(is_finite_vector(vector), vector))
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if undefined."""
    errors = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j))
        for i, j in combinations_with_replacement(range(n_components), 2)
    ]
    return (errors and whitened.select(F.array_max(F.array(*errors))).first()[0]) or 0.0


def _to_double_array(vector_column: str) -> Column:
    return column_named(vector_column).cast("array<double>")
