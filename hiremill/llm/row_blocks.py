"""A mean-centred matrix stored in row blocks, with the products needed for Lanczos bidiagonalisation.

The blocks are written to shared storage once, so losing an executor only reruns its active tasks. Each step
is a single pass over the blocks with no shuffle or write. The left vectors would soon outgrow the table, so
they are never stored: each task recomputes its slice of them from the coefficients of each earlier
``LanczosStep``. Tasks emit only partial sums, with one entry per column and per left vector.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value, temporary_table
from hiremill.llm.tasks import to_list_array, to_padded_matrix

register_pickle_by_value(__name__)

# Spark reads thousands of table rows per batch, so each block must be small.
ENTRIES_PER_BLOCK = 1 << 13
# Number of blocks multiplied at once, sized to fit in a core's CPU cache.
_BLOCKS_PER_CHUNK = 8
_VECTORS_PER_PANEL = 16
_BLOCK_SCHEMA = "n_rows int, entries binary, square double"


class LanczosStep(NamedTuple):
    """Coefficients that define a left vector: ``(X @ right - beta * lefts[-1] - overlaps @ lefts) / alpha``."""

    right: np.ndarray
    beta: float
    overlaps: np.ndarray
    alpha: float


class CentredRowMatrix:
    """A ``lanczos.TallMatrix`` built from the ``vector`` column with ``mean`` subtracted.

    The input must have at least one row. Closing the matrix drops its temporary table.
    """

    def __init__(
        self,
        vectors: DataFrame,
        mean: np.ndarray,
        block_entries: int = ENTRIES_PER_BLOCK,
    ):
        self.mean, self.width = mean, len(mean)
        self.steps: list[LanczosStep] = []
        self._table = ExitStack()
        observation = Observation()
        split_blocks = partial(
            _split_into_blocks, mean=mean, n_rows=max(block_entries // len(mean), 1)
        )
        blocks = vectors.mapInArrow(split_blocks, _BLOCK_SCHEMA).observe(
            observation, F.sum("square").alias("square")
        )
        self.blocks = self._table.enter_context(temporary_table(blocks.drop("square")))
        self.norm = math.sqrt(observation.get["square"])

    def close(self) -> None:
        self._table.close()

    def restart(self) -> None:
        self.steps = []

    def step(self, right: np.ndarray, beta: float) -> tuple[float, np.ndarray]:
        pending_step = LanczosStep(right, beta, np.zeros(len(self.steps)), 1.0)
        multiply = partial(
            _compute_partial_products, mean=self.mean, steps=[*self.steps, pending_step]
        )
        sums = _total(self.blocks.mapInArrow(multiply, "sums array<double>"))
        product, overlaps, (squared_norm,) = np.split(sums, [self.width, -1])
        self.steps.append(
            LanczosStep(
                right,
                beta,
                overlaps,
                math.sqrt(max(squared_norm - overlaps @ overlaps, 0)),
            )
        )
        # The overlaps' contribution to the product lies in the span of the earlier right vectors,
        # so reorthogonalising against those removes it.
        return self.steps[-1].alpha, product


def iter_centred_rows(
    batches: Iterable[pa.RecordBatch], mean: np.ndarray
) -> Iterator[np.ndarray]:
    """Decode stored blocks and yield their mean-centred rows, a few blocks at a time."""
    blocks = (
        np.frombuffer(
            entries.as_buffer(),
            f"f{entries.as_buffer().size // n_rows.as_py() // len(mean)}",
        )
        for batch in batches
        for n_rows, entries in zip(*batch.columns)
    )
    for chunk in batched(blocks, _BLOCKS_PER_CHUNK):
        yield np.concatenate(chunk).reshape(-1, len(mean)) - mean


def compute_left_vectors(rows: np.ndarray, steps: Sequence[LanczosStep]) -> np.ndarray:
    """Compute the slice of each step's left vector that corresponds to ``rows``.

    The overlaps also correct for rounding error, so every pass should round identically. The right vectors
    are therefore multiplied in fixed-shape panels, regardless of the number of steps so far.
    """
    right_vectors = np.pad(
        [step.right for step in steps], [(0, -len(steps) % _VECTORS_PER_PANEL), (0, 0)]
    )
    left_vectors = (
        right_vectors.reshape(-1, _VECTORS_PER_PANEL, rows.shape[1]) @ rows.T
    ).reshape(-1, len(rows))[: len(steps)]
    for i, (left, step) in enumerate(zip(left_vectors, steps)):
        if i:
            left -= step.beta * left_vectors[i - 1]
            left -= step.overlaps @ left_vectors[:i]
        left /= step.alpha
    return left_vectors


def _total(partial_sums: DataFrame) -> np.ndarray:
    """Sum the per-task ``sums`` arrays element-wise, accumulating them as tasks finish."""
    observation = Observation()
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    partial_sums.observe(observation, total.alias("total")).write.format("noop").mode(
        "append"
    ).save()
    return np.array(observation.get["total"])


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into binary blocks. They are stored uncentred, because most then fit in float32 without loss."""
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            rows = to_padded_matrix(batch["vector"][start : start + n_rows], len(mean))
            with np.errstate(over="ignore"):
                rows_float32, squared_norm = (
                    rows.astype(np.float32),
                    np.square(rows - mean).sum(),
                )
            entries = (
                rows_float32 if np.array_equal(rows_float32, rows) else rows
            ).tobytes()
            yield pa.record_batch(
                {
                    "n_rows": np.int32([len(rows)]),
                    "entries": [entries],
                    "square": [squared_norm],
                }
            )


def _compute_partial_products(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray, steps: Sequence[LanczosStep]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of the latest left vector's products with X and with all left vectors."""
    sums = np.zeros(len(mean) + len(steps))
    for rows in iter_centred_rows(batches, mean):
        left_vectors = compute_left_vectors(rows, steps)
        sums += np.append(left_vectors[-1] @ rows, left_vectors @ left_vectors[-1])
    yield pa.record_batch({"sums": to_list_array(sums[None])})
