"""Helpers for Arrow code that runs inside Spark tasks, mostly to keep memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from hiremill.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of text a task processes at a time. Intermediate arrays use 10 to 20 times as much memory.
CHUNK_BYTES = 2 << 20


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Return a getter for use in tasks that lazily computes ``build(source)`` once per Python worker.

    ``source`` (a vocabulary, for example) is broadcast, so its size must not depend on the data.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in all ``keys``."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return (
        np.flatnonzero(np.concatenate([[True], key_changed, [True]]))
        if len(keys[0])
        else np.zeros(1, np.int64)
    )


def iter_chunks(
    rows: pa.Array | pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator:
    """Yield consecutive slices of ``rows`` whose ``sizes`` sum to roughly ``limit``. Rows are never split."""
    starts = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    for start, stop in pairwise(find_run_offsets(starts // limit)):
        yield rows[start:stop]


def iter_text_chunks(
    batches: Iterable[pa.Array | pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator:
    """Split text arrays, or record batches with a ``text`` column, into chunks of roughly ``limit`` bytes."""
    for rows in _release_memory_between_batches(batches):
        yield from iter_chunks(
            rows,
            pc.binary_length(rows if isinstance(rows, pa.Array) else rows["text"]),
            limit,
        )


def _release_memory_between_batches(batches: Iterable) -> Iterator:
    """Release unused memory after each batch. Workers outlive their tasks and would otherwise stay at peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The partition must be sorted by the integer columns ``keys``."""
    group_slices, current_key = [], None
    for batch in _release_memory_between_batches(batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(find_run_offsets(*key_columns)):
            key = [column[start] for column in key_columns]
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:stop])
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def to_python_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_padded_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to the longest list or ``width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    width = lengths.max(initial=width)
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``, or from the rows of a matrix if omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary_array(
    blobs: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and element offsets of a string or binary array. Inverse of ``to_binary_array``."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, blobs.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
