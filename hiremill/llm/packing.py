"""Pack documents into training sequences, placing similar documents next to each other.

Each document's bag of tokens is randomly projected to a few dimensions, and the direction of that vector
is mapped to a Hilbert curve key. Documents are concatenated in key order and split into sequences, so only
the last sequence needs padding.

The corpus is tokenised once into a temporary table, and the tokens are shuffled once. Range-partitioning only
the keys and lengths gives balanced curve segments (the ``stretch`` column) and the token offset of each, so
every task knows where its first sequence starts. The id is part of the sort key, so identical documents can
spread over several segments and the result does not depend on the segment boundaries.
"""

import os
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hiremill.execution import materialize_as_table, register_pickle_by_value
from hiremill.llm.hilbert import compute_hilbert_keys
from hiremill.llm.inputs import select_id_and_text, deduplicate_by_id
from hiremill.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    cache_per_worker,
    positions_within_segments,
    iter_chunks,
    find_run_offsets,
    iter_text_chunks,
)
from hiremill.llm.words import WordCache, index_words, concat_token_ids

register_pickle_by_value(__name__)

# The curve is split into one segment per shuffle partition, unless segments would have fewer tokens than this.
TOKENS_PER_SEGMENT = 1 << 20
_RANGES_PER_TASK = 8
_KEY_BITS = 60
_TEXTS_PER_CALL = 2048
_SPLIT_CHUNK_BYTES = 2 << 20
_TOKENIZED_SCHEMA = "key bigint, doc_id bigint, n_tokens bigint, ids binary"
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    by_word: bool = False,
    dimensions: int = 6,
    stretch_tokens: int = TOKENS_PER_SEGMENT,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document's token ids, followed by ``end_id``, into sequences of ``sequence_length``.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (consecutive from 0), ``offset`` in that sequence, and ``ids`` as
    little-endian 32-bit integers. ``tokenizer_path`` points to a ``tokenizers`` library file. If that
    tokenizer discards whitespace, set ``by_word`` to get the same ids while encoding each word only once.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed.
    Ties on the key are broken by id. Rows with a null id are dropped, rows are deduplicated by id, keeping
    the maximum text, and other columns are ignored. Empty input returns an empty result.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive and dimensions from 2 to {_KEY_BITS}"
        )
    texts = select_id_and_text(
        deduplicate_by_id(docs, id_column, text_column), id_column, text_column
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    build_encoder = partial(
        _Encoder,
        end_id=end_id,
        by_word=by_word,
        shape=(dimensions, vocab_size),
        seed=seed,
    )
    encoder = cache_per_worker(docs.sparkSession, build_encoder, tokenizer_json)

    token_dtype = np.min_scalar_type(vocab_size - 1)
    tokenized = materialize_as_table(
        texts.mapInArrow(
            partial(_tokenize, encoder=encoder, dtype=token_dtype), _TOKENIZED_SCHEMA
        )
    )
    lower_bounds, segment_sizes = _plan_segments(tokenized.drop("ids"), stretch_tokens)
    lower_bounds, token_offsets = map(
        docs.sparkSession.sparkContext.broadcast,
        (lower_bounds, sizes_to_offsets(segment_sizes)),
    )

    segmented = tokenized.mapInArrow(
        partial(_assign_segments, firsts=lower_bounds),
        f"{_TOKENIZED_SCHEMA}, stretch int",
    )
    sorted_docs = segmented.repartitionById(
        max(len(segment_sizes), 1), "stretch"
    ).sortWithinPartitions("key", "doc_id")
    split_docs = partial(
        _split_at_sequence_boundaries,
        tokens_before=token_offsets,
        dtype=token_dtype,
        sequence_length=sequence_length,
    )
    return sorted_docs.mapInArrow(split_docs, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate ``pack_documents`` pieces into one row per sequence, with their ``doc_ids``, ``lengths`` and ``ids``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two. Other columns are
    ignored. Empty input returns an empty result.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(
            concatenated_ids,
            (4 * padded_length).cast("int"),
            F.lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )


def _plan_segments(
    doc_lengths: DataFrame, stretch_tokens: int
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return the lower bound (key, id) and the token count of each curve segment.

    Spark balances range partitions by row count, not token count. This creates several ranges per task
    and merges adjacent ones by token count.
    """
    n_tokens = doc_lengths.select(F.zeroifnull(F.sum("n_tokens"))).first()[0]
    n_tasks = min(
        n_tokens // stretch_tokens + 1,
        int(doc_lengths.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    ranges = doc_lengths.repartitionByRange(
        _RANGES_PER_TASK * n_tasks, "key", "doc_id"
    ).groupBy(F.spark_partition_id())
    range_stats = ranges.agg(
        F.min(F.struct("key", "doc_id")).alias("first"),
        F.sum("n_tokens").alias("n_tokens"),
    ).collect()
    range_stats.sort(key=lambda row: row.first)
    token_offsets = sizes_to_offsets([row.n_tokens for row in range_stats])
    split_indices = find_run_offsets(token_offsets[:-1] // (n_tokens // n_tasks + 1))
    return [tuple(range_stats[i].first) for i in split_indices[:-1]], np.diff(
        token_offsets[split_indices]
    )


class _Encoder:
    """Per-worker tokenizer, with a random projection that maps each token id to a low-dimensional vector."""

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int,
        by_word: bool,
        shape: tuple[int, int],
        seed: int,
    ):
        # A Spark task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.words = WordCache(self._encode_each) if by_word else None
        self.projection = np.random.default_rng(seed).integers(
            -127, 128, shape, dtype=np.int8
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        ids = [
            array("i", encoding.ids).tobytes()
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, the offsets of each text within them, and each text's Hilbert key."""
        if self.words:
            words = index_words(pc.ascii_split_whitespace(texts))
            ids, offsets = concat_token_ids(words, self.words(words.distinct))
        else:
            ids, offsets = from_binary_array(
                self._encode_each(texts.to_pylist()), np.int32
            )
        ids = np.insert(ids, offsets[1:], self.end_id)
        offsets = offsets + np.arange(len(offsets))
        return ids, offsets, self._keys(ids, offsets)

    def _keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's Hilbert key, using only integer arithmetic so it is identical on every machine."""
        sums = [
            np.add.reduceat(axis.take(ids), offsets[:-1], dtype=np.int64)
            for axis in self.projection
        ]
        points = np.column_stack(sums)
        bits = min(_KEY_BITS // len(self.projection), 16)
        l1_norms = np.abs(points).sum(axis=1, keepdims=True)
        return compute_hilbert_keys(
            ((points + l1_norms) << bits) // (2 * l1_norms + 1), bits
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], _Encoder], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_chunks(batches):
        ids, offsets, keys = encoder()(docs["text"])
        blobs = to_binary_array(ids.astype(dtype), offsets)
        yield pa.record_batch(
            {
                "key": keys,
                "doc_id": docs["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": blobs,
            }
        )


def _assign_segments(
    batches: Iterator[pa.RecordBatch], firsts: Broadcast
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        sort_keys = zip(docs["key"].to_pylist(), docs["doc_id"].to_pylist())
        yield docs.append_column(
            "stretch",
            pa.array(
                [bisect_right(firsts.value, key) - 1 for key in sort_keys], pa.int32()
            ),
        )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch],
    tokens_before: Broadcast,
    dtype: np.dtype,
    sequence_length: int,
) -> Iterator[pa.RecordBatch]:
    """Split the sorted documents of one segment into pieces at sequence boundaries."""
    global_offset = None
    for docs in (
        docs
        for batch in batches
        for docs in iter_chunks(
            batch, pc.binary_length(batch["ids"]), _SPLIT_CHUNK_BYTES
        )
    ):
        if global_offset is None:
            global_offset = tokens_before.value[docs["stretch"][0].as_py()]
        ids, offsets = from_binary_array(docs["ids"], dtype)
        starts = global_offset + offsets[:-1]
        ends = global_offset + offsets[1:]
        n_pieces = (ends - 1) // sequence_length - starts // sequence_length + 1
        doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
        sequence_ids = starts[
            doc_indices
        ] // sequence_length + positions_within_segments(n_pieces)
        piece_offsets = np.append(
            np.maximum(starts[doc_indices], sequence_ids * sequence_length), ends[-1]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - starts[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": (ends - starts)[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_offsets[:-1] % sequence_length,
                "ids": to_binary_array(
                    ids.astype("<u4"), piece_offsets - global_offset
                ),
            }
        )
        global_offset = ends[-1]
