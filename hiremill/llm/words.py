"""Dictionary encoding of texts, so that expensive computations run once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hiremill.execution import register_pickle_by_value
from hiremill.llm.tasks import to_python_list, sizes_to_offsets, from_binary_array

register_pickle_by_value(__name__)

CACHE_BYTES = 24 << 20


class IndexedWords(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def index_words(word_lists: pa.Array) -> IndexedWords:
    """Dictionary-encode one list of words per text, dropping empty words."""
    words = word_lists.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if not is_non_empty.all():
        words = words.filter(is_non_empty)
        offsets = sizes_to_offsets(is_non_empty)[offsets]
    encoded = words.dictionary_encode()
    return IndexedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def concat_token_ids(
    words: IndexedWords, token_ids_per_word: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and each text's offsets, given the int32 ids of each distinct word."""
    token_ids, word_offsets = from_binary_array(
        token_ids_per_word.take(words.codes), np.int32
    )
    return token_ids, word_offsets[words.bounds]


class WordCache:
    """Cache the result of ``compute`` per word, in two Arrow arrays totalling at most ``max_bytes``.

    When the cache is full, the newest entries are evicted, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self.known = self._entries(pa.array([], pa.string()))

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        distinct_words = distinct_words.cast(pa.string())
        input_indices = pc.index_in(self.known["word"], distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self.known) + np.arange(len(miss_indices))
        self.known = pa.concat_batches(
            [self.known, self._entries(distinct_words.take(miss_indices))]
        )
        values = self.known["value"].take(cache_indices)
        while self.known.nbytes > self.max_bytes:
            self.known = self.known[: len(self.known) * 3 // 4]
        return values

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"word": words, "value": self.compute(to_python_list(words))}
        )
