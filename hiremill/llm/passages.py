"""Represent texts as bags of passages, each with surface features and character bigram features.

The surface features apply to any whitespace-delimited language. The bigram features are relative frequencies
of hashed bigrams, for which the classifier's encoder learns an embedding; they distinguish real words from
gibberish with the same word shape.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hiremill.execution import register_pickle_by_value
from hiremill.llm.tasks import (
    sizes_to_offsets,
    from_binary_array,
    positions_within_segments,
)
from hiremill.llm.words import IndexedWords, index_words

register_pickle_by_value(__name__)

WORDS_PER_PASSAGE = 48

# Each pattern gives one feature: the fraction of a passage's words that match it.
WORD_TYPE_PATTERNS = {
    "plain": r"^\pL[\pL\pM'’-]*[.,;:?!]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}{2}",
    "numeric": r"\pN",
    "only signs": r"^[^\pL\pN]+$",
    "run of signs": r"[^\pL\pM\pN]{2}",
    "ends a sentence": r"[\pL\pM\pN][.?!]$",
    "ends a clause": r"[,;:]$",
    "short": r"^.{1,3}$",
}
N_BIGRAM_BUCKETS = 128
# The five additional features are word length, three repetition rates and passage length.
N_FEATURES = len(WORD_TYPE_PATTERNS) + 5 + N_BIGRAM_BUCKETS
_WORDS_PER_PHRASE = 3


class Bags(NamedTuple):
    """Passage features per text. Text ``i`` has the rows ``features[bounds[i]:bounds[i + 1]]``, always at least one."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.bounds)[indices]
        return Bags(
            self.features[
                np.repeat(self.bounds[indices], sizes)
                + positions_within_segments(sizes)
            ],
            sizes_to_offsets(sizes),
        )


def describe_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``WORDS_PER_PASSAGE`` words and extract their features.

    A text with no words produces one all-zero passage.
    """
    words = index_words(pc.utf8_split_whitespace(texts))
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // WORDS_PER_PASSAGE), 1)
    offsets = sizes_to_offsets(n_passages)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    positions = positions_within_segments(n_words)
    passage_ids = (
        offsets[text_ids] + positions * n_passages[text_ids] // n_words[text_ids]
    )
    lengths = np.bincount(passage_ids, minlength=offsets[-1])

    def mean_per_passage(
        values: np.ndarray, group_ids: np.ndarray = passage_ids
    ) -> np.ndarray:
        return np.bincount(group_ids, values, offsets[-1]) / np.maximum(lengths, 1)

    word_features = [
        pc.match_substring_regex(words.distinct, pattern)
        for pattern in WORD_TYPE_PATTERNS.values()
    ]
    word_features.append(pc.log10(pc.utf8_length(words.distinct)))
    sorted_keys = np.sort(passage_ids << 32 | words.codes)
    features = [
        *(
            mean_per_passage(values.to_numpy(zero_copy_only=False)[words.codes])
            for values in word_features
        ),
        mean_per_passage((words.codes == np.roll(words.codes, 1)) & (positions > 0)),
        mean_per_passage(sorted_keys[1:] == sorted_keys[:-1], sorted_keys[1:] >> 32),
        mean_per_passage(_flag_repeated_phrase_ends(words, text_ids, positions)),
        np.sqrt(lengths / WORDS_PER_PASSAGE),
        _compute_bigram_frequencies(words, passage_ids, offsets[-1]),
    ]
    return Bags(np.column_stack(features).astype(np.float32), offsets)


def _compute_bigram_frequencies(
    words: IndexedWords, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    """Return each passage's hashed byte bigram frequencies, with words lowercased and prefixed by a space."""
    word_bytes, offsets = from_binary_array(
        pc.utf8_lower(words.distinct).take(words.codes), np.uint8
    )
    previous_bytes = np.roll(word_bytes, 1).astype(np.uint16)
    previous_bytes[offsets[:-1]] = ord(" ")
    bigram_to_bucket = np.random.default_rng(0).integers(
        N_BIGRAM_BUCKETS, size=1 << 16, dtype=np.uint8
    )
    flat_indices = np.repeat(passage_ids * N_BIGRAM_BUCKETS, np.diff(offsets))
    flat_indices += bigram_to_bucket[previous_bytes << 8 | word_bytes]
    counts = np.bincount(flat_indices, minlength=n_passages * N_BIGRAM_BUCKETS).reshape(
        n_passages, N_BIGRAM_BUCKETS
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _flag_repeated_phrase_ends(
    words: IndexedWords, text_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that end an n-gram occurring more than once in the same text."""
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(_WORDS_PER_PHRASE, len(words.distinct)), dtype=np.uint64
    )
    ngram_ends = np.flatnonzero(positions >= _WORDS_PER_PHRASE - 1)
    ngram_hashes = text_ids[ngram_ends].astype(np.uint64)
    for lag, word_hashes in enumerate(hashes):
        ngram_hashes += word_hashes[words.codes[ngram_ends - lag]]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[ngram_ends[order[duplicates]]] = is_repeated[
        ngram_ends[order[duplicates + 1]]
    ] = True
    return is_repeated
