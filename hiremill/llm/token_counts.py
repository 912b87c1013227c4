"""Token counting for a unigram vocabulary, using a Viterbi search that never materialises the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word in one pass. At each position the search
keeps only the best score so far and the number of pieces on that path, so no backtracking is needed.
The job is a scan with no shuffle, and each worker caches its counts per word.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value
from hiremill.llm.inputs import sanitize_text
from hiremill.llm.tasks import cache_per_worker, sum_segments, iter_text_chunks
from hiremill.llm.words import WordCache, index_words

register_pickle_by_value(__name__)

# SentencePiece's whitespace marker, and the penalty for an unknown character relative to the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    text_column: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add a column with the number of tokens in the highest-scoring segmentation of each full text.

    Pieces, scores and text normalisation come from the SentencePiece model at ``model_path``, which
    only needs to exist on the driver. Unigram tokenizer rules apply: scores are summed in double
    precision, and ties go to the path with the longest final piece. An out-of-vocabulary character counts
    as one token per UTF-8 byte if the model has byte fallback; otherwise a run of them is one token.
    A BPE model is also treated as a unigram vocabulary, so counts may differ from its own encoder's.

    Null and empty texts have 0 tokens. All rows, including duplicates, are counted and keep their other
    columns; an existing ``output`` column is replaced. Empty input returns an empty DataFrame.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, UnigramTokenCounter, Path(model_path).read_bytes()
    )

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(get_counter().count(texts)) for texts in iter_text_chunks(batches)
        )

    return docs.withColumn(output, token_count(sanitize_text(text_column)))


class UnigramTokenCounter:
    """Per-worker token counter backed by an automaton over the pieces of a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_ids = range(self.model.get_piece_size())
        special_checks = (
            self.model.is_unknown,
            self.model.is_control,
            self.model.is_byte,
            self.model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = dict(
            zip(self.model.id_to_piece(normal_ids), self.model.get_score(normal_ids))
        )
        self.byte_fallback = any(map(self.model.is_byte, piece_ids))
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.spans_words = any(map(re.compile(f" |[^{SPACE}]{SPACE}").search, scores))
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.counts = WordCache(
            lambda words: pa.array(map(self._count_word, words), pa.int32())
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = [self.model.normalize(text) for text in texts.to_pylist()]
        if self.spans_words:
            return np.array(list(map(self._count_word, normalized)), np.int64)
        # Every segmentation has a token boundary before each run of spaces, so words can be counted independently.
        delimited = pc.replace_substring(
            pa.array(normalized, pa.large_string()), SPACE, f" {SPACE}"
        )
        words = index_words(
            pc.split_pattern(pc.replace_substring(delimited, f"{SPACE} ", SPACE), " ")
        )
        return sum_segments(
            self.counts(words.distinct).to_numpy()[words.codes], words.bounds
        )

    def _count_word(self, word: str) -> int:
        """Return the number of tokens on the Viterbi path for ``word``.

        Matches arrive ordered by end position, longest first, and only a strictly higher score replaces a path.
        """
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        matches = self.pieces.iter(word)
        match = next(matches, None)
        for end, character in enumerate(word):
            best_score, count, length = -np.inf, 0, 0
            while match and match[0] == end:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = length != 1 and scores[-1] + self.unknown_score > best_score
            if is_unknown:
                best_score = scores[-1] + self.unknown_score
                count = counts[-1] + (
                    len(character.encode())
                    if self.byte_fallback
                    else not prev_is_unknown
                )
            scores.append(best_score)
            counts.append(count)
            prev_is_unknown = is_unknown
        return counts[-1]
