"""Byte-level BPE encoding and decoding, as DuckDB queries inside each task.

A word starts as one row per byte. A recursive query joins neighbouring tokens to the merge table and
contracts each word's leftmost pair of least rank, until no pair is left to merge. Decoding joins ids to
their bytes and aggregates them in order. Both are scans without a shuffle, in a single-threaded,
in-memory DuckDB that belongs to the worker.
"""

import base64
from array import array
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value
from hiremill.frames import column_named
from hiremill.llm.inputs import sanitize_text
from hiremill.llm.tasks import (
    to_binary_array,
    to_list_array,
    to_python_list,
    from_binary_array,
    cache_per_worker,
    positions_within_segments,
    iter_chunks,
    find_run_offsets,
    iter_text_chunks,
)
from hiremill.llm.words import WordCache, IndexedWords, index_words, concat_token_ids

register_pickle_by_value(__name__)

# The pattern by which the rank files' tokenizers split a text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging takes time quadratic in a word's length, so longer words are merged in overlapping windows.
WINDOW_BYTES = 128
_ROWS_PER_QUERY = 1 << 17

# Tokens are spelt in hexadecimal, since they need not be whole characters.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id AS head, tail.id AS tail, cuts.id AS rank
FROM (SELECT id, spelling, unnest(range(2, length(spelling), 2)) AS cut FROM vocabulary) cuts
JOIN vocabulary head ON head.spelling = cuts.spelling[:cut]
JOIN vocabulary tail ON tail.spelling = cuts.spelling[cut + 1:]
"""

# A row is the token on bytes ``start`` to ``stop`` of a word, with the start and id of the one before it.
# So it knows all about its pair, and a step needs no sorting. The word's least ``choice`` packs the rank,
# start and stop of the new token, which the rows on either side of the vanishing one then take over.
MERGED_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, previous_start, previous_id, settled) AS (
    SELECT word, start, start + 1, id, start - 1, if(start > 0, previous_id, NULL), false FROM single_bytes
    UNION ALL
    SELECT word, start,
           if(start = new_start, new_stop, stop),
           if(start = new_start, new_id, id),
           if(start = new_stop, new_start, previous_start),
           if(start = new_stop, new_id, previous_id),
           new_id IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (choice >> 42)::INT AS new_id, (choice >> 21 & 2097151)::INT AS new_start,
               (choice & 2097151)::INT AS new_stop
        FROM (
            SELECT word, min((rank::BIGINT * 2097152 + previous_start) * 2097152 + stop) AS choice
            FROM tokens JOIN merges ON head = previous_id AND tail = id
            WHERE NOT settled GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND previous_start IS DISTINCT FROM new_start
)
SELECT word, id FROM tokens WHERE settled ORDER BY word, start
"""

DECODED_BYTES_SQL = """
WITH tokens AS (SELECT row, unnest(ids) AS id, generate_subscripts(ids, 1) AS position FROM sequences),
spelt AS (
    SELECT row, count(*) AS n_known, unhex(string_agg(spelling, '' ORDER BY position)) AS bytes
    FROM tokens JOIN vocabulary USING (id) GROUP BY row
)
SELECT CASE WHEN len(ids) = coalesce(n_known, 0) THEN coalesce(bytes, ''::BLOB) END
FROM sequences LEFT JOIN spelt USING (row) ORDER BY row
"""


def encode_texts(
    docs: DataFrame, ranks_path: str, *, text_column: str = "text", output: str = "ids"
) -> DataFrame:
    """Add each whole text's token ids under a ``.tiktoken`` rank file, without special tokens.

    Null and empty texts give no ids, and of pairs with equal rank the leftmost merges first. Every row
    is encoded, repeated or not, and keeps its other columns; one named like ``output`` is replaced.
    An empty table stays empty. Only the submitting machine needs the file.
    """
    encoder = cache_per_worker(docs.sparkSession, Encoder, read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (encoder().encode(texts) for texts in iter_text_chunks(batches))

    return docs.withColumn(output, bpe_encode(sanitize_text(text_column)))


def decode_ids(
    rows: DataFrame,
    ranks_path: str,
    *,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add the bytes that each row's ids stand for; they need not be valid UTF-8.

    No ids give no bytes. A null list, or one with a null or unknown id, gives null. Rows and other
    columns are treated as by ``encode_texts``.
    """
    database = cache_per_worker(
        rows.sparkSession, open_vocabulary, read_ranks(ranks_path)
    )

    @F.arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decode(database(), ids) for batch in batches for ids in _chunk_ids(batch)
        )

    return rows.withColumn(output, bpe_decode(column_named(ids_column)))


def encode_and_decode(
    docs: DataFrame, ranks_path: str, *, text_column: str = "text", output: str = "bpe"
) -> DataFrame:
    """Add a struct of the ``ids`` of ``encode_texts`` and the bytes ``decoded`` from them by ``decode_ids``.

    Chaining those two would keep two Python workers and two databases per task; this needs one.
    """
    encoder = cache_per_worker(docs.sparkSession, Encoder, read_ranks(ranks_path))

    @F.arrow_udf("ids array<int>, decoded binary")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            for ids in _chunk_ids(encoder().encode(texts)):
                yield pa.StructArray.from_arrays(
                    [ids, decode(encoder().database, ids)], ["ids", "decoded"]
                )

    return docs.withColumn(output, bpe_round_trip(sanitize_text(text_column)))


def _chunk_ids(ids: pa.Array) -> Iterator[pa.Array]:
    return iter_chunks(ids, pc.list_value_length(ids), _ROWS_PER_QUERY)


def read_ranks(path: str) -> pa.Table:
    """The ``bytes`` and ``id`` of every token in a rank file. A token's id is also its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks tokens for some single bytes")
    return pa.table({"bytes": list(ranks), "id": pa.array(ranks.values(), pa.int32())})


def open_vocabulary(ranks: pa.Table) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.register("ranks", ranks).execute(
        "CREATE TABLE vocabulary AS SELECT id, hex(bytes) AS spelling FROM ranks"
    )
    return database


def decode(database: duckdb.DuckDBPyConnection, ids: pa.Array) -> pa.Array:
    database.register(
        "sequences", pa.table({"row": np.arange(len(ids), dtype=np.int32), "ids": ids})
    )
    return pa.array(
        [decoded for (decoded,) in database.execute(DECODED_BYTES_SQL).fetchall()],
        pa.binary(),
    )


class Encoder:
    """One worker's merge table, and the ids of the stretches of text that it has seen."""

    def __init__(self, ranks: pa.Table, window_bytes: int = WINDOW_BYTES):
        self.database = open_vocabulary(ranks)
        self.database.execute(MERGE_TABLE_SQL)
        self.ranks = dict(zip(ranks["bytes"].to_pylist(), ranks["id"].to_pylist()))
        self.widths = {rank: len(token) for token, rank in self.ranks.items()}
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.window_bytes = window_bytes
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.stretches = WordCache(self._encode_stretches)

    def encode(self, texts: pa.Array) -> pa.Array:
        stretches = _split_at_spaces(texts)
        return to_list_array(
            *concat_token_ids(stretches, self.stretches(stretches.distinct))
        )

    def _encode_stretches(self, stretches: list[str]) -> pa.Array:
        words = index_words(
            pa.array(list(map(self.split, stretches)), pa.list_(pa.binary()))
        )
        return to_binary_array(
            *concat_token_ids(
                words,
                pa.array(
                    self._encode_words(to_python_list(words.distinct)), pa.binary()
                ),
            )
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """A word that is itself a token is taken as it is, whatever merging would make of it."""
        short = [
            word
            for word in words
            if len(word) <= self.window_bytes and word not in self.ranks
        ]
        long = [word for word in words if len(word) > self.window_bytes]
        windows = {
            word[start : start + self.window_bytes]
            for word in long
            for start in self._windows(word)
        }
        merged = self._merge([*short, *windows])
        merged |= {word: self._stitch(word, merged) for word in long}
        return [
            (
                array("i", [self.ranks[word]]).tobytes()
                if word in self.ranks
                else merged[word]
            )
            for word in words
        ]

    def _windows(self, word: bytes) -> range:
        step = self.window_bytes // 2
        return range(0, len(word) - step, step)

    def _merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Each word's ids. Words of like length share a query, since the longest sets its number of steps."""
        words, merged = sorted(words, key=len), []
        spellings = pa.array(words, pa.binary())
        for some in iter_chunks(
            spellings, pc.binary_length(spellings), _ROWS_PER_QUERY
        ):
            data, bounds = from_binary_array(some, np.uint8)
            word = np.repeat(np.arange(len(some)), np.diff(bounds))
            start = positions_within_segments(np.diff(bounds))
            columns = np.array(
                [word, start, self.byte_ids[data], np.roll(self.byte_ids[data], 1)],
                np.int32,
            )
            self.database.register(
                "single_bytes",
                pa.table(list(columns), ["word", "start", "id", "previous_id"]),
            )
            tokens = self.database.execute(MERGED_WORDS_SQL).fetchnumpy()
            merged += to_python_list(
                to_binary_array(tokens["id"], find_run_offsets(tokens["word"]))
            )
        return dict(zip(words, merged, strict=True))

    def _stitch(self, word: bytes, merged: dict[bytes, bytes]) -> bytes:
        """The ids of a long word, from those of its windows.

        A row of tokens is a word's encoding exactly if every two neighbours are the encoding of their
        own bytes. So two encodings may be spliced at any token that they have in the same place. A
        window without such a token is merged again from one of the last tokens found, and from ever
        earlier ones until that token stands.
        """
        tokens = []
        for start in self._windows(word):
            stop, back = start + self.window_bytes, 1
            while True:
                if word[start:stop] not in merged:
                    merged.update(self._merge([word[start:stop]]))
                ids = array("i", merged[word[start:stop]])
                window = list(
                    zip(accumulate(map(self.widths.get, ids), initial=start), ids)
                )
                shared = (
                    set(window)
                    if start == 0
                    else set(window).intersection(tokens[start - stop :])
                )
                if shared:
                    break
                back *= 2
                start = tokens[max(len(tokens) - back, 0)][0]
            joint = min(shared)
            while tokens and tokens[-1][0] >= joint[0]:
                tokens.pop()
            tokens += window[window.index(joint) :]
        return array("i", (token for _, token in tokens)).tobytes()


def _split_at_spaces(texts: pa.Array) -> IndexedWords:
    """Cut before every space beside a visible ASCII character, where ``SPLIT_PATTERN`` always starts a match.

    Most stretches between such cuts recur, and then need neither the pattern nor the database.
    """
    data, bounds = from_binary_array(texts, np.uint8)
    visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[bounds] = True
    starts_word = (data == 0x20) & (visible[:-2] | visible[2:] & ~is_bound[1:])
    cuts = np.flatnonzero(is_bound | np.append(starts_word, False))
    encoded = to_binary_array(data, cuts).view(pa.string()).dictionary_encode()
    return IndexedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(cuts, bounds)
    )
