"""Hash-based deduplication of lines that occur in many documents.

Line hashes are range-partitioned and sorted by hash, descending document id and position, so each task
can stream its partition: the first document for a hash keeps the line and the others drop it. The document
id is part of the range key to avoid skew, so even a line found in a third of the corpus is spread over many
tasks. Global totals for lines that span partitions (at most one per task) are broadcast.

The result for each document is a *keep bitmap*, run-length encoded as ``flips``: the ascending
line numbers at which the bit changes, starting from "keep". ``[2, 5]`` drops lines 2, 3 and 4.
The bitmaps are broadcast if their measured size is small. Otherwise the documents that lose a line are
shuffled for the join, unless the corpus is already bucketed by id.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hiremill.execution import (
    materialize,
    materialize_as_table,
    register_pickle_by_value,
)
from hiremill.frames import column_named, evaluate_once
from hiremill.llm.inputs import (
    select_id_and_text,
    deduplicate_by_id,
    nest_columns,
    unnest_columns,
)
from hiremill.llm.tasks import (
    positions_within_segments,
    find_run_offsets,
    iter_text_chunks,
)

register_pickle_by_value(__name__)

MIN_CHARS, MIN_DOCUMENTS = 40, 5
# Size in bits (8 MB) of the bitset of documents that lose a line. Prime, so evenly spaced ids distribute uniformly.
ID_BITS = (1 << 26) - 5
_BYTES_PER_BITMAP = 64
_HASH_COLUMNS = ["high", "low"]
_HASHED_LINES_SCHEMA = "high bigint, low bigint, doc_id bigint, position int"

# DuckDB reference query for ``drop_duplicate_lines`` over a ``documents`` table.
KEPT_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def drop_duplicate_lines(
    docs: DataFrame,
    *,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    with_counts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each duplicate line from every document that contains it, except the one with the highest id.

    Texts are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and A to Z lowercased.
    A line is a duplicate if its key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents. Keys are compared by 128-bit hash. The remaining lines are joined with
    ``\\n``; ``with_counts`` adds or replaces ``n_lines`` (the original count) and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged; a text that loses all lines becomes empty.
    Long texts are not truncated. A line repeated within a document counts once, and its occurrences are
    kept or dropped together. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    maximum text. Other columns are preserved. Empty input returns an empty result.
    """
    unique_docs = deduplicate_by_id(docs, id_column, text_column)
    bitmaps = build_keep_bitmaps(
        select_id_and_text(unique_docs, id_column, text_column),
        min_chars,
        min_documents,
    )
    joined = join_bitmaps(
        nest_columns(unique_docs, doc_id=column_named(id_column).cast("bigint")),
        bitmaps,
    )

    text = F.col("row")[text_column]
    flips = F.col("flips")
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    cleaned_text = evaluate_once(
        lines,
        lambda all_lines: F.array_join(_apply_keep_bitmap(all_lines, flips), "\n"),
    )
    output_columns = {text_column: F.when(flips.isNull(), text).otherwise(cleaned_text)}
    if with_counts:
        output_columns |= {
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.zeroifnull("n_dropped"),
        }
    return unnest_columns(joined, output_columns)


def build_keep_bitmaps(
    texts: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``flips`` and ``n_dropped`` for each document that loses at least one line.

    ``texts`` must have a unique, non-null ``doc_id`` and a non-null ``text``.
    """
    line_hashes = texts.mapInArrow(
        partial(_hash_lines, min_chars=min_chars), _HASHED_LINES_SCHEMA
    )
    range_keys = [*_HASH_COLUMNS, F.desc("doc_id")]
    # Range bounds are sampled, so materialise the result to give both consumers below the same partitioning.
    partitioned = materialize_as_table(line_hashes).repartitionByRange(*range_keys)
    sorted_hashes = materialize(
        partitioned.sortWithinPartitions(*range_keys, "position")
    )
    totals = texts.sparkSession.sparkContext.broadcast(
        _collect_boundary_totals(sorted_hashes)
    )
    find_duplicates = partial(
        _find_duplicate_lines, totals=totals, min_documents=min_documents
    )
    dropped_by_doc = sorted_hashes.mapInArrow(
        find_duplicates, "doc_id bigint, position int"
    ).groupBy("doc_id")

    per_document = dropped_by_doc.agg(
        F.collect_list("position").alias("lines"), F.count("*").alias("n_dropped")
    )
    next_positions = F.transform("lines", lambda position: position + 1)
    flips = F.sort_array(
        F.concat(
            F.array_except("lines", next_positions),
            F.array_except(next_positions, "lines"),
        )
    )
    return per_document.select("doc_id", flips.alias("flips"), "n_dropped")


def join_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_bits: int = ID_BITS
) -> DataFrame:
    """Left-join the output of ``build_keep_bitmaps`` to ``docs`` on a non-null ``doc_id``, minimising the shuffle.

    Bitmaps within the session's broadcast threshold are broadcast. Otherwise a bitset of ``id_bits`` bits lets
    documents without a bitmap skip the shuffle, apart from false positives caused by bit collisions. With more
    bitmaps than bits, the filter is not selective enough to justify its scan, so all documents are shuffled.
    """
    observation = Observation()
    total_bytes = F.zeroifnull(F.sum(_BYTES_PER_BITMAP + 4 * F.size("flips")))
    materialized = materialize_as_table(
        bitmaps.observe(
            observation, F.count("*").alias("count"), total_bytes.alias("bytes")
        )
    )
    if (
        observation.get["bytes"]
        <= docs.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return docs.join(F.broadcast(materialized), "doc_id", "left")
    # A shuffle hash join avoids sorting the texts; each partition's bitmaps are tiny compared with its documents.
    build_side = materialized.hint("shuffle_hash")
    if observation.get["count"] > id_bits:
        return docs.join(build_side, "doc_id", "left")

    bit_index = F.pmod("doc_id", F.lit(id_bits))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitset = materialized.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    candidates, unmatched = (
        docs.join(F.broadcast(bitset), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates.join(build_side, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _apply_keep_bitmap(items: Column, flips: Column) -> Column:
    def slice_kept_run(run_index: Column) -> Column:
        start = F.zeroifnull(F.get(flips, 2 * run_index - 1))
        stop = F.coalesce(F.get(flips, 2 * run_index), F.size(items))
        return F.slice(items, start + 1, stop - start)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.shiftright(F.size(flips), 1)), slice_kept_run
        )
    )


def _collect_boundary_totals(
    sorted_hashes: DataFrame,
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the highest id and document count for each partition's first hash. Only these can span partitions."""
    first_hashes = (
        sorted_hashes.groupBy(F.spark_partition_id())
        .agg(F.min(F.struct(*_HASH_COLUMNS)).alias("hash"))
        .select("hash.*")
    )
    boundary_groups = sorted_hashes.join(
        F.broadcast(first_hashes), _HASH_COLUMNS, "left_semi"
    ).groupBy(*_HASH_COLUMNS)
    totals = boundary_groups.agg(F.max("doc_id"), F.count_distinct("doc_id")).collect()
    return {
        (high, low): (max_doc_id, n_documents)
        for high, low, max_doc_id, n_documents in totals
    }


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
        n_lines = pc.list_value_length(lines).to_numpy()
        keys = pc.ascii_trim_whitespace(lines.flatten())
        is_long = pc.utf8_length(keys).to_numpy() >= min_chars
        key_bytes = (
            keys.filter(is_long).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        high, low = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), np.int64)
            .reshape(-1, 2)
            .T
        )
        doc_ids = np.repeat(docs["doc_id"].to_numpy(), n_lines)
        positions = positions_within_segments(n_lines).astype(np.int32)
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "doc_id": doc_ids[is_long],
                "position": positions[is_long],
            }
        )


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch], totals: Broadcast, min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition and yield the lines to drop.

    The last hash of a batch may continue in the next batch. If it is still below ``min_documents``, its rows
    (from only a few documents) are buffered until then; otherwise only its totals are carried over.
    """
    buffered, carried_totals = [], {}
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        high, low, doc_ids = (
            rows[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        run_offsets = find_run_offsets(high, low)
        max_doc_ids = doc_ids[run_offsets[:-1]]
        n_documents = np.diff(
            np.searchsorted(find_run_offsets(high, low, doc_ids), run_offsets)
        )
        for boundary in (0, -1):
            line_hash = (high[boundary], low[boundary])
            if known_totals := totals.value.get(line_hash) or carried_totals.get(
                line_hash
            ):
                max_doc_ids[boundary], n_documents[boundary] = known_totals
        is_duplicate = n_documents >= min_documents
        buffered, carried_totals = (
            ([], {line_hash: (max_doc_ids[-1], n_documents[-1])})
            if is_duplicate[-1]
            else ([rows[run_offsets[-2] :]], {})
        )
        is_dropped = np.repeat(is_duplicate, np.diff(run_offsets)) & (
            doc_ids != np.repeat(max_doc_ids, np.diff(run_offsets))
        )
        yield rows.select(["doc_id", "position"]).filter(is_dropped)
