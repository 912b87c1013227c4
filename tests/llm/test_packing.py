import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hiremill.llm.hilbert import compute_hilbert_keys
from hiremill.llm.inputs import resolve_tokenizer_path
from hiremill.llm.packing import assemble_sequences, pack_documents
from hiremill.llm.queries import packed_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import session_settings

WORD_BPE_FILE = "word_bpe_49k.json"


def assert_packed(
    segments_df, rows, tokenizer_name=WORD_BPE_FILE, sequence_length=2048
):
    """Assert that every token is in exactly one segment and that the segments fill the sequences without gaps."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    packed_counts = dict.fromkeys(token_ids, 0)
    position = 0
    segments = collect_sorted_tuples(
        segments_df,
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids_crc32",
    )
    for sequence_id, offset, doc_id, start, length, doc_tokens, checksum in segments:
        assert (sequence_id, offset) == divmod(
            position, sequence_length
        ) and 0 < length <= sequence_length - offset
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
        position += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }


def test_sample_data_matches_reference_tokenizer(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_sorted_tuples(
        pq.read_table(data_dir / "documents.parquet"), "doc_id", "text"
    )
    assert_packed(packed_sequences(spark, str(data_dir)), rows)


def test_documents_are_ordered_by_hilbert_key_of_projected_token_counts(strained):
    rows = [(seed, generate_text(seed % 50, 20 + seed % 50)) for seed in range(60)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE_FILE))
    projection = np.random.default_rng(0).integers(
        -127, 128, (6, tokenizer.get_vocab_size()), dtype=np.int8
    )

    def compute_sort_key(text: str) -> int:
        point = (
            projection[:, [*tokenizer.encode(text, add_special_tokens=False).ids, 1]]
            .sum(axis=1)
            .tolist()
        )
        l1_norm = sum(map(abs, point))
        return compute_hilbert_keys(
            np.array([[(x + l1_norm) * 1024 // (2 * l1_norm + 1) for x in point]]), 10
        )[0]

    segments_df = pack_documents(
        create_df(strained, rows),
        resolve_tokenizer_path(WORD_BPE_FILE),
        end_id=1,
        stretch_tokens=500,
    )
    ordered_ids = [
        doc_id
        for *_, doc_id in collect_sorted_tuples(
            segments_df.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
    ]
    assert ordered_ids == [
        doc_id
        for doc_id, text in sorted(rows, key=lambda row: compute_sort_key(row[1]))
    ]


@pytest.mark.parametrize(
    ("tokenizer_name", "by_word"), [(WORD_BPE_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows(spark, tokenizer_name, by_word):
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), "x" * 20_000]))
    docs_df = create_df(spark, [*rows, rows[5], (4, "lesser"), (None, "no id")])
    name_conflict_df = docs_df.withColumns(
        {name: F.lit("old") for name in ("key", "ids", "start", "stretch")}
    )
    segments_df = pack_documents(
        name_conflict_df,
        resolve_tokenizer_path(tokenizer_name),
        end_id=1,
        sequence_length=100,
        by_word=by_word,
    )
    assert_packed(
        segments_df.withColumn("ids_crc32", F.crc32("ids")), rows, tokenizer_name, 100
    )


def test_duplicates_spread_across_partitions_and_partitioning_does_not_affect_output(
    spark,
):
    docs_df = create_df(
        spark,
        [(index, generate_text(index if index % 2 else 0, 40)) for index in range(300)],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        coarse_df, fine_df = (
            pack_documents(
                docs_df,
                resolve_tokenizer_path(WORD_BPE_FILE),
                end_id=1,
                by_word=True,
                stretch_tokens=size,
            )
            for size in (10**9, 2500)
        )
    with_partition_id = fine_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert collect_sorted_tuples(
        with_partition_id.drop_columns("task")
    ) == collect_sorted_tuples(coarse_df)
    assert np.bincount(with_partition_id["task"]).max() < len(with_partition_id) / 6


def test_similar_documents_are_packed_together(spark):
    topics = [" ".join(generate_text(topic, 10).split() * 30) for topic in range(6)]
    docs_df = create_df(
        spark,
        [
            (index, replace_random_words(topics[index % 6], index, 2))
            for index in range(120)
        ],
    )
    segments_df = pack_documents(
        docs_df, resolve_tokenizer_path(WORD_BPE_FILE), end_id=1, by_word=True
    )
    topic_order = [
        doc_id % 6
        for _, _, doc_id in collect_sorted_tuples(
            segments_df, "sequence_id", "offset", "doc_id"
        )
    ]
    assert sum(previous != current for previous, current in pairwise(topic_order)) < 20


@pytest.mark.parametrize(("n_words", "padding"), [(12, 3), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, padding):
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE)
    segments_df = pack_documents(
        create_df(spark, [(5, "a " * n_words)]),
        tokenizer_path,
        end_id=1,
        sequence_length=8,
    )
    first, last = collect_sorted_tuples(
        assemble_sequences(segments_df, pad_id=300, sequence_length=8)
    )
    token_id = Tokenizer.from_file(tokenizer_path).token_to_id("a</w>")
    assert first == (0, 8, [5], [8], np.array([token_id] * 8, "<u4").tobytes())
    assert (
        np.frombuffer(last[-1], "<u4").tolist()
        == [token_id] * (n_words - 8) + [1] + [300] * padding
    )


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(
            pack_documents(
                create_df(spark, []), resolve_tokenizer_path(WORD_BPE_FILE), end_id=1
            )
        )
        == []
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
