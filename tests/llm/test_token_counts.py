import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from hiremill.llm.inputs import resolve_tokenizer_path
from hiremill.llm.queries import token_counts
from hiremill.llm.token_counts import UnigramTokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_text,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library_count(model_path):
    """Return a reference counter that encodes whole texts with a ``tokenizers`` unigram model using the same pieces and scores."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [
        (processor.id_to_piece(index), processor.get_score(index))
        for index in range(len(processor))
    ]
    tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=processor.unk_id(), byte_fallback=True)
    )
    return lambda text: len(tokenizer.encode(processor.normalize(text or "")))


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialised SentencePiece unigram model from the given piece scores, without byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


def test_sample_data_matches_reference_tokenizer(spark, data_root, library_count):
    data_dir = data_root / "sf0.01"
    rows = collect_sorted_tuples(
        pq.read_table(data_dir / "documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(token_counts(spark, str(data_dir))) == [
        (doc_id, library_count(text)) for doc_id, text in rows
    ]


@pytest.mark.parametrize("seed", range(12))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(seed):
    rng = random.Random(seed)
    alphabet = "ab▁c" if seed % 3 == 0 else "abc"
    pieces = (
        rng.choice(["", "▁"]) + "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
        for _ in range(30)
    )
    model = build_unigram_model(
        {piece: -rng.randint(1, 4) for piece in ["▁", "a", *pieces]}
    )
    texts = ["".join(rng.choices("aabbc é", k=rng.randint(0, 40))) for _ in range(300)]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = [len(ids) for ids in processor.encode(texts, num_threads=1)]
    assert UnigramTokenCounter(model).count(pa.array(texts)).tolist() == expected


def test_tie_break_prefers_longest_last_piece_even_with_more_tokens():
    scores = {"▁abc": -2, "d": -1, "▁a": -1, "b": -1, "cd": -1}
    assert UnigramTokenCounter(build_unigram_model(scores)).count(
        pa.array(["abcd"])
    ).tolist() == [3]


def test_full_cache_does_not_affect_counts(model_path, library_count):
    counter = UnigramTokenCounter(Path(model_path).read_bytes())
    counter.counts.max_bytes = 2_000
    for text in (generate_text(seed, 80) for seed in range(8)):
        assert counter.count(pa.array([text])).tolist() == [library_count(text)]
        assert counter.counts.known.nbytes <= 2_000


def test_edge_case_rows(spark, model_path, library_count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000), "x" * 100_000]),
        (4, "word"),
        (None, "no id"),
    ]
    docs_df = create_df(spark, rows).withColumns(
        {"n_tokens": F.lit("old"), "row": F.lit(1)}
    )
    counts_df = count_tokens(docs_df, model_path)
    assert collect_sorted_tuples(counts_df) == [
        (doc_id, text, library_count(text), 1)
        for doc_id, text, _, _ in collect_sorted_tuples(docs_df)
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_table(spark, model_path):
    assert collect_sorted_tuples(count_tokens(create_df(spark, []), model_path)) == []
