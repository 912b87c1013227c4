import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from hiremill.execution import materialize_as_table
from tests.llm.corpus import (
    replace_random_words,
    create_df,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.test_packing import assert_packed


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    footer = generate_text(999, 11)
    clean_texts = {index: generate_text(index, 150 + index) for index in range(40)}
    # Synthetic spam, plus one exact duplicate and one near-duplicate.
    spam_texts = {
        100 + index: " ".join(f"{word.upper()}!!" for word in text.split())
        for index, text in clean_texts.items()
    }
    duplicates = {
        200: clean_texts[10],
        201: replace_random_words(clean_texts[11], 0, 1),
    }
    texts = (
        clean_texts
        | {index: f"{clean_texts[index]}\n{footer}" for index in range(6)}
        | spam_texts
        | duplicates
    )
    texts[300] = generate_text(300, 40_000)
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    labels = {
        "doc_id": [*clean_texts, *spam_texts][::2],
        "quality": ([1] * 40 + [0] * 40)[::2],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    docs_df = create_df(
        spark, [*texts.items(), (20, clean_texts[20]), (None, generate_text(400, 150))]
    )
    docs_df = docs_df.withColumns(
        {
            "n_chars": F.length("text"),
            "score": F.lit("own"),
            "n_lines": F.lit(None).cast("int"),
        }
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_as_table(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    expected_texts = clean_texts | {5: texts[5], 300: texts[300]}
    assert collect_sorted_tuples(docs_df) == [
        (doc_id, text, len(text), "own", None)
        for doc_id, text in expected_texts.items()
    ]
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_packed(packed_df, expected_texts.items())
    assert all(
        zlib.crc32(ids) == checksum
        for ids, checksum in collect_sorted_tuples(packed_df, "ids", "ids_crc32")
    )

    blank_docs_df = corpus_pipeline.filter_quality(
        spark, create_df(spark, [(1, None), (2, "")]), str(tmp_path)
    )
    assert collect_sorted_tuples(blank_docs_df) in ([], [(1, None), (2, "")])


def test_later_stages_keep_null_text_and_deduplicate_empty_texts(spark):
    rows = [(1, None, None), (2, "", 0), (3, "", 0)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    for (_, stage), expected in zip(corpus_pipeline.STAGES[1:], [rows, rows[:2]]):
        docs_df = materialize_as_table(stage(spark, docs_df, ""))
        assert collect_sorted_tuples(docs_df) == expected
    assert_packed(
        corpus_pipeline.pack(spark, docs_df, ""), [row[:2] for row in rows[:2]]
    )


def test_empty_tables(spark, data_root, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(), tmp_path / name
        )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
