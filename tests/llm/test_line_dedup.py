import random
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hiremill.llm.line_dedup import (
    ID_BITS,
    KEPT_LINES_SQL,
    drop_duplicate_lines,
    build_keep_bitmaps,
    join_bitmaps,
)
from hiremill.llm.queries import deduplicated_lines
from tests.llm.corpus import create_df, generate_text, collect_sorted_tuples
from tests.support import session_settings

FOOTER = "All rights reserved by the école of made-up things"


def dedup_lines_with_sql(documents) -> list[tuple]:
    return sorted(
        duckdb.connect()
        .register("documents", documents)
        .execute(KEPT_LINES_SQL)
        .fetchall()
    )


def dedup_lines_brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    lines_by_id = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    doc_ids_by_line = {}
    result = []
    for doc_id, lines in lines_by_id.items():
        for line in lines:
            doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)
    max_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, lines in sorted(lines_by_id.items()):
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                sha256("\n".join(kept_lines).encode()).hexdigest(),
            )
        )
    return result


def collect_digests(deduped) -> list[tuple]:
    rows = collect_sorted_tuples(deduped, "doc_id", "n_lines", "n_dropped", "text")
    return [
        (*fields, sha256((text or "").encode()).hexdigest()) for *fields, text in rows
    ]


def count_shuffled_text_rows(df) -> int:
    """Sum the shuffle records written by the plan's Exchange nodes that carry a text column."""

    def count_records(node) -> int:
        shuffles_text = (
            node.nodeName() == "Exchange" and "text" in node.schema().catalogString()
        )
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return n_written + sum(
            count_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def test_sample_data_matches_sql_and_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    documents = pq.read_table(data_dir / "documents.parquet")
    expected = dedup_lines_with_sql(documents)
    assert expected == dedup_lines_brute_force(
        collect_sorted_tuples(documents, "doc_id", "text")
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert collect_sorted_tuples(deduplicated_lines(spark, str(data_dir))) == expected


def test_duplicate_runs_spanning_batches_and_partitions_match_sql(strained):
    rng = random.Random(5)
    lines = (
        [FOOTER] * 60
        + [generate_text(seed, 12) for seed in range(120)]
        + ["short", ""] * 5
    )
    docs_df = create_df(
        strained,
        [
            (index - 50, "\n".join(rng.choices(lines, k=rng.randint(1, 9))))
            for index in range(170)
        ],
    )
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(strained, small_batch_conf):
        assert collect_digests(drop_duplicate_lines(docs_df)) == dedup_lines_with_sql(
            docs_df.toArrow()
        )


def test_dedup_rules_match_hand_computed_example(spark):
    infrequent_line = "b" * 40
    short_line = "é" * 39
    min_length_line = "🙂" * 40
    rows = [
        (1, f"{FOOTER}\nown\n{FOOTER}\n"),
        (2, f" \t{FOOTER}\r\n{infrequent_line}\n{infrequent_line}"),
        (
            3,
            f"{FOOTER.replace('rights', 'RIGHTS')}\n{FOOTER.upper()}\n{infrequent_line}",
        ),
        (4, f" {FOOTER}\n{FOOTER}\n{infrequent_line}"),
        (9, f"{FOOTER}\n{infrequent_line}\n{FOOTER}"),
        *((doc_id, f"{short_line}\n{min_length_line}") for doc_id in range(10, 15)),
    ]
    assert collect_sorted_tuples(drop_duplicate_lines(create_df(spark, rows))) == [
        (1, "own\n", 4, 2),
        (2, f"{infrequent_line}\n{infrequent_line}", 3, 1),
        (3, f"{FOOTER.upper()}\n{infrequent_line}", 3, 1),
        (4, f" {FOOTER}\n{infrequent_line}", 3, 1),
        (*rows[4], 3, 0),
        *((doc_id, short_line, 2, 1) for doc_id in range(10, 14)),
        (*rows[-1], 2, 0),
    ]


def test_bitmaps_are_run_length_encoded(spark):
    docs_df = create_df(spark, [(1, "a\nb\nx\nx\nx\nc\nx"), (2, "x"), (3, "d")])
    assert collect_sorted_tuples(
        build_keep_bitmaps(docs_df, min_chars=1, min_documents=2)
    ) == [(1, [2, 5, 6, 7], 4)]


@pytest.mark.parametrize(
    ("threshold", "n_moved"), [("10MB", 0), ("1kb", 29), ("-1", 29)]
)
def test_unchanged_documents_are_not_shuffled(spark, threshold, n_moved):
    rows = [
        ((index - 150) << 26, f"own {index}" + f"\n{FOOTER}" * (index % 10 == 0))
        for index in range(300)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        deduped_df = drop_duplicate_lines(create_df(spark, rows))
        assert (
            collect_digests(deduped_df) == dedup_lines_brute_force(rows)
            and count_shuffled_text_rows(deduped_df) == n_moved
        )


@pytest.mark.parametrize("id_bits", [7, 131, ID_BITS])
def test_join_bitmaps_handles_id_bit_collisions(strained, id_bits):
    ids = [-(2**63), *range(-100, 200), 2**63 - 1]
    flips_by_id = {
        doc_id: [index] for index, doc_id in enumerate(ids) if index % 7 == 0
    }
    bitmaps_df = create_df(
        strained, flips_by_id.items(), "doc_id bigint, flips array<int>"
    )
    joined_df = join_bitmaps(
        create_df(strained, [(doc_id, "") for doc_id in ids]), bitmaps_df, id_bits
    )
    assert collect_sorted_tuples(joined_df) == [
        (doc_id, "", flips_by_id.get(doc_id)) for doc_id in ids
    ]


def test_text_is_not_shuffled_when_corpus_is_bucketed_by_id(strained, tmp_path):
    rows = [(index, f"own {index}\n{FOOTER}") for index in range(40)]
    create_df(strained, rows).write.bucketBy(4, "doc_id").saveAsTable(
        "bucketed_corpus", path=str(tmp_path / "corpus")
    )
    deduped_df = drop_duplicate_lines(strained.table("bucketed_corpus"))
    strained.sql("DROP TABLE bucketed_corpus")
    assert (
        collect_digests(deduped_df) == dedup_lines_brute_force(rows)
        and count_shuffled_text_rows(deduped_df) == 0
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(
        FOOTER if index % 2 else f"line {index}" for index in range(60_000)
    )
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, FOOTER),
        (4, FOOTER),
        (5, FOOTER),
        (6, FOOTER),
    ]
    extra_columns = ["flips", "row", "position", "a.b"]
    docs_df = create_df(spark, [*rows, rows[3], (4, "A"), (None, FOOTER)])
    deduped = drop_duplicate_lines(
        docs_df.withColumns({name: F.lit(name) for name in ["n_lines", *extra_columns]})
    ).toArrow()
    assert deduped.column_names == [
        "doc_id",
        "text",
        "n_lines",
        *extra_columns,
        "n_dropped",
    ]
    assert collect_digests(deduped) == dedup_lines_with_sql(
        create_df(spark, rows).toArrow()
    )
    assert collect_sorted_tuples(deduped)[0] == (
        0,
        None,
        1,
        *extra_columns,
        0,
    ) and collect_sorted_tuples(deduped)[3] == (3, "", 1, *extra_columns, 1)


def test_empty_table(spark):
    assert collect_sorted_tuples(drop_duplicate_lines(create_df(spark, []))) == []
