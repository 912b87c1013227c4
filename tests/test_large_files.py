"""Tests for reading a single file in parallel splits. All content, including the corrupt lines, is synthetic."""

import csv
import io
import json
from codecs import BOM_UTF8
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremill.plans.imports import import_feed, import_jobs
from hiremill.schemas import JOB_HEADERS
from hiremill.sources import large_csv
from hiremill.sources.csv_files import read_job_records
from hiremill.sources.feeds import ALL_FIELDS, scan_companies
from hiremill.sources.large_csv import read_large_csv
from hiremill.sources.lines import with_row_number, read_lines
from tests.brute_force import parse_csv
from tests.support import (
    get_final_plan,
    session_settings,
    mount_spark_only_path,
    to_sorted_tuples,
)

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def assert_matches_full_read(spark, path, text: str, split_bytes: int | None) -> str:
    header, *records = parse_csv(text) or [[]]
    result = read_large_csv(spark, str(path), split_bytes)
    assert (result.header, to_sorted_tuples(result.records)) == (
        header,
        list(enumerate(records, 1)),
    )
    return result.encoding


@settings(max_examples=1000, deadline=None)
@given(st.text('""\n\n,a\r', max_size=30))
def test_record_boundaries_match_full_text_parse(text):
    lines = [f"{line}\n" for line in text.split("\n")]
    starts, _ = large_csv._QuoteTransitions(pa.array(lines).cast(pa.binary())).follow(
        False
    )
    chunks = [
        "".join(lines[start:end]) for start, end in zip(starts, [*starts[1:], None])
    ]
    assert [parse_csv(chunk) for chunk in chunks] == [
        [record] for record in parse_csv("".join(lines))
    ]


@pytest.mark.parametrize(
    ("length", "split_bytes"), [(120, 5), (3000, 250), (3000, None)]
)
def test_records_are_independent_of_split_size(spark, tmp_path, length, split_bytes):
    text = "".join(
        Random(length).choices(
            ['"', '""', ',"', '",', ",", "\n", "\r\n", "\r", "é", "word", " "], k=length
        )
    )
    (tmp_path / "any.csv").write_bytes(text.encode())
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_matches_full_read(spark, tmp_path / "any.csv", text, split_bytes)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "\n\r\n",
        "only,a,header",
        'h\n"open\n',
        'h\n"open',
        "h\na\n\r",
        '\n\n"h\n' + "a,b\n" * 30 + '"\n1\n2\n3\n4',
    ],
    ids=[
        "empty",
        "blank",
        "header",
        "open quote",
        "cut off",
        "last CR",
        "cell that looks like records",
    ],
)
def test_edge_cases_at_start_and_end_of_file(spark, tmp_path, text):
    (tmp_path / "odd [1].csv").write_bytes(text.encode())
    assert_matches_full_read(spark, tmp_path / "odd [1].csv", text, split_bytes=16)


@pytest.mark.parametrize(
    ("ending", "encoding"),
    [
        ("中".encode(), "utf-8"),
        ("中".encode("gbk"), "gbk"),
        ("é,".encode("latin-1"), "latin-1"),
    ],
)
def test_trailing_bytes_determine_encoding_of_whole_file(
    spark, tmp_path, ending, encoding
):
    content = "name\r\n".encode() + '"caf\né"\r\n'.encode() * 20 + ending
    (tmp_path / "mixed.csv").write_bytes(BOM_UTF8 + content)
    path = f"{mount_spark_only_path(spark, tmp_path)}/mixed.csv"
    assert (
        assert_matches_full_read(spark, path, content.decode(encoding), split_bytes=60)
        == encoding
    )


def test_archive_import_matches_schema_and_rows_of_small_file_reader(
    table, output, tmp_path
):
    rng, buffer = Random(3), io.StringIO()
    cells = [
        "",
        " x ",
        "TRUE",
        "false",
        "1.50",
        "007",
        "-1",
        'say "hi"\r\n\\',
        "a,\nb",
        "未知",
    ]
    header = [*JOB_HEADERS[:0:-1], "job_id", "extra"]
    csv.writer(buffer).writerows(
        [header, *(rng.choices(cells, k=rng.randint(2, 20)) for _ in range(300))]
    )
    (tmp_path / "jobs.csv").write_bytes(content := buffer.getvalue().encode())
    imported = import_jobs(str(tmp_path / "jobs.csv"), output, "1", split_bytes=2000)
    expected = read_job_records(table("result_files", {"content": content})).drop(
        "file_id"
    )
    assert (
        imported.dtypes == expected.dtypes
        and to_sorted_tuples(imported) == to_sorted_tuples(expected)
        and len(imported.inputFiles()) > 8
    )


def test_lines_are_numbered_in_their_input_partitions_despite_later_conf_changes(
    spark, tmp_path
):
    (tmp_path / "lines").write_text("".join(f"{index}\n" for index in range(1000)))
    lines = with_row_number(
        read_lines(spark, str(tmp_path / "lines"), split_bytes=400), "ord"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert to_sorted_tuples(lines, "ord", "line") == [
            (index, b"%d" % index) for index in range(1000)
        ]
        assert lines.select(F.spark_partition_id()).distinct().count() == 10
    assert "BroadcastHashJoin" in get_final_plan(lines)


def test_jsonl_feed_matches_positions_and_fields_of_json_array_feed(
    table, output, tmp_path
):
    samples = [
        {"slug": "a/", "id": 1, "tags": ["x", 2], "new": {"deep": [1.5]}},
        {"slug": 7},
        {},
        None,
        "slug",
        [{}],
        3,
    ]
    items = Random(1).choices([*samples, {"slug": "é \n", "isHiring": True}], k=300)
    lines = [json.dumps(item, ensure_ascii=False) for item in items]
    (tmp_path / "feed.jsonl").write_bytes(BOM_UTF8 + "\r\n".join(lines).encode())
    objects, quarantined = import_feed(
        str(tmp_path / "feed.jsonl"), output, "1", split_bytes=500
    )
    columns = ["ord", "position", *ALL_FIELDS]
    expected = scan_companies(table("company_feeds", {"body": json.dumps(items)}))
    assert to_sorted_tuples(objects, *columns) == to_sorted_tuples(expected, *columns)
    assert sorted(
        to_sorted_tuples(objects, "ord", "record")
        + to_sorted_tuples(quarantined, "ord", "text")
    ) == list(enumerate(lines))


def test_invalid_lines_are_quarantined_without_affecting_valid_lines(output, tmp_path):
    deeply_nested = b'{"k":' * 2000 + b"1" + b"}" * 1999 + b',"slug":"deep"}'
    lines_by_state = {
        "malformed": [
            b"{",
            b"",
            b" ",
            b'{"slug":"a"} x',
            b"{},{}",
            b"{'slug':'a'}",
            b"NaN",
            b"01",
            b'{"slug":"\xff"}',
        ],
        "not_object": [b"null", b'"{"', b"-1.5e3", b"[]"],
        "no_slug": [b'{"Slug":"a"}', b'{"slug":null}'],
        "company": [b' {"slug":\r""}\t', deeply_nested],
    }
    lines = [
        (line, state)
        for state, state_lines in lines_by_state.items()
        for line in state_lines
    ]
    (tmp_path / "feed.jsonl").write_bytes(b"".join(line + b"\n" for line, _ in lines))
    objects, quarantined = import_feed(str(tmp_path / "feed.jsonl"), output, "1")
    actual = sorted(
        to_sorted_tuples(objects, "ord", "state", "record")
        + to_sorted_tuples(quarantined)
    )
    assert actual == [
        (index, state, line.decode(errors="replace"))
        for index, (line, state) in enumerate(lines)
    ]
    assert to_sorted_tuples(
        objects.filter("listing_url IS NOT NULL"), "position", "slug"
    ) == [(0, ""), (1, "deep")]
