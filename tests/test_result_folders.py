"""Tests for exporting, listing and backfilling folders of plain files. The corrupt files are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.plans.backfill import backfill_jobs, unusable_files_dataset
from hiremill.queries.market import posting_turnover
from hiremill.schemas import JOB_HEADERS
from hiremill.sinks.named_files import write_files, write_json_arrays
from hiremill.sources.folders import read_folder
from hiremill.sources.result_files import select_current_files, read_workspace_folder
from tests.pages import feed, listing
from tests.support import (
    at,
    list_data_files,
    failing,
    session_settings,
    mount_spark_only_path,
    to_sorted_tuples,
)


@pytest.fixture(params=["from tasks", "through Spark"])
def address(request, spark, tmp_path) -> str:
    """Return the test directory's path, on a file system that tasks can open directly or on a Spark-only one."""
    return (
        str(tmp_path)
        if request.param == "from tasks"
        else mount_spark_only_path(spark, tmp_path)
    )


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("[!.]*")
        if path.is_file()
    }


def test_write_files_overwrites_only_matching_paths(spark, tmp_path, address):
    (tmp_path / "0 é%.txt").write_text("old")
    (tmp_path / "notes.txt").write_text("mine")
    lines_df = spark.range(5).selectExpr(
        "concat(id % 2, ' é%.txt') AS path", "-id AS place", "string(id) AS line"
    )
    write_files(lines_df, address)
    write_json_arrays(lines_df.withColumn("path", F.lit("deep/all.json")), address)
    expected = {
        "0 é%.txt": b"4\n2\n0\n",
        "1 é%.txt": b"3\n1\n",
        "deep/all.json": b"[\n4,\n3,\n2,\n1,\n0\n]\n",
    }
    assert read_folder_contents(tmp_path) == expected | {"notes.txt": b"mine"}


def test_large_file_is_sorted_across_multiple_partitions(
    spark, tmp_path, address, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    partition_sizes = []
    original_sort = dataframe_cls.sortWithinPartitions

    def sort_spy(df, *sort_cols):
        partition_sizes.extend(
            n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", sort_spy)
    (tmp_path / "large é%.txt").write_text("old")
    path = F.when(F.col("id") < 2, "small.txt").otherwise("large é%.txt").alias("path")
    lines_df = spark.range(4000).select(
        path, F.expr("-id AS place"), F.concat("id", F.lit("\né\r")).alias("line")
    )
    with session_settings(spark, {"spark.hiremill.bytesPerPiece": "30000"}):
        write_files(lines_df, address)
    large_content = "".join(f"{number}\né\r\n" for number in range(3999, 1, -1))
    assert read_folder_contents(tmp_path) == {
        "large é%.txt": large_content.encode(),
        "small.txt": "1\né\r\n0\né\r\n".encode(),
    }
    assert max(partition_sizes) < 600


def test_large_json_arrays_are_bracketed_once_with_duplicate_sort_keys(
    spark, tmp_path, address
):
    items_df = spark.range(600).selectExpr(
        "concat(id % 2, '/a.json') path", "id div 6 place", "string(id div 6) line"
    )
    with session_settings(spark, {"spark.hiremill.bytesPerPiece": "15000"}):
        write_json_arrays(items_df, address)
    expected_json = (
        "[\n" + ",\n".join(str(number // 3) for number in range(300)) + "\n]\n"
    )
    assert read_folder_contents(tmp_path) == dict.fromkeys(
        ["0/a.json", "1/a.json"], expected_json.encode()
    )


def test_recursive_listing_includes_empty_files(spark, tmp_path, address):
    files = {
        f"{a}/{b}/{c}.csv": b"x" * c
        for a in range(3)
        for b in ("p", "q r")
        for c in range(2)
    } | {"top": b""}
    for path, content in (files | {"_hidden/a": b"x", "0/.draft": b"x"}).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    assert (
        dict(to_sorted_tuples(read_folder(spark, address), "path", "content")) == files
    )


def test_executors_list_files_and_open_only_selected_ones(spark, tmp_path):
    for name in ("all_jobs_20250101.csv", "notes.txt"):
        (tmp_path / name).touch()
    with failing(storage, "empty_files"), failing(storage, "list_names"):
        files_df = read_workspace_folder(spark, str(tmp_path))
    (tmp_path / "notes.txt").unlink()
    assert files_df.count() == 2 and to_sorted_tuples(
        select_current_files(files_df), "dataset", "content"
    ) == [("jobs", b"")]


def test_backfill_selects_best_source_and_overwrites_only_dates_with_better_source(
    spark, table, tmp_path
):
    def make_file(file_id: int, path: str, *titles: str, **columns) -> dict:
        records = [
            {"job_name": title, "link_url": title, "job_id": 7} for title in titles
        ]
        csv_content = "\n".join(
            ["job_name,link_url", *(f"{title},{title}" for title in titles)]
        )
        content = (
            csv_content.encode("gbk")
            if path.endswith(".csv")
            else json.dumps([*records, None]).encode()
        )
        return {"file_id": file_id, "path": path, "content": content, **columns}

    def run_backfill(stamp: str, *files: dict) -> list[tuple]:
        history_df = backfill_jobs(table("result_files", *files), str(tmp_path), stamp)
        rows = to_sorted_tuples(history_df, "row_id", "source", "job_name", "job_id")
        assert len({row[0] for row in rows}) == len(rows) and {
            row[3] for row in rows
        } == {""}
        return [row[1:3] for row in rows]

    initial_files = [
        make_file(1, "result/all_jobs_20250101.csv"),
        make_file(2, "result/all_jobs_20250101.json", content=b'[{"job_name":'),
        make_file(3, "all_jobs_20250101_backup.csv", "中", "中", modified_at=at(1)),
        make_file(4, "result/all_jobs_20250101_backup.csv", "stale"),
        make_file(5, "result/jobs_info/b_20250102.json", "b"),
        make_file(6, "jobs_info/a_20241231_20250102.json", "a"),
        make_file(7, "all_jobs_20250102.json", "other", workspace_id=2),
        make_file(8, "all_jobs_20250230.csv", "no such day"),
    ]
    expected = [
        ("backup", "中"),
        ("backup", "中"),
        ("company_files", "b"),
        ("company_files", "a"),
        ("json", "other"),
    ]
    assert run_backfill("1", *initial_files) == expected
    unusable_df = unusable_files_dataset(spark, str(tmp_path)).read()
    assert to_sorted_tuples(unusable_df, "file_id", "problem") == [
        (1, "no record"),
        (2, "unreadable"),
    ]

    data_files_before = list_data_files(tmp_path / "job_snapshots.parquet")
    assert (
        run_backfill(
            "2", *initial_files[4:], make_file(9, "jobs_info/c_20250101.json", "worse")
        )
        == expected
    )
    assert list_data_files(tmp_path / "job_snapshots.parquet") == data_files_before
    preferred_file = make_file(10, "all_jobs_20250102.csv", "best")
    assert run_backfill("3", *initial_files, preferred_file) == [
        *expected[:2],
        expected[-1],
        ("csv", "best"),
    ]
    open_postings = to_sorted_tuples(
        posting_turnover(spark, str(tmp_path)), "snapshot_date", "n_open"
    )
    assert open_postings == [(date(2025, 1, 1), 1), (date(2025, 1, 2), 2)]
