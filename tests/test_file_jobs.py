"""Tests for the jobs that process saved files. The corrupt files are synthetic."""

import json
import os
from codecs import BOM_UTF8

from hiremill.plans.append import append_job_files, unreadable_files
from hiremill.plans.merge import (
    BACKUP_HEADERS,
    BACKUP_RECORDS,
    MERGED_FILES,
    merge_files,
)
from hiremill.sinks.sheet_files import read_sheets, write_sheets
from hiremill.sinks.stored_table import StoredTable
from hiremill.sources.csv_files import (
    explode_records,
    files_to_sheets,
    split_csv_records,
)
from hiremill.sources.encodings import decode_files
from hiremill.sources.result_files import summarize_latest_files, read_workspace_folder
from hiremill.sources.tables import read_table_with_all_columns
from tests.support import at, read_csv_records, count_scanned_rows, to_sorted_tuples

JOBS_FILE = "result/all_jobs_20250101.csv"
COMPANIES_FILE = "all_hiring_companies_20250101.csv"


def test_encoding_is_detected_per_file(spark, tmp_path):
    directory = tmp_path / "work space"
    (directory / "result").mkdir(parents=True)
    contents = {
        "result/all_jobs_20250103.csv": "name\n中文🚀".encode("utf-8-sig"),
        "result/all_jobs_20250102.csv": "name\r\n中文\r\n".encode("gbk"),
        "all_jobs_20250101.csv": "name,n\ncafé,1".encode("latin-1"),
        "result/all jobs 100%.csv": b"name\nplain",
    }
    for mtime, (path, content) in enumerate(contents.items()):
        (directory / path).write_bytes(content)
        os.utime(directory / path, (mtime, mtime))
    files = read_workspace_folder(spark, f"{directory}/", workspace_id=5)
    assert to_sorted_tuples(
        explode_records(split_csv_records(decode_files(files))),
        "path",
        "encoding",
        "header",
        "cells",
    ) == [
        ("all_jobs_20250101.csv", "latin-1", ["name", "n"], ["café", "1"]),
        ("result/all jobs 100%.csv", "utf-8", ["name"], ["plain"]),
        ("result/all_jobs_20250102.csv", "gbk", ["name"], ["中文"]),
        ("result/all_jobs_20250103.csv", "utf-8", ["name"], ["中文🚀"]),
    ]
    latest = summarize_latest_files(files).filter("dataset = 'jobs'")
    assert to_sorted_tuples(latest, "workspace_id", "n_candidates", "path") == [
        (5, 3, "all_jobs_20250101.csv")
    ]


def test_empty_file_can_be_selected_as_latest(spark, tmp_path):
    (tmp_path / "result").mkdir()
    for mtime, (date_suffix, content) in enumerate(
        [("20250102", b"company\nAcme"), ("20250101", b"")]
    ):
        (tmp_path / f"result/all_jobs_{date_suffix}.csv").write_bytes(content)
        os.utime(tmp_path / f"result/all_jobs_{date_suffix}.csv", (mtime, mtime))
    latest = summarize_latest_files(read_workspace_folder(spark, str(tmp_path))).filter(
        "dataset = 'jobs'"
    )
    assert to_sorted_tuples(latest, "n_candidates", "path") == [(2, JOBS_FILE)]


def test_encoding_is_detected_after_stripping_bom(table):
    contents = [BOM_UTF8 + text.encode("gbk") for text in ('"中"', "a中", "a")]
    decoded = decode_files(
        table("result_files", *({"content": content} for content in contents))
    )
    assert to_sorted_tuples(decoded, "encoding", "text") == [
        ("gbk", '"中"'),
        ("gbk", "a中"),
        ("utf-8", "a"),
    ]


def test_hand_edited_sheets_round_trip_through_part_files(spark, data_dirs, tmp_path):
    files = read_table_with_all_columns(spark, data_dirs["sample"], "edited_files")
    parsed = split_csv_records(
        decode_files(
            files.selectExpr(
                "file_id AS workspace_id", "'companies' AS dataset", "content"
            )
        )
    )
    sheets = files_to_sheets(parsed.filter("size(header) > 0"), "companies")
    write_sheets(sheets, str(tmp_path / "sheets"), records_per_part=4)
    saved = read_sheets(spark, str(tmp_path / "sheets"))
    assert to_sorted_tuples(saved.headers) == to_sorted_tuples(
        sheets.headers, "workspace_id", "header"
    )
    assert to_sorted_tuples(saved.records) == to_sorted_tuples(sheets.records)


def test_merged_files_preserve_exact_header_per_workspace(table, output):
    extra_columns = [f"key{index}" for index in range(600)]
    companies_csv = f"company_id,Company,id,{','.join(extra_columns)}\n,Acme,7,{','.join(extra_columns)}".encode()
    files = table(
        "result_files",
        *(
            {"workspace_id": workspace, "path": JOBS_FILE, "content": b"company\nAcme"}
            for workspace in (1, 2)
        ),
        {"workspace_id": 1, "path": COMPANIES_FILE, "content": companies_csv},
        {
            "workspace_id": 2,
            "path": COMPANIES_FILE,
            "content": b"id,name,Name,company_id\n1,Acme,Other,2",
        },
    )
    merge_files(files, output, "1")
    first, second = (
        read_csv_records(f"{output.stamped(MERGED_FILES).folder('1')}/workspace_id={n}")
        for n in (1, 2)
    )
    assert first == [
        {
            "company": "Acme",
            "company_id": "",
            "Company": "Acme",
            **dict(zip(extra_columns, extra_columns)),
        }
    ]
    assert second == [{"company": "Acme", "company_id": "1", "Name": "Other"}]
    assert list(second[0]) == ["company", "company_id", "Name"]


def test_merge_writes_backup_all_columns_and_report(table, output):
    files = table(
        "result_files",
        {
            "path": JOBS_FILE,
            "content": b"company,location,mood\nAcme,Oslo,keen\nacme,Rome,\nNova,Bern,",
        },
        {
            "path": COMPANIES_FILE,
            "content": b"id,name,location,api,links.blog\n1,Acme,Lima,x,b\n2,Nova,,x,",
        },
        {
            "path": JOBS_FILE.replace(".csv", "_backup.csv"),
            "content": b"company\nStale",
            "modified_at": at(9),
        },
        {"workspace_id": 2, "path": JOBS_FILE, "content": b"company\nAcme"},
    )
    result = merge_files(files, output, "20250101_120000")
    saved = read_csv_records(output.stamped(MERGED_FILES).folder("20250101_120000"))
    actual = sorted(
        tuple(
            row[name]
            for name in ("company", "location", "mood", "company_id", "links.blog")
        )
        for row in saved
    )
    assert actual == [
        ("Acme", "Lima", "keen", "1", "b"),
        ("Nova", "Bern", "", "2", ""),
        ("acme", "Rome", "", "", ""),
    ]
    assert not {"name", "api", "id"} & set(saved[0])
    assert to_sorted_tuples(
        result.report,
        "workspace_id",
        "problem",
        "added_columns",
        "n_matched",
        "n_unmatched",
    ) == [
        (1, None, ["company_id", "links.blog"], 2, 1),
        (2, "no companies file", None, 0, 0),
    ]
    headers, records = (
        output.stamped(name).read() for name in (BACKUP_HEADERS, BACKUP_RECORDS)
    )
    backup = headers.join(records, "workspace_id").filter(
        "workspace_id = 1 AND record_no = 1"
    )
    assert to_sorted_tuples(backup, "path", "cells") == [
        (JOBS_FILE, ["Acme", "Oslo", "keen"])
    ]


def test_append_resumes_from_stored_state(spark, table, tmp_path):
    def make_job_file(path: str, *titles: str, **columns) -> dict:
        return {
            "path": f"result/{path}_20250101.json",
            "content": json.dumps([{"job_name": t} for t in titles]).encode(),
            **columns,
        }

    initial_files = [
        make_job_file("jobs_info/b", "b"),
        make_job_file("all_jobs", "x", "y", modified_at=at(9)),
        make_job_file("jobs_info/c", content=b"[{"),
    ]
    append_job_files(table("result_files", *initial_files), str(tmp_path), "1")
    jobs = append_job_files(
        table("result_files", *initial_files, make_job_file("jobs_info/a", "b", "a")),
        str(tmp_path),
        "2",
    )
    assert to_sorted_tuples(jobs, "seq", "job_name") == [
        (1, "x"),
        (2, "y"),
        (3, "b"),
        (4, "b"),
        (5, "a"),
    ]
    assert to_sorted_tuples(
        unreadable_files(spark, str(tmp_path)).read(), "file_id"
    ) == [(3,)]


def test_append_scans_only_the_affected_date(spark, table, tmp_path, monkeypatch):
    def make_daily_file(day: int, name: str = "all_jobs", **columns) -> dict:
        return {
            "path": f"result/{name}_202501{day:02}.json",
            "content": json.dumps([{}] * 500).encode(),
            **columns,
        }

    append_job_files(
        table("result_files", *map(make_daily_file, range(1, 31))), str(tmp_path), "1"
    )
    original_read, reads = StoredTable.read, []
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda *args, **kwargs: reads.append(original_read(*args, **kwargs))
        or reads[-1],
    )
    jobs = append_job_files(
        table("result_files", make_daily_file(7, "jobs_info/a", file_id=99)),
        str(tmp_path),
        "2",
    )
    (lookup_df,) = reads[:-1]
    assert 500 <= count_scanned_rows(lookup_df) < 1000
    assert to_sorted_tuples(
        jobs.filter("file_id = 99").selectExpr("min(seq)", "max(seq)")
    ) == [(501, 1000)]


def test_rewritten_company_file_is_appended_again(spark, tmp_path):
    path = tmp_path / "files" / "result" / "jobs_info" / "acme_20250101.json"
    path.parent.mkdir(parents=True)
    for run_stamp, titles in enumerate([["a"], ["b", "c"], None]):
        if titles:
            path.write_text(json.dumps([{"job_name": title} for title in titles]))
        files = read_workspace_folder(spark, str(tmp_path / "files"))
        jobs = append_job_files(files, str(tmp_path / "out"), str(run_stamp))
    assert to_sorted_tuples(jobs, "seq", "job_name") == [(1, "a"), (2, "b"), (3, "c")]
