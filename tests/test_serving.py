"""Tests for refreshing, publishing and loading data into folders and embedded databases."""

import pytest
from hiremill.sinks import database
from hiremill.sinks.database import JdbcTarget
from tests.support import at, make_embedded_jdbc_target, to_sorted_tuples


@pytest.fixture
def jobs_with_one_long_title(table):
    return table(
        "job_snapshots",
        *({"job_name": "x" * 201 if number == 150 else None} for number in range(250))
    )


def make_jobs_file(workspace_id: int, content: bytes, **columns) -> dict:
    return {
        "workspace_id": workspace_id,
        "path": "all_jobs_20250101.csv",
        "content": content,
        **columns,
    }


def test_replace_rejects_duplicate_rows_staged_by_task_retry(spark, monkeypatch):
    target = make_embedded_jdbc_target(spark, create=True)
    original_write = JdbcTarget._write
    target.append("jobs", spark.range(2))
    monkeypatch.setattr(
        JdbcTarget,
        "_write",
        lambda self, table, df: original_write(self, table, df.union(df)),
    )
    with pytest.raises(RuntimeError, match="6 rows were staged instead of 3"):
        target.replace("jobs", spark.range(3))
    assert target.read("jobs").count() == 2
