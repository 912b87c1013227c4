"""Tests for executor-side batch loads, using a stub target backed by an SQLite file all Python workers can open."""

import dataclasses
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.frames import create_small_df
from hiremill.sinks import batch_writer
from hiremill.sinks.batch_writer import BatchWriter
from tests.support import make_embedded_jdbc_target, to_sorted_tuples

ROW_SCHEMA = "row_id bigint, snapshot_date string, job_name string, batch_no bigint"


class StubTarget:
    """Minimal target for batch loads. The table has no primary key, so only the batch ledger prevents duplicates."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, str(path)
        self.load = BatchWriter(
            "sqlite3", {"database": self.path, "timeout": 60}, connections=3
        ).load
        self.query(
            "CREATE TABLE jobs (row_id, snapshot_date, job_name CHECK (length(job_name) <= 200), batch_no)"
        )

    def query(self, statement: str) -> list[tuple]:
        with closing(sqlite3.connect(self.path, autocommit=True)) as connection:
            return connection.execute(statement).fetchall()

    def check(self):
        self.query("SELECT 1")

    def exists(self, table):
        return (table,) in self.query("SELECT name FROM sqlite_master")

    def read(self, table):
        return create_small_df(
            self.spark, self.query(f"SELECT * FROM {table}"), ROW_SCHEMA
        )


@pytest.fixture
def target(spark, tmp_path) -> StubTarget:
    return StubTarget(spark, tmp_path / "serving.db")


@pytest.fixture
def jobs(spark):
    title = F.when(F.col("id") == 150, "x" * 201).alias("job_name")
    return spark.range(1250).select(
        F.col("id").alias("row_id"), F.lit("2025-03-03").alias("snapshot_date"), title
    )


def test_batches_load_in_parallel_and_task_retries_are_idempotent(
    target, jobs, monkeypatch
):
    def run_three_times(statuses):
        statuses.union(statuses).collect()
        return materialize(statuses.withColumn("task", F.spark_partition_id()))

    monkeypatch.setattr(batch_writer, "materialize", run_three_times)
    statuses = target.load(
        "jobs",
        jobs.withColumn("batch_no", F.expr("row_id div 100")),
        ["snapshot_date", "batch_no"],
    )
    assert to_sorted_tuples(
        statuses.selectExpr("batch_no", "n_rows", "error LIKE '%CHECK%'")
    ) == [
        (batch_no, 50 if batch_no == 12 else 100, batch_no == 1 or None)
        for batch_no in range(13)
    ]
    assert len(set(to_sorted_tuples(statuses, "task"))) == 3
    assert target.query("SELECT count(*), count(DISTINCT row_id) FROM jobs") == [
        (1150, 1150)
    ]
    assert target.query("SELECT name FROM sqlite_master") == [("jobs",)]


def test_non_data_error_fails_the_load(target, jobs):
    with pytest.raises(Exception, match="no column named surprise"):
        target.load("jobs", jobs.withColumn("surprise", F.lit(1)), ["snapshot_date"])
    assert target.query("SELECT name FROM sqlite_master") == [("jobs",)]


def test_jdbc_target_creates_table_and_delegates_inserts_to_python_driver(
    spark, target, jobs
):
    driver = {
        "module": "sqlite3",
        "arguments": {"database": target.path, "timeout": 60},
    }
    jdbc_target = dataclasses.replace(
        make_embedded_jdbc_target(spark, create=True), python_driver=driver
    )
    assert to_sorted_tuples(
        jdbc_target.load("jobs", jobs.limit(7), ["snapshot_date"])
    ) == [("2025-03-03", 7, None)]
    assert jdbc_target.read("jobs").columns == jobs.columns
    assert (jdbc_target.count("jobs"), target.read("jobs").count()) == (0, 7)
