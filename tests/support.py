"""Test helpers for building input tables and comparing results."""

import csv
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.queries.sql import get_equivalent_sql
from hiremill.schemas import TABLES
from hiremill.sinks import page_store
from hiremill.sinks.database import JdbcTarget

START = datetime(2025, 9, 1, 12, tzinfo=UTC)
SITE = "https://jobs.example.com"

# Disable automatic broadcast joins and AQE partition coalescing, and use a time zone far from UTC.
STRESS_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

_COLUMN_DEFAULTS = {
    "workspace_id": 1,
    "feed_id": 1,
    "run_id": 1,
    "start_index": 0,
    "attempt": 1,
    "snapshot_date": date(2025, 3, 3),
    **dict.fromkeys(
        [
            "fetched_at",
            "started_at",
            "finished_at",
            "saved_at",
            "modified_at",
            "sent_at",
        ],
        START,
    ),
    "company": "Acme",
    "link_url": f"{SITE}/companies/acme/jobs/a",
    "job_id": "1",
    "apply_url": "https://apply.example.com/jobs/1",
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing(target_class: type, method_name: str):
    """Patch a method to raise, simulating a job interrupted at that point."""
    with patch.object(
        target_class, method_name, side_effect=OSError("stopped for the test")
    ):
        yield


@contextmanager
def parsed_detail_pages(spark: SparkSession):
    """Yield an accumulator that counts the detail pages whose HTML reaches the extraction step."""
    parsed_count = spark.sparkContext.accumulator(0)
    extract = page_store.page_details

    @F.arrow_udf("string")
    def count_pages(html: pa.Array) -> pa.Array:
        parsed_count.add(len(html))
        return html

    html = count_pages.asNondeterministic()("html")
    with patch.object(
        page_store,
        "page_details",
        lambda pages, board: extract(pages.withColumn("html", html), board),
    ):
        yield parsed_count


@contextmanager
def file_traffic(spark: SparkSession):
    """Yield a counter that is populated on exit with Spark's file I/O in bytes, keyed by ``read`` and ``written``."""

    def get_io_totals() -> Counter:
        hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
        hadoop_fs.getLocal(spark._jsc.hadoopConfiguration())
        stats = hadoop_fs.getGlobalStorageStatistics().get("file")
        return Counter(
            read=stats.getLong("bytesRead"), written=stats.getLong("bytesWritten")
        )

    baseline, io_bytes = get_io_totals(), Counter()
    # Vectored reads bypass these statistics.
    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield io_bytes
    io_bytes += get_io_totals() - baseline


def get_data_size(directory: str | Path) -> int:
    return sum(path.stat().st_size for path in list_data_files(directory))


def mount_spark_only_path(spark: SparkSession, directory: Path) -> str:
    """Mount a directory in ViewFS and return a URI that only Spark's readers and writers can resolve."""
    mount_name = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_name}.link./data", directory.as_uri()
    )
    return f"viewfs://{mount_name}/data"


def make_embedded_jdbc_target(spark, create: bool) -> JdbcTarget:
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create={str(create).lower()}"
    return JdbcTarget(
        spark,
        url,
        {"pushDownPredicate": "false"},
        "SELECT * FROM SYSIBM.SYSDUMMY1",
        connections=2,
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the part files visible to readers, excluding those under underscore-prefixed directories."""
    paths = Path(directory).rglob("part-*")
    return {
        path
        for path in paths
        if not any(name.startswith("_") for name in path.relative_to(directory).parts)
    }


def read_csv_records(directory: str | Path) -> list[dict]:
    records = []
    for path in list_data_files(directory):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_json_records(directory: str | Path) -> list[dict]:
    return [
        json.loads(line)
        for path in list_data_files(directory)
        for line in path.read_bytes().splitlines()
    ]


@cache
def _get_arrow_schema(table_name: str) -> pa.Schema:
    columns = (
        TABLES[table_name]
        .replace("timestamp", "timestamptz")
        .replace("array<string>", "string[]")
    )
    columns = columns.replace("struct<", "struct(").replace(">", ")").replace(":", "")
    with duckdb.connect() as connection:
        connection.execute(f"SET TimeZone = 'UTC'; CREATE TABLE t ({columns})")
        return connection.table("t").to_arrow_table().schema


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table, filling in column defaults. The first column defaults to the 1-based row number."""
    schema = _get_arrow_schema(table_name)
    filled_rows = [
        {**_COLUMN_DEFAULTS, schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(
    directory: Path, tables: Mapping[str, Sequence[dict]], part: int = 0
) -> str:
    """Atomically add one Parquet file to each table's directory, so a running stream never reads a partial file."""
    for table_name, rows in tables.items():
        temp_path = directory / f"{table_name}.parquet" / "_draft"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"part-{part}.parquet"))
    return str(directory)


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_equivalent_sql(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, get_equivalent_sql(query_name))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, selecting only ``columns`` if any are given."""
    rows = _to_arrow(result.select(list(columns)) if columns else result).to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11)
    return value == other


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[dict]) -> None:
    """Assert that the result has exactly the expected rows, ignoring row order and keys not in its schema."""
    table = _to_arrow(result)
    columns = table.column_names
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[column] for column in columns) for row in rows), key=_sort_key
        )
        for rows in (table.to_pylist(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_queries_concurrently(
    queries: Mapping[str, Callable], spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run queries concurrently, since a single query leaves most cores idle. Each future holds an Arrow table."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for name, query in queries.items()
        }


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and sum the ``numOutputRows`` metric of its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
