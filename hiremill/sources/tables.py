"""Readers for the crawler's tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hiremill.execution import spread
from hiremill.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_with_all_columns(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that pass unknown columns through."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages, feeds or files and distribute it across all cores for parsing."""
    table = read_table(spark, data_dir, name)
    return spread(table, table.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of incoming files, regardless of file age."""
    # The file source requires a directory unless the path is a glob. Braces make it a glob that matches only itself.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLES[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(pattern)


@dataclass(frozen=True)
class CrawlInputs:
    """Lazy loaders for the four input tables, so a missing table fails only the stages that need it."""

    feeds: Callable[[], DataFrame]
    runs: Callable[[], DataFrame]
    listing_pages: Callable[[], DataFrame]
    detail_pages: Callable[[], DataFrame]

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "CrawlInputs":
        return cls(
            feeds=lambda: read_documents(spark, data_dir, "company_feeds"),
            runs=lambda: read_table(spark, data_dir, "crawl_runs"),
            listing_pages=lambda: read_documents(spark, data_dir, "listing_pages"),
            detail_pages=lambda: read_documents(spark, data_dir, "detail_pages"),
        )
