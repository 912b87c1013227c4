"""Helpers that control materialization and parallelism without changing query results."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hiremill import storage

# Raised by failed Spark actions, file operations and checks. Caught by jobs that continue after a failed step.
STEP_ERRORS = (PySparkException, Py4JJavaError, OSError, RuntimeError, ValueError)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory so they survive executor loss."""
    storage.get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass, optionally only those matching ``condition``."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation,
            (F.count("*") if condition is None else F.count_if(condition)).alias(
                "count"
            ),
        )
    )
    return checkpointed_df, observation.get["count"]


def materialize_as_table(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream plans get accurate size statistics.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so in a loop they would grow
    until planning hangs. The result is bound to ``reader_session``, which defaults to the session of ``rows``.
    """
    return _write_and_reload_parquet(
        rows,
        storage.make_scratch_path(rows.sparkSession, "table"),
        reader_session or rows.sparkSession,
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_table``, but delete the files on exit. Only read the result inside the block."""
    with storage.temporary_folder(rows.sparkSession, "table") as path:
        yield _write_and_reload_parquet(rows, path, rows.sparkSession)


def _write_and_reload_parquet(
    rows: DataFrame, path: str, reader_session: SparkSession
) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return reader_session.read.schema(rows.schema).parquet(path)


def spread(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition by ``unique_key`` if the scan has too few partitions to use most of the cores.

    Pages and documents compress well and are expensive to parse, so a few small files can take a
    long time to process. A scan with enough partitions is returned unchanged, avoiding a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism, unique_key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's helpers by value with its UDFs, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
