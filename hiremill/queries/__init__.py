"""Predefined queries over a directory of crawler tables, each with the signature ``(spark, data_dir) -> DataFrame``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. To keep the results, call the underlying job with your own output directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hiremill.queries import (
    crawls,
    feeds,
    files,
    market,
    models,
    pages,
    records,
    streams,
    workflows,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, i.e. the public functions of the query modules, keyed by name."""
    modules = (workflows, feeds, files, pages, records, crawls, market, streams, models)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
