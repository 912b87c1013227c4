"""General-purpose helpers for creating and reshaping DataFrames."""

import json
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small report DataFrame via Arrow, which embeds the rows in the plan and avoids Python tasks."""
    if not rows:
        return create_empty_df(spark, schema)
    columns = dict(zip(to_struct_type(schema).names, map(list, zip(*rows))))
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan that uses it."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a top-level column whose name may contain dots, such as a flattened field."""
    return F.col(quote_identifier(name))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal of any length. Unlike ``lit``, this avoids one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it.

    Spark does not apply subexpression elimination to lambda bodies, and even inlines earlier
    projections into them, where they are re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]


def posexplode_computed_array(
    rows: DataFrame, array_col: str, index_col: str, item_col: str
) -> DataFrame:
    """Explode an expensive-to-compute array column into ``item_col`` and a zero-based ``index_col``.

    With plain ``posexplode``, Spark infers a non-empty filter that inlines the whole array
    expression twice. Filtering the output of ``posexplode_outer`` gives the same rows without that cost.
    """
    exploded_df = rows.select(
        "*", F.posexplode_outer(array_col).alias(index_col, item_col)
    )
    return exploded_df.filter(F.isnotnull(index_col)).drop(array_col)
