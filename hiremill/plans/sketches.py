"""Approximate distinct counts of postings and companies over any date range, from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill.sinks.files import partitioned_writer

# A sketch has 2^14 registers: at most 16 KB, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14
_SKETCH_SCHEMA = (
    "n_records bigint, postings binary, companies binary, snapshot_date date"
)


def save_sketches(jobs: DataFrame, root: str) -> None:
    """Save the row count and HyperLogLog sketches of postings and companies for each date in ``jobs``."""
    sketches = jobs.groupBy("snapshot_date").agg(
        F.count("*").alias("n_records"),
        # Hash the values first, because hll_sketch_agg ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("link_url"), SKETCH_PRECISION).alias("postings"),
        F.hll_sketch_agg(F.xxhash64(F.lower("company")), SKETCH_PRECISION).alias(
            "companies"
        ),
    )
    partitioned_writer(sketches, ["snapshot_date"]).parquet(f"{root}/sketches")


def estimate_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of postings and companies, using only the saved sketches."""
    measures = ["postings", "companies"]
    cumulative_window = Window.partitionBy("measure").orderBy("snapshot_date")
    estimates = (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(f"{root}/sketches")
        .unpivot(["snapshot_date", "n_records"], measures, "measure", "sketch")
        .withColumns(
            {
                "on_date": F.hll_sketch_estimate("sketch"),
                "to_date": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(cumulative_window)
                ),
            }
        )
    )
    return (
        estimates.groupBy("snapshot_date", "n_records")
        .pivot("measure", measures)
        .agg(F.max("on_date").alias("on_date"), F.max("to_date").alias("to_date"))
        .selectExpr(
            "snapshot_date",
            "n_records",
            *(f"{measure}_on_date AS {measure}" for measure in measures),
            *(f"{measure}_to_date" for measure in measures),
        )
    )
