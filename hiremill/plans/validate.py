"""Validate job records before publishing, and quarantine the invalid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.operators.records import with_validation_result
from hiremill.sinks.stamped import StampedDataset


@dataclass(frozen=True)
class ValidationResult:
    """All saved records with their ``verdict``, and the quarantined record counts per date and reason."""

    records: DataFrame
    counts: DataFrame


def validate_jobs(
    jobs: DataFrame, root: str, stamp: str, board: JobBoard = DEFAULT_BOARD
) -> ValidationResult:
    """Write each full record under ``verdict=accepted`` or ``verdict=quarantined``, partitioned by date.

    A single write produces both outputs, so every record ends up in exactly one of them.
    """
    spark = jobs.sparkSession
    output_path = StampedDataset(spark, f"{root}/validated_jobs").folder(stamp)
    validated = with_validation_result(jobs, board).withColumn(
        "verdict", F.expr("if(accepted, 'accepted', 'quarantined')")
    )
    validated.write.partitionBy("verdict", "snapshot_date").parquet(output_path)

    saved_records = spark.read.schema(validated.schema).parquet(output_path)
    quarantine_counts = (
        saved_records.filter("verdict = 'quarantined'")
        .select("snapshot_date", F.explode("reasons").alias("reason"))
        .groupBy("snapshot_date", "reason")
        .agg(F.count("*").alias("n_records"))
    )
    return ValidationResult(
        saved_records,
        StampedDataset(spark, f"{root}/reports/validation").save(
            quarantine_counts, stamp
        ),
    )
