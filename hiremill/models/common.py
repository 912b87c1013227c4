"""Shared model utilities: feature hashing, training results and persistence."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import run_concurrently

# Size of the hashed feature space. Hashing keeps every token and avoids fitting a vocabulary.
N_FEATURES = 1 << 16


@dataclass(frozen=True)
class TrainingResult:
    """The scored rows and the saved model report, which is ``None`` if no model was trained."""

    scored: DataFrame
    report: DataFrame | None = None


def build_feature_tokens(**features: Column) -> Column:
    """Combine array columns into a single array of ``name=value`` tokens, skipping null arrays and values.

    A constant token is always included, so every row has at least one feature.
    """

    def prefix_values(name: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value))

    token_arrays = F.array(
        F.lit(["any"]),
        *(prefix_values(name, values) for name, values in features.items()),
    )
    return F.array_compact(F.flatten(F.array_compact(token_arrays)))


def build_hashing_tf(input_column: str, output_column: str) -> HashingTF:
    """Build a ``HashingTF`` stage that encodes token presence as binary features."""
    return HashingTF(
        inputCol=input_column,
        outputCol=output_column,
        numFeatures=N_FEATURES,
        binary=True,
    )


def save_model_and_report(
    model: PipelineModel, scored: DataFrame, report: DataFrame, root: str
) -> TrainingResult:
    """Save a model and its report under ``root``, which must not already contain a model."""
    spark = scored.sparkSession
    run_concurrently(
        spark,
        lambda: model.write().session(spark).save(f"{root}/model"),
        lambda: report.write.parquet(f"{root}/report"),
    )
    return TrainingResult(
        scored, spark.read.schema(report.schema).parquet(f"{root}/report")
    )


def load_model(root: str) -> PipelineModel:
    return PipelineModel.load(f"{root}/model")
