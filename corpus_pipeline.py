"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is
written as Parquet to the shared ``spark.checkpoint.dir`` and read back by the next stage, so losing an
executor recomputes at most part of one stage. All stages but the last preserve their input columns.

Null texts are treated as empty, but not as duplicates of each other. The quality filter evaluates every
row by its text; later stages drop rows with a null ``doc_id`` and deduplicate on ``doc_id``, keeping the
row with the maximum text. Long texts are never truncated and are split only at sequence boundaries.
On ties, line deduplication keeps a shared line in the document with the highest id, and document
deduplication keeps the lowest id. Extra columns pass through under any name. Empty input gives empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.execution import materialize_as_table, spread, temporary_table
from hiremill.llm.jaccard_join import drop_near_duplicates
from hiremill.llm.line_dedup import drop_duplicate_lines
from hiremill.llm.quality import drop_low_quality
from hiremill.llm.queries import packing_report, quality_model
from hiremill.sources.tables import read_table_with_all_columns


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and recompute ``n_chars``."""
    deduped_df = drop_duplicate_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk with its ``ids``."""
    return packing_report(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Intermediate tables are deleted."""
    docs = spread(read_table_with_all_columns(spark, sf_dir, "documents"), "doc_id")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as temp_tables:
        for _, stage in cleaning_stages:
            with temp_tables.pop_all():
                docs = temp_tables.enter_context(
                    temporary_table(stage(spark, docs, sf_dir))
                )
        return materialize_as_table(final_stage(spark, docs, sf_dir))
