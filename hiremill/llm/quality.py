"""Document quality scoring with attention over passages, trained on document-level labels.

Executors extract passage features for a bounded training sample, which is used to fit a small network.
Scoring is a shuffle-free scan that reads every passage of every text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value, temporary_table
from hiremill.frames import column_named
from hiremill.llm.attention import AttentionModel, fit
from hiremill.llm.inputs import select_id_and_text, deduplicate_by_id, sanitize_text
from hiremill.llm.passages import N_FEATURES, Bags, describe_passages
from hiremill.llm.tasks import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    iter_text_chunks,
)

register_pickle_by_value(__name__)

QUALITY_THRESHOLD = 0.7
_BYTES_PER_PASSAGE = 4 * N_FEATURES


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_passages: int = 50_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AttentionModel:
    """Train a quality classifier on the documents labelled 1 (good) or 0 in ``labels``.

    The training sample is the first ``max_documents`` labelled documents ordered by a hash of their id,
    or fewer if they exceed ``max_passages`` passages. Sampled documents are never truncated.

    Labels that are null, neither 0 nor 1, or have no matching document are ignored. Multiple labels for a
    document are averaged, and documents are deduplicated by id, keeping the maximum text. If all labels
    belong to one class, the model predicts that class; with no labels, it scores every text 1.
    """
    texts = select_id_and_text(
        deduplicate_by_id(docs, id_column, text_column), id_column, text_column
    )
    doc_id = column_named(id_column).alias("doc_id")
    label = column_named(label_column).cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1)).groupBy(doc_id).agg(F.avg(label).alias("label"))
    )
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id")

    @F.arrow_udf("binary")
    def passage_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features, offsets in map(describe_passages, iter_text_chunks(batches)):
            yield to_binary_array(features.ravel(), offsets * N_FEATURES)

    with temporary_table(
        sample.select("draw", "label", passage_features("text").alias("features"))
    ) as featurized:
        preceding_rows = Window.orderBy("draw").rowsBetween(
            Window.unboundedPreceding, -1
        )
        sizes = featurized.select("draw", F.length("features").alias("size"))
        cumulative_sizes = sizes.withColumn(
            "before", F.zeroifnull(F.sum("size").over(preceding_rows))
        )
        (cutoff,) = (
            cumulative_sizes.filter(F.col("before") < max_passages * _BYTES_PER_PASSAGE)
            .select(F.max("draw"))
            .first()
        )
        examples = featurized.filter(F.col("draw") <= cutoff).toArrow().sort_by("draw")
    features, offsets = from_binary_array(
        examples["features"].combine_chunks(), np.float32
    )
    return fit(
        Bags(features.reshape(-1, N_FEATURES), offsets // N_FEATURES),
        examples["label"].to_numpy(),
        seed,
    )


def score_quality(
    docs: DataFrame,
    model: AttentionModel,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the whole text is high quality, and ``predicted``.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. The score depends only on the text, so
    duplicate rows score the same. Null, empty and blank texts are scored as one passage with no words. Existing
    ``score`` and ``predicted`` columns are replaced; others are preserved. Empty input returns an empty result.
    """
    scored = docs.withColumn("score", _score_text(model, sanitize_text(text_column)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: AttentionModel,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, unchanged."""
    return docs.filter(_score_text(model, sanitize_text(text_column)) >= threshold)


def compute_passage_attention(
    model: AttentionModel, text_column: str = "text"
) -> Column:
    """Return the attention weight of each passage in a text, showing which passages drive its score."""

    @F.arrow_udf("array<double>")
    def attention(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in map(describe_passages, iter_text_chunks(batches)):
            yield to_list_array(model.apply(bags).attention, bags.bounds)

    return attention(sanitize_text(text_column))


def _score_text(model: AttentionModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in map(describe_passages, iter_text_chunks(batches)):
            yield pa.array(model.apply(bags).score)

    return quality_score(text)
