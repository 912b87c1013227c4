"""Clustering of job titles into role families, using k-means on bag-of-words features."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.text import extract_distinct_words
from hiremill.models.common import (
    TrainingResult,
    build_hashing_tf,
    save_model_and_report,
)
from hiremill.operators.keyed import get_latest_per_key, top_n_per_group
from hiremill.operators.snapshots import RECENCY_ORDER

log = logging.getLogger(__name__)

N_TOP_WORDS = 5
MAX_ITERATIONS = 1_000


def _with_words(postings: DataFrame) -> DataFrame:
    return postings.withColumn("words", extract_distinct_words("job_name", "[A-Za-z]+"))


def _predict(model: PipelineModel, tokenized: DataFrame) -> DataFrame:
    role_id = F.when(F.size("words") > 0, F.col("prediction"))
    return (
        model.transform(tokenized)
        .withColumn("role_id", role_id)
        .drop("words", "present", "features", "prediction")
    )


def assign_roles(model: PipelineModel, postings: DataFrame) -> DataFrame:
    """Add the ``role_id`` of each ``job_name``; null for a title without ASCII letters."""
    return _predict(model, _with_words(postings))


def train_role_model(
    jobs: DataFrame,
    root: str,
    n_clusters: int = 20,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> TrainingResult:
    """Cluster the latest title of each posting into role families.

    The report lists each cluster's top words and whether k-means converged (``settled``) within
    ``max_iterations``. Training uses distinct word sets weighted by posting count, which gives the same
    centroids as training on every posting with far fewer rows.
    """
    titles = get_latest_per_key(
        jobs.select("link_url", *RECENCY_ORDER, "job_name"), ["link_url"], RECENCY_ORDER
    ).drop(*RECENCY_ORDER)
    tokenized = materialize(_with_words(titles))
    word_sets = materialize(
        tokenized.filter("size(words) > 0")
        .groupBy("words")
        .agg(F.count("*").alias("weight"))
    )
    if word_sets.isEmpty():
        return TrainingResult(
            tokenized.drop("words").withColumn("role_id", F.lit(None).cast("int"))
        )

    stages = [
        build_hashing_tf("words", "present"),
        Normalizer(inputCol="present", outputCol="features"),
        # The row solver suits sparse vectors and handles having fewer word sets than clusters.
        KMeans(
            k=n_clusters,
            weightCol="weight",
            solver="row",
            maxIter=max_iterations,
            seed=seed,
        ),
    ]
    model = Pipeline(stages=stages).fit(word_sets)
    converged = model.stages[-1].summary.numIter < max_iterations
    if not converged:
        log.warning(
            "the role families had not settled after %d iterations", max_iterations
        )
    report = _top_cluster_terms(model.transform(word_sets)).withColumn(
        "settled", F.lit(converged)
    )
    return save_model_and_report(model, _predict(model, tokenized), report, root)


def _top_cluster_terms(word_sets: DataFrame) -> DataFrame:
    """Return the highest-weighted words in each cluster's centroid."""
    normalized_weight = (F.col("weight") / F.sqrt(F.size("words"))).alias("share")
    occurrences = word_sets.select(
        F.col("prediction").alias("role_id"),
        normalized_weight,
        F.explode("words").alias("word"),
    )
    word_weights = occurrences.groupBy("role_id", "word").agg(
        F.sum("share").alias("weight")
    )
    top_words = top_n_per_group(
        word_weights, ["role_id"], [F.desc("weight"), "word"], N_TOP_WORDS
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("role_id").agg(ranked_words.alias("typical_words"))
