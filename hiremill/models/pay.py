"""Pay estimation from a posting's title, location and company.

Role, seniority, location and funding affect pay multiplicatively, so the model is a ridge regression
of log pay on hashed indicator features for every word, location and category.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.job_fields import experience_years, places
from hiremill.functions.text import extract_distinct_words
from hiremill.models.common import (
    TrainingResult,
    build_feature_tokens,
    build_hashing_tf,
    save_model_and_report,
)

RIDGE_PENALTY = 0.005
MIN_ESTIMATE_K = 0.001


def _with_tokens(postings: DataFrame) -> DataFrame:
    tokens = build_feature_tokens(
        title=extract_distinct_words("job_name"),
        experience=F.array(experience_years("min_experience")),
        job_type=F.array("job_type"),
        # Encode the first listed location separately from the rest so it gets its own weight.
        place=F.transform(
            places("location"),
            lambda place, index: F.concat_ws(":", F.sign(index), place),
        ),
        industry=F.array("industry"),
        funding=F.array("latest_funding_stage"),
    )
    return postings.withColumn("tokens", tokens)


def _predict(model: PipelineModel, tokenized: DataFrame) -> DataFrame:
    estimate = F.greatest(F.expm1("prediction"), F.lit(MIN_ESTIMATE_K))
    return (
        model.transform(tokenized)
        .withColumn("predicted_k", estimate)
        .drop("tokens", "features", "prediction")
    )


def estimate_pay(model: PipelineModel, postings: DataFrame) -> DataFrame:
    """Add ``predicted_k`` to postings, in thousands of dollars per year."""
    return _predict(model, _with_tokens(postings))


def train_pay_model(postings: DataFrame, root: str) -> TrainingResult:
    """Train on closed postings with known pay and predict pay for all open postings.

    The report compares the mean absolute error on open postings with a baseline that predicts the training mean.
    """
    tokenized = materialize(
        _with_tokens(postings).select("link_url", "is_open", "pay_k", "tokens")
    )
    train_df = tokenized.filter("NOT is_open AND pay_k IS NOT NULL").withColumn(
        "label", F.log1p("pay_k")
    )
    open_postings = tokenized.filter("is_open").drop("is_open")
    n_train, mean_pay_k = train_df.select(F.count("*"), F.avg("pay_k")).first()
    if n_train == 0:
        return TrainingResult(
            open_postings.drop("tokens").withColumn(
                "predicted_k", F.lit(None).cast("double")
            )
        )

    stages = [
        build_hashing_tf("tokens", "features"),
        LinearRegression(solver="l-bfgs", regParam=RIDGE_PENALTY),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    scored = _predict(model, open_postings)
    report = scored.agg(
        F.lit(n_train).alias("n_train"),
        F.count("pay_k").alias("n_test"),
        F.avg(F.abs(F.col("pay_k") - F.col("predicted_k"))).alias("model_error_k"),
        F.avg(F.abs(F.col("pay_k") - mean_pay_k)).alias("baseline_error_k"),
    )
    return save_model_and_report(model, scored, report, root)
