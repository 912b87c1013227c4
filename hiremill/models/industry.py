"""Industry classification of companies, using naive Bayes on their descriptions and tags."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.text import normalize_tags, extract_distinct_words
from hiremill.models.common import (
    TrainingResult,
    build_feature_tokens,
    build_hashing_tf,
    save_model_and_report,
)
from hiremill.operators.snapshots import get_latest_companies

# Additive smoothing. Kept small because most features never occur and would otherwise outweigh the observed ones.
SMOOTHING = 0.01


def _with_tokens(companies: DataFrame) -> DataFrame:
    words = extract_distinct_words(F.concat_ws(" ", "one_liner", "long_description"))
    return companies.withColumn(
        "tokens", build_feature_tokens(word=words, tag=normalize_tags("tags"))
    )


def _predict(model: PipelineModel, tokenized: DataFrame) -> DataFrame:
    return model.transform(tokenized).drop("tokens", "features", "prediction")


def predict_industry(model: PipelineModel, companies: DataFrame) -> DataFrame:
    """Add ``predicted_industry`` to companies."""
    return _predict(model, _with_tokens(companies))


def train_industry_model(company_snapshots: DataFrame, root: str) -> TrainingResult:
    """Train on each company's latest record and predict an industry for every company.

    Labelled companies founded in a year divisible by 4 form the test set, so the split is stable as
    data is added. The report compares test accuracy with a majority-class baseline.
    """
    split = (
        F.when(F.isnull("industry"), "unlabelled")
        .when(F.col("founded_year") % 4 == 0, "test")
        .otherwise("train")
    )
    companies = get_latest_companies(
        company_snapshots,
        ["industry", "founded_year", "one_liner", "long_description", "tags"],
    )
    tokenized = materialize(
        _with_tokens(companies).select(
            "company_key", split.alias("role"), "industry", "tokens"
        )
    )
    train_df = tokenized.filter("role = 'train'")
    if train_df.isEmpty():
        return TrainingResult(
            tokenized.drop("tokens").withColumn(
                "predicted_industry", F.lit(None).cast("string")
            )
        )

    indexer = StringIndexer(
        inputCol="industry", outputCol="label", stringOrderType="frequencyDesc"
    ).fit(train_df)
    industries = list(indexer.labelsArray[0])
    stages = [
        build_hashing_tf("tokens", "features"),
        NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_industry", labels=industries
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train_df))
    scored = _predict(model, tokenized)
    industry = F.col("industry")
    report = scored.filter("role = 'test'").agg(
        F.count("*").alias("n_test"),
        F.avg((industry == F.col("predicted_industry")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((industry == industries[0]).cast("int")).alias("baseline_accuracy"),
    )
    return save_model_and_report(model, scored, report, root)
