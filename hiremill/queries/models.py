"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.models.industry import train_industry_model
from hiremill.models.pay import train_pay_model
from hiremill.models.roles import train_role_model
from hiremill.queries.enrichment import enrich_jobs_by_slug
from hiremill.sources.tables import read_table
from hiremill.storage import make_scratch_path


def predict_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pay for every open posting, using a model trained on closed postings."""
    return train_pay_model(
        enrich_jobs_by_slug(spark, data_dir), make_scratch_path(spark, "pay-model")
    ).scored


def predict_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry of every company, including unlabelled ones."""
    companies = read_table(spark, data_dir, "company_snapshots")
    return train_industry_model(
        companies, make_scratch_path(spark, "industry-model")
    ).scored


def cluster_job_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into twenty role families by title."""
    return train_role_model(
        read_table(spark, data_dir, "job_snapshots"),
        make_scratch_path(spark, "role-model"),
    ).scored
