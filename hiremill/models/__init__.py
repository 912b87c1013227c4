"""Spark ML models that impute missing pay, industry and role family values."""
