"""Fuzzy matching of job company labels to company names, within an edit distance of 1.

Two strings are at most one edit apart exactly when they share a *pattern*: one of the strings, either
unchanged or with one character replaced by a wildcard. Company names are deduplicated to the latest row
per pattern before the join, which avoids pairwise comparison without missing any candidate.

A string expands to up to three patterns per character, but Spark's size estimates ignore this growth.
Patterns are therefore counted up front, repartitioned accordingly, and never broadcast.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.operators.keyed import join_skewed, get_latest_per_key
from hiremill.operators.snapshots import RECENCY_ORDER

WILDCARD = b"*"
PATTERNS_PER_TASK = 1_000_000
_DIGEST_BYTES = 32


def normalize_name(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, lowercased and cast to binary, which is cheaper to slice than a string."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", "")).cast("binary")


def _hash_if_long(value: Column) -> Column:
    """Hash long values so that shuffle size is linear rather than quadratic in the name length."""
    return F.when(F.length(value) < _DIGEST_BYTES, value).otherwise(
        F.unhex(F.sha2(value, 256))
    )


def _explode_positions(normalized_names: DataFrame, n_partitions: int) -> DataFrame:
    """Explode to one row per character of ``plain`` plus one for its end, with the 1-based position in ``place``."""
    repartitioned = normalized_names.filter("length(plain) > 0").repartition(
        n_partitions, "plain"
    )
    return repartitioned.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("plain") + 1))
    )


def _task_count(names: DataFrame, labels: DataFrame) -> int:
    n_positions = F.length("plain").cast("bigint") + 1
    pattern_counts = names.select(n_positions.alias("n_patterns")).union(
        labels.select(3 * n_positions)
    )
    (n_patterns,) = pattern_counts.select(F.zeroifnull(F.sum("n_patterns"))).first()
    return max(
        math.ceil(n_patterns / PATTERNS_PER_TASK),
        names.sparkSession.sparkContext.defaultParallelism,
    )


def _build_edit_pattern(replacement: bytes, n_removed: int) -> Column:
    return _hash_if_long(
        F.overlay("plain", F.lit(replacement), "place", F.lit(n_removed))
    )


def _build_name_patterns(names: DataFrame, n_partitions: int) -> DataFrame:
    """Generate the patterns of company names and keep the latest company row per pattern."""
    pattern = F.when(
        F.col("place") > F.length("plain"), _hash_if_long(F.col("plain"))
    ).otherwise(_build_edit_pattern(WILDCARD, 1))
    patterns = _explode_positions(names, n_partitions).select(
        pattern.alias("pattern"), *RECENCY_ORDER
    )
    return get_latest_per_key(
        patterns.repartition(n_partitions, "pattern"), ["pattern"], RECENCY_ORDER
    )


def _build_label_patterns(labels: DataFrame, n_partitions: int) -> DataFrame:
    """Generate the lookup patterns for each ``form``, with the edit ``distance`` that a match implies."""
    at_end = F.col("place") > F.length("plain")

    def build_probe(pattern: Column, distance: Column) -> Column:
        return F.struct(pattern.alias("pattern"), distance.alias("distance"))

    probes = F.array(
        build_probe(_build_edit_pattern(WILDCARD, 1), F.lit(1)),
        build_probe(_build_edit_pattern(WILDCARD, 0), F.lit(1)),
        # Deleting past the last character is a no-op, which yields the exact-match pattern.
        build_probe(_build_edit_pattern(b"", 1), (~at_end).cast("int")),
    )
    patterns = _explode_positions(
        labels.select("form", "plain").distinct(), n_partitions
    ).select("form", F.inline(probes))
    return patterns.repartition(n_partitions, "pattern")


def suggest_matches(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Suggest the closest company row, if any, for each ``company`` label that has no exact name match.

    Edit distance is measured between normalised names and is 0 or 1. Ties go to the latest row.
    """
    names = companies.select(F.col("name").alias("company")).distinct()
    unmatched = materialize(
        jobs.select("company")
        .distinct()
        .join(names.withColumn("known", F.lit(True)), "company", "left")
        .filter("known IS NULL")
        .select(
            "company",
            normalize_name("company").alias("plain"),
            _hash_if_long(normalize_name("company")).alias("form"),
        )
    )
    normalized_names = materialize(
        get_latest_per_key(
            companies.select(normalize_name("name").alias("plain"), *RECENCY_ORDER),
            ["plain"],
            RECENCY_ORDER,
        )
    )
    n_partitions = _task_count(normalized_names, unmatched)
    candidates = _build_label_patterns(unmatched, n_partitions).join(
        _build_name_patterns(normalized_names, n_partitions).hint("merge"), "pattern"
    )
    best_matches = candidates.groupBy("form").agg(
        F.max_by("row_id", F.struct(-F.col("distance"), *RECENCY_ORDER)).alias(
            "row_id"
        ),
        F.min("distance").alias("distance"),
    )
    suggestions = best_matches.join(
        companies.select("row_id", "name", "slug").hint("merge"), "row_id"
    )
    return join_skewed(unmatched, suggestions, ["form"]).select(
        "company", F.col("row_id").alias("company_row_id"), "name", "slug", "distance"
    )
