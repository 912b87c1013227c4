"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from hiremill.operators import name_matching
from hiremill.operators.keyed import join_skewed
from hiremill.operators.ordering import with_row_numbers
from hiremill.queries import catalog
from hiremill.sources.result_files import select_current_files
from hiremill.sources.tables import read_table
from tests.support import get_final_plan, session_settings, to_sorted_tuples

QUERIES = catalog()

JVM_MAP_ONLY_QUERIES = """
    company_feed_scan company_worklist extract_job_ids extract_embedded_attributes recover_embedded_attributes
    extract_labelled_fields extract_descriptions normalize_salaries normalize_experience comparable_pay""".split()
PYTHON_MAP_ONLY_QUERIES = """
    extract_job_cards extract_job_anchors discover_job_links flatten_company_records mixed_encoding_csv_scan
    job_csv_scan""".split()


@pytest.fixture
def many_splits(strained):
    """Yield a session whose scans have more input splits than cores, as they do on large tables."""
    split_bytes = 32_768 // strained.sparkContext.defaultParallelism
    with session_settings(
        strained, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        yield strained


@pytest.mark.parametrize("name", JVM_MAP_ONLY_QUERIES + PYTHON_MAP_ONLY_QUERIES)
def test_extraction_never_shuffles_and_calls_python_at_most_once(
    many_splits, data_dirs, name
):
    plan = get_final_plan(QUERIES[name](many_splits, data_dirs["sample"]))
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == (name in PYTHON_MAP_ONLY_QUERIES)


def get_shuffle_inputs(rows) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput (.*)", plan)


def test_file_content_is_never_shuffled(strained, data_dirs):
    current_files_df = select_current_files(
        read_table(strained, data_dirs["sample"], "result_files")
    )
    assert "content" in current_files_df.columns and not any(
        "content#" in columns for columns in get_shuffle_inputs(current_files_df)
    )


@pytest.mark.parametrize("name", ["latest_result_files", "hiring_overview"])
def test_unused_large_text_columns_are_pruned(spark, data_dirs, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        schemas = re.findall(
            "ReadSchema: (.*)",
            get_final_plan(QUERIES[name](spark, data_dirs["sample"])),
        )
    assert schemas and not any(
        "description" in schema or "content" in schema for schema in schemas
    )


@pytest.mark.parametrize(
    "name", ["best_paid_remote_jobs", "top_hiring_companies", "log_digest"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dirs, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(QUERIES[name](spark, data_dirs["sample"])),
    )


def test_name_pattern_join_avoids_broadcast_and_scales_partition_count(
    table, monkeypatch
):
    monkeypatch.setattr(name_matching, "PATTERNS_PER_TASK", 80, raising=False)
    jobs_df = table(
        "job_snapshots", *({"company": f"Acne {number:03}"} for number in range(25))
    )
    companies_df = table(
        "company_snapshots", *({"name": f"Acme {number:03}"} for number in range(25))
    )
    matches_df = name_matching.suggest_matches(jobs_df, companies_df)
    plan = get_final_plan(matches_df)
    assert set(re.findall(r"(\w+Join) \[pattern#", plan)) == {"SortMergeJoin"}
    assert set(re.findall(r"hashpartitioning\(pattern#\d+, (\d+)\)", plan)) == {"10"}
    assert to_sorted_tuples(matches_df, "company", "name", "distance") == [
        (f"Acne {n:03}", f"Acme {n:03}", 1) for n in range(25)
    ]


def skewed_df(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(0, 80_000, 1, 8).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")


def test_skew_join_splits_hot_key_even_when_other_side_is_aggregated(strained):
    size_config_keys = [
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    settings = {
        **dict.fromkeys(size_config_keys, "20k"),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    facts_df = skewed_df(strained)
    lookup_df = facts_df.groupBy("key").agg(F.max("id").alias("newest"))
    with session_settings(strained, settings):
        assert "skew=true" not in get_final_plan(
            facts_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(join_skewed(facts_df, lookup_df, ["key"]))


def test_row_numbering_spreads_skewed_group_across_partitions(strained):
    with session_settings(strained, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = with_row_numbers(skewed_df(strained), ["key"], ["id"], "number")
        partition_sizes = [
            size
            for _, size in to_sorted_tuples(
                numbered_df.groupBy(F.spark_partition_id()).agg(F.count("number"))
            )
        ]
    assert max(partition_sizes) < 0.12 * sum(partition_sizes)
