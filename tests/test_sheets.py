"""Tests for converting companies to sheets and reading them back at a cost proportional to data size."""

import json
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremill.execution import materialize
from hiremill.functions import json_leaves
from hiremill.operators.sheets import Sheets, companies_to_sheets
from hiremill.sinks.sheet_files import read_sheets, write_sheets
from hiremill.sources.feeds import scan_companies, with_leaves
from tests.support import to_sorted_tuples

TEXTS = st.lists(
    st.sampled_from(["a", ".", '"', "\\", "\n", "é", "🚀", "\ud83d", "\ude80", "ud83d"])
).map("".join)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)


def test_read_sheets_tolerates_application_config_set_on_running_session(
    spark, tmp_path
):
    headers_df = spark.range(2).selectExpr("id AS workspace_id", "array('a') AS header")
    records_df = spark.range(1).selectExpr(
        "id AS workspace_id", "1L AS record_no", "array('x') AS cells"
    )
    write_sheets(Sheets(headers_df, records_df), f"{tmp_path}/sheets")
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its options to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "3g"
    )
    assert to_sorted_tuples(read_sheets(session, f"{tmp_path}/sheets").headers) == [
        (0, ["a"]),
        (1, ["a"]),
    ]
    assert to_sorted_tuples(
        read_sheets(session, f"{tmp_path}/sheets", keep_empty=False).headers
    ) == [(0, ["a"])]


def test_reading_many_small_sheets_avoids_one_task_per_file(spark, tmp_path):
    workspaces_df = spark.range(100)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    headers_df = workspaces_df.selectExpr("id AS workspace_id", "array('a') AS header")
    records_df = workspaces_df.selectExpr(
        "id AS workspace_id", "1L AS record_no", "array(string(id)) AS cells"
    )
    write_sheets(Sheets(headers_df, records_df), f"{tmp_path}/sheets")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        sheets = read_sheets(spark, f"{tmp_path}/sheets")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) < 20
    assert to_sorted_tuples(sheets.headers) == to_sorted_tuples(
        headers_df
    ) and to_sorted_tuples(sheets.records) == to_sorted_tuples(records_df)


def test_columns_are_ordered_by_first_appearance(table):
    body = '[{}, {"z": 1, "y": {"x": 2}, "w": 3}, {"a": 4, "w": 5, "z": 6}]'
    companies_df = materialize(
        with_leaves(scan_companies(table("company_feeds", {"body": body})))
    )
    assert to_sorted_tuples(
        companies_to_sheets(companies_df, ["feed_id"]).headers, "header"
    ) == [(["z", "y.x", "w", "a"],)]


@settings(deadline=None, database=None)
@given(st.dictionaries(TEXTS, VALUES, max_size=3))
def test_batch_leaf_extraction_matches_token_scanner(value):
    text = json.dumps(value)
    assert json_leaves._extract_leaves_batch([text]) == [json_leaves._scan_leaves(text)]


@pytest.mark.parametrize(
    "text",
    [
        r'{"a": {"x": -0}, "a": {"y": 1.50}, "a.x": [1E+2, {"k": "\u00e9\/", "k": null}, [], {}], "": {"": true}}',
        # Synthetic input: an escaped backslash makes a lone surrogate look like a complete pair.
        r'{"a": "\\ud83d\uDE80"}',
        '{"a":' * 20_000 + "1" + "}" * 20_000,
    ],
    ids=["repeats", "half a pair", "deep"],
)
def test_batch_leaf_extraction_matches_token_scanner_on_edge_cases(text):
    assert json_leaves._extract_leaves_batch([text]) == [json_leaves._scan_leaves(text)]
