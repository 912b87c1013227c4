"""Tests for pages that arrive after a full run: what is re-read, what is recomputed, and parity with a fresh run."""

import dataclasses
import re
from pathlib import Path

import pytest
from hiremill.plans.late_pages import read_merged
from hiremill.plans.output import Output
from hiremill.sinks import files
from hiremill.sinks.page_store import build_run_predicate
from tests.pages import detail, feed
from tests.support import (
    at,
    read_csv_records,
    get_final_plan,
    to_sorted_tuples,
)

SLUGS = [f"firm{index}" for index in range(16)]


def read_saved_job_ids(output: Output) -> dict[tuple[str, str], str | None]:
    """Return job ids keyed by (company, title), asserting that the merged result and both daily outputs agree."""
    jobs = to_sorted_tuples(read_merged(output), "company", "job_name", "job_id")
    assert to_sorted_tuples(output.jobs.read(), "company", "job_name", "job_id") == jobs
    csv_keys = sorted(
        (row["company"], row["job_name"])
        for row in read_csv_records(output.jobs.csv_path)
    )
    assert csv_keys == [job[:2] for job in jobs]
    assert len(set(jobs)) == len(jobs)
    return {(company, title): job_id for company, title, job_id in jobs}


def test_bucketed_join_does_not_shuffle_stored_details(strained, table, tmp_path):
    pages = Output(strained, str(tmp_path / "it's 100%")).pages()
    for batch_id, job_id in ((1, "1"), (2, "2")):
        detail_rows = (
            detail(slug, "a", job_id, fetched_at=at(batch_id)) for slug in SLUGS
        )
        pages.details.add(table("detail_pages", *detail_rows), batch_id)
    links = table("detail_pages", detail("firm1", "a")).selectExpr(
        "run_id", "url AS link_url"
    )
    jobs = pages.attach_details(links, build_run_predicate(links))
    plan = get_final_plan(jobs)
    assert (
        "Bucketed: true" in plan
        and len(re.findall("Exchange hashpartitioning", plan)) == 1
    )
    assert to_sorted_tuples(jobs, "job_id") == [("2",)]
