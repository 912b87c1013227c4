"""Validate approximate and nondeterministic queries against exact values or held-out rows."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from hiremill.models.common import load_model
from hiremill.models.industry import predict_industry, train_industry_model
from hiremill.models.pay import estimate_pay, train_pay_model
from hiremill.models.roles import assign_roles, train_role_model
from hiremill.operators.similarity import find_similar_companies
from hiremill.plans.sketches import estimate_distinct, save_sketches
from hiremill.reports.market import frequent_titles
from hiremill.sources.tables import read_table
from tests import brute_force
from tests.support import load, collect_dicts, to_sorted_tuples


def get_latest_tag_sets(companies: list[dict]) -> dict[str, set]:
    sorted_rows = sorted(
        companies, key=lambda row: (row["snapshot_date"], row["row_id"])
    )
    latest_tags = {
        row["slug"].lower(): row["tags"] or []
        for row in sorted_rows
        if row["slug"] is not None
    }
    return {
        key: {tag.strip().lower() for tag in tags if tag and tag.strip()}
        for key, tags in latest_tags.items()
    }


def assert_nearest_neighbours(result, tags: dict[str, set], min_score_ratio: float = 1):
    def jaccard_similarity(left: str, right: str) -> float:
        return len(tags[left] & tags[right]) / len(tags[left] | tags[right])

    neighbours = defaultdict(list)
    for key, rank, other, score in to_sorted_tuples(result):
        assert (
            other != key
            and other not in neighbours[key]
            and score == jaccard_similarity(key, other)
        )
        neighbours[key].append(other)
        assert rank == len(neighbours[key])
    actual_scores, best_scores = [], []
    for key in tags:
        candidate_scores = [
            jaccard_similarity(key, other)
            for other in tags
            if other != key and tags[key] & tags[other]
        ]
        scores = [jaccard_similarity(key, other) for other in neighbours[key]]
        assert scores == sorted(scores, reverse=True) and len(scores) == min(
            len(candidate_scores), 5
        )
        actual_scores += scores
        best_scores += sorted(candidate_scores, reverse=True)[:5]
    assert (
        actual_scores == best_scores
        if min_score_ratio == 1
        else sum(actual_scores) >= min_score_ratio * sum(best_scores)
    )


@pytest.mark.parametrize(
    "lengths, share",
    [([1, 2, 3, 5, 9], 1), ([1, 2, 3, 5, 9, 12, 40], 0.95), ([14, 20], 0.95)],
)
def test_similar_companies_with_long_tag_lists(table, lengths, share):
    rng = Random(5)
    sizes = rng.choices(lengths, k=150)
    rows = [
        {"slug": f"c{n}", "tags": [f"t{tag}" for tag in rng.sample(range(60), size)]}
        for n, size in enumerate(sizes)
    ]
    companies = table("company_snapshots", *rows)
    assert_nearest_neighbours(
        find_similar_companies(companies),
        get_latest_tag_sets(collect_dicts(companies)),
        share,
    )


def test_approx_distinct_counts_are_within_tolerance(data_dir, result_of):
    jobs = load(data_dir, "job_snapshots")
    estimates = result_of("approx_distinct_postings").to_pylist()
    assert {row["snapshot_date"]: row["n_records"] for row in estimates} == Counter(
        job["snapshot_date"] for job in jobs
    )
    for row in estimates:
        cumulative_jobs = [
            job for job in jobs if job["snapshot_date"] <= row["snapshot_date"]
        ]
        daily_jobs = [
            job
            for job in cumulative_jobs
            if job["snapshot_date"] == row["snapshot_date"]
        ]
        for suffix, subset in (("", daily_jobs), ("_to_date", cumulative_jobs)):
            exact = [
                len({job["link_url"] for job in subset}),
                len({job["company"].lower() for job in subset}),
            ]
            assert [
                row[f"postings{suffix}"],
                row[f"companies{suffix}"],
            ] == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_merge_across_snapshot_dates(spark, tmp_path):
    for day, start_id in (
        ("2025-03-03", 0),
        ("2025-03-10", 100_000),
        ("2025-03-10", 100_000),
    ):
        links = spark.range(start_id, start_id + 200_000)
        save_sketches(
            links.selectExpr(
                f"DATE '{day}' snapshot_date", "string(id) link_url", "'A' company"
            ),
            str(tmp_path),
        )
    estimates = to_sorted_tuples(
        estimate_distinct(spark, str(tmp_path)), "postings_to_date"
    )
    assert [count for (count,) in estimates] == pytest.approx(
        [200_000, 300_000], rel=0.05
    )


def test_approx_latency_percentiles_are_within_tolerance(data_dir, result_of):
    groups = defaultdict(list)
    for attempt in {
        (row["request_id"], row["attempt"]): row
        for row in load(data_dir, "fetch_attempts")
    }.values():
        if attempt["elapsed_ms"] is not None:
            page_type = "listing" if attempt["url"].endswith("/jobs") else "detail"
            groups[attempt["started_at"].date(), page_type].append(
                attempt["elapsed_ms"]
            )
    actual = to_sorted_tuples(result_of("approx_fetch_latency"))
    assert [row[:2] for row in actual] == sorted(groups)
    for day, page_type, count, *estimates, max_latency in actual:
        latencies = sorted(groups[day, page_type])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                estimate
                in latencies[
                    max(math.floor((quantile - 0.005) * count) - 1, 0) : math.ceil(
                        (quantile + 0.005) * count
                    )
                    + 1
                ]
            )


def assert_frequency_estimates(result, names: list[str | None]):
    counts = Counter(
        " ".join(name.lower().split()) for name in names if name and name.strip()
    )
    total = counts.total()
    actual = to_sorted_tuples(result)
    assert {title for title, count in counts.items() if count >= 0.005 * total} <= {
        title for title, _, _ in actual
    }
    for title, estimate, reported_total in actual:
        assert reported_total == total and counts[title] >= 0.004 * total
        assert abs(estimate - counts[title]) <= math.ceil(0.001 * total)


def test_frequent_titles(data_dir, result_of):
    assert_frequency_estimates(
        result_of("frequent_job_titles"),
        [job["job_name"] for job in load(data_dir, "job_snapshots")],
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 251 = 1 THEN 'too few' ELSE string(id) END"
    jobs = spark.range(300_000).selectExpr(f"{title_expr} AS job_name")
    assert_frequency_estimates(
        frequent_titles(jobs), jobs.toArrow()["job_name"].to_pylist()
    )


@pytest.mark.parametrize("closed_pay", [[], [0.0], [90.0], [90.0, 90.0], [80.0, 100.0]])
def test_pay_model_with_minimal_training_data(spark, tmp_path, closed_pay):
    rows = [
        ("open", True, 500.0),
        *((f"closed{n}", False, pay) for n, pay in enumerate(closed_pay)),
    ]
    null_columns = "job_name min_experience job_type location industry latest_funding_stage".split()
    postings = spark.createDataFrame(
        rows, "link_url string, is_open boolean, pay_k double"
    )
    training = train_pay_model(
        postings.selectExpr("*", *(f"string(NULL) AS {name}" for name in null_columns)),
        str(tmp_path),
    )
    ((estimate,),) = to_sorted_tuples(training.scored, "predicted_k")
    assert estimate == (
        pytest.approx(np.mean(closed_pay), abs=1) if closed_pay else None
    )
    assert estimate != 0


def test_pay_model_learns_from_rare_words_and_secondary_locations(spark, tmp_path):
    common = [
        (" ".join(f"w{(index + offset) % 1500}" for offset in range(9)), "Oslo", 100.0)
        for index in range(1500)
    ]
    rare = [
        ("rare", "Oslo", 300.0),
        ("plain", "Oslo / Lima", 30.0),
        ("plain", "Oslo", 100.0),
    ]
    postings = spark.createDataFrame(
        common + rare * 3, "job_name string, location string, pay_k double"
    )
    null_columns = (
        "link_url min_experience job_type industry latest_funding_stage".split()
    )
    postings = postings.selectExpr(
        "*", "false AS is_open", *(f"string(NULL) AS {name}" for name in null_columns)
    )
    train_pay_model(postings, str(tmp_path))
    scored = estimate_pay(
        load_model(str(tmp_path)),
        postings.filter("job_name IN ('rare', 'plain')").distinct(),
    )
    assert [
        estimate for (estimate,) in to_sorted_tuples(scored, "predicted_k")
    ] == pytest.approx([30, 100, 300], rel=0.2)


def test_industry_model_beats_majority_class_baseline_and_can_be_loaded(
    spark, data_dirs, table, tmp_path
):
    training = train_industry_model(
        read_table(spark, data_dirs["sample"], "company_snapshots"), str(tmp_path)
    )
    rows = to_sorted_tuples(training.scored, "role", "industry", "predicted_industry")
    label_counts = Counter(industry for split, industry, _ in rows if split == "train")
    held_out = [
        (industry, predicted) for split, industry, predicted in rows if split == "test"
    ]
    accuracy = np.mean([industry == predicted for industry, predicted in held_out])
    assert (
        accuracy
        >= np.mean(
            [
                industry == max(label_counts, key=label_counts.get)
                for industry, _ in held_out
            ]
        )
        + 0.2
    )
    assert to_sorted_tuples(training.report, "model_accuracy") == [
        (pytest.approx(accuracy),)
    ]
    ((label,),) = to_sorted_tuples(
        predict_industry(load_model(str(tmp_path)), table("company_snapshots", {})),
        "predicted_industry",
    )
    assert label in label_counts


def test_every_company_is_assigned_an_industry_from_the_training_labels(
    data_dir, result_of
):
    rows = to_sorted_tuples(result_of("predict_industry"))
    assert [row[0] for row in rows] == sorted(
        get_latest_tag_sets(load(data_dir, "company_snapshots"))
    )
    assert {row[3] for row in rows} <= {
        industry for _, split, industry, _ in rows if split == "train"
    }


@pytest.mark.parametrize("year, expected", [(2021, "Health"), (2020, None)])
def test_industry_model_with_one_labelled_company(table, tmp_path, year, expected):
    companies = table(
        "company_snapshots",
        {"slug": "a", "industry": "Health", "founded_year": year},
        {"slug": "b"},
    )
    assert (
        to_sorted_tuples(
            train_industry_model(companies, str(tmp_path)).scored, "predicted_industry"
        )
        == [(expected,)] * 2
    )


def test_role_clusters_are_compact_and_converged(data_dir, result_of):
    rows = to_sorted_tuples(result_of("cluster_job_roles"))
    assert [link for link, _, _ in rows] == sorted(
        {job["link_url"] for job in load(data_dir, "job_snapshots")}
    )
    titles = [
        (frozenset(map(str.lower, re.findall("[A-Za-z]+", name or ""))), role)
        for _, name, role in rows
    ]
    assert all(role in range(20) if words else role is None for words, role in titles)
    assert len(set(titles)) == len(dict(titles))
    vocabulary = sorted({word for words, _ in titles for word in words})
    if vocabulary:
        vectors = np.array(
            [
                [(word in words) / len(words) ** 0.5 for word in vocabulary]
                for words, _ in titles
                if words
            ]
        )
        _, roles = np.unique(
            [role for words, role in titles if words], return_inverse=True
        )
        distances = np.array(
            [
                ((vectors - vectors[roles == role].mean(0)) ** 2).sum(1)
                for role in range(roles.max() + 1)
            ]
        )
        assigned_distances = distances[roles, np.arange(len(roles))]
        assert np.mean(assigned_distances <= distances.min(0) + 1e-12) >= 0.95
        assert (
            assigned_distances.sum() <= 0.65 * ((vectors - vectors.mean(0)) ** 2).sum()
        )


def test_role_clusters_are_saved_with_their_top_terms(table, tmp_path):
    jobs = table(
        "job_snapshots",
        {"link_url": "a", "job_name": "Night Baker"},
        {"link_url": "b", "job_name": "Pilot"},
    )
    training = train_role_model(jobs, str(tmp_path))
    words_by_role = dict(
        to_sorted_tuples(training.report.filter("settled"), "role_id", "typical_words")
    )
    predictions = assign_roles(
        load_model(str(tmp_path)), table("job_snapshots", {"job_name": "Senior baker"})
    )
    assert [
        sorted(words_by_role[role])
        for (role,) in to_sorted_tuples(predictions, "role_id")
    ] == [["baker", "night"]]


def test_role_model_reports_non_convergence(spark, data_dirs, tmp_path):
    jobs = read_table(spark, data_dirs["sample"], "job_snapshots")
    training = train_role_model(jobs, str(tmp_path), max_iterations=1)
    assert set(to_sorted_tuples(training.report, "settled")) == {(False,)}


def test_every_posting_emits_exactly_one_alert(data_dir, result_of):
    alerts = to_sorted_tuples(result_of("stream_new_postings"))
    columns = ("company", "link_url", "page_id", "job_name")
    links = {
        tuple(link[column] for column in columns)
        for link in brute_force.discover_job_links(data_dir)
    }
    assert set(alerts) <= links
    assert [alert[:2] for alert in alerts] == sorted({link[:2] for link in links})
