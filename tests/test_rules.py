"""Tests for value-level transformation rules on handwritten cases. The malformed inputs are synthetic."""

import json
from datetime import date
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremill import JobBoard
from hiremill.functions import csv_text, detail_page, json_values, pay, urls
from hiremill.functions.job_fields import experience_text, experience_years, is_remote
from hiremill.operators import details, links
from hiremill.operators.enrich import enrich_by_name
from hiremill.operators.fetches import resolve_requests
from hiremill.operators.jobs import assemble_jobs
from hiremill.operators.name_matching import suggest_matches
from hiremill.operators.records import with_unescaped_descriptions, with_salary_bounds
from hiremill.operators.repair import repair_jobs
from hiremill.sources.feeds import flatten_records, scan_companies
from tests import brute_force
from tests.pages import detail, make_embedded_json, listing
from tests.support import SITE, collect_dicts, to_sorted_tuples

FEW_LARGE_EXAMPLES = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_rule(spark, rule, inputs, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, value {data_type}")
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("place", rule(F.col("value")).alias("result"))
        )
    ]


def assert_rule(spark, rule, cases: dict):
    assert dict(zip(cases, evaluate_rule(spark, rule, cases))) == cases


def test_salary_bounds_ignore_units(table):
    cases = {
        "$100K - $165K": (100, 165, False),
        "$120K": (120, 120, False),
        "₹1.5M - ₹3M INR": (1.5, 3, False),
        "$6,000 / monthly": (6000, 6000, False),
        "$50 - $70 / hr.": (50, 70, False),
        "$100K – $165K": (100165, 100165, False),
        "Neg. - D.O.E.": (None, None, True),
        "Competitive": (None, None, False),
        None: (None, None, False),
    }
    bounds_df = with_salary_bounds(
        table("job_snapshots", *({"salary_range": text} for text in cases))
    )
    actual = to_sorted_tuples(
        bounds_df, "salary_range", "salary_min", "salary_max", "parse_failed"
    )
    assert {text: tuple(rest) for text, *rest in actual} == cases


def test_experience_parsing(spark):
    assert_rule(
        spark,
        experience_text,
        {"Any (new grads ok)": "0", "3-5 years": "3", "Senior": "Senior", "": None},
    )
    assert_rule(
        spark, experience_years, {"06+ years": 6, "Senior": None, "9999999999": None}
    )


def test_remote_flag_is_case_sensitive(spark):
    assert_rule(
        spark, is_remote, {"Austin / Remote": True, "remote-first": False, None: False}
    )


def test_company_name_and_listing_url_from_slug(spark):
    name_cases = {
        "/companies/blue-SKY/jobs": "Blue-sky",
        "/companies//companies/élan": "Élan",
        "/about": "未知公司",
    }
    assert_rule(
        spark,
        lambda url: urls.slug_to_company_name(urls.extract_company_slug(url)),
        name_cases,
    )
    path_cases = {
        "a": "a/jobs",
        "a//": "a/jobs",
        "a/jobs": "a/jobs",
        "a/jobs/": "a/jobs/jobs",
    }
    assert_rule(
        spark,
        urls.listing_url,
        {slug: f"{SITE}/companies/{path}" for slug, path in path_cases.items()},
    )


def test_job_id_pattern_takes_precedence_over_position(spark):
    cases = {
        "signup_job_id%3D11 signup_job_id=22": "22",
        "signup_job_id= signup_job_id%253D03": "03",
        "none": None,
    }
    assert_rule(spark, detail_page.job_id, cases)


def test_job_description_uses_only_first_meta_tag(spark):
    meta_tag = '<meta content="{}" name="description">'.format
    cases = {
        meta_tag("Job Description\n Build it "): "Build it",
        meta_tag("About us") + meta_tag("Job Description Build it"): None,
        '<meta name="description" content="Job Description Build it">': None,
    }
    assert_rule(spark, detail_page.job_description, cases)


def test_one_null_attribute_nulls_all_attributes_unless_recovered(table):
    # Hundreds of partial matches on one line would cause catastrophic backtracking in a naive regex.
    pages_df = table(
        "detail_pages", {"html": make_embedded_json(school_year=None) * 300}
    )
    attribute_cols = list(detail_page.ATTRIBUTE_KEYS)
    assert to_sorted_tuples(details.with_attributes(pages_df), *attribute_cols) == [
        (None,) * 5
    ]
    recovered = to_sorted_tuples(
        details.with_recovered_attributes(pages_df), *attribute_cols, "recovered"
    )
    assert recovered == [("$100K - $120K", "1%", "3+ years", None, "No", True)]


CARD_TEMPLATE = '<div class="job"><h4 class="job-title">Card</h4>{}</div>'.format
ANCHOR_TEMPLATE = '<a href="/companies/acme/jobs/{}">{}</a>'.format


def test_extracts_links_and_titles_from_listing_pages(table):
    cases = {
        CARD_TEMPLATE("<a href=/x></a>") + ANCHOR_TEMPLATE("a", "Loose"): ["Card"],
        CARD_TEMPLATE("<a name=top></a><a href=/x></a>")
        + ANCHOR_TEMPLATE("a", "Loose"): ["Loose"],
        CARD_TEMPLATE(CARD_TEMPLATE("<a href=/x>")): ["Card", "Card"],
        ANCHOR_TEMPLATE("Ab1-3d-artist", "")
        + ANCHOR_TEMPLATE("Ab1", "")
        + ANCHOR_TEMPLATE("a/", "Slash"): ["3D Artist", "未命名职位"],
        "<div><p><b>"
        + ANCHOR_TEMPLATE("x-far", "")
        + "</b></p><h4>Near</h4></div>": ["Near"],
        "<div><p><b><i>"
        + ANCHOR_TEMPLATE("x-far", "")
        + "</p><h4>Near</h4></div>": ["Far"],
        "<div><h4>Outer</h4><p><h4> </h4>"
        + ANCHOR_TEMPLATE("x-url", "")
        + "</p></div>": ["Url"],
        "<A title='a>b' HREF = /COMPANIES/ACME/JOBS/x>1 < 2 &amp;<style>p{}</style><![x]> 3</A\n>": [
            "1 < 2 & 3"
        ],
        '<a href="/companies/acme/jobs/x-closed"/>after': ["Closed"],
        ANCHOR_TEMPLATE("a", "Whole") + '<a href="/companies/acme/jobs/cut': ["Whole"],
        "<!-- " + ANCHOR_TEMPLATE("a", "Hidden"): [],
        "<div>" * 20_000 + ANCHOR_TEMPLATE("a", "Deep") + "</p>" * 20_000: ["Deep"],
    }
    pages_df = table("listing_pages", *(listing("acme", html=html) for html in cases))
    actual = to_sorted_tuples(links.with_links(pages_df), "page_id", "links.job_name")
    assert [titles for _, titles in actual] == list(cases.values())


def test_assemble_jobs_keeps_jobs_that_fail_to_fetch_or_parse(table):
    listings_df = table(
        "listing_pages", listing("acme", "empty", "fine", "lost", "no-id", "odd-pay")
    )
    detail_rows = [
        detail("acme", "empty", html=""),
        detail("acme", "fine", "1"),
        detail("acme", "fine", "2"),
    ]
    detail_rows += [
        detail("acme", "lost", run_id=2),
        detail("acme", "no-id", ""),
        detail("acme", "odd-pay", salary="T.B.D."),
    ]
    jobs_df = assemble_jobs(listings_df, table("detail_pages", *detail_rows))
    assert to_sorted_tuples(
        jobs_df, "job_name", "status", "job_id", "salary_max", "is_remote"
    ) == [
        ("empty", "fetch_failed", None, None, False),
        ("fine", "ok", "2", 120, True),
        ("lost", "fetch_failed", None, None, False),
        ("no-id", "no_id", None, 120, True),
        ("odd-pay", "parse_error", None, None, None),
    ]


def test_assemble_jobs_supports_custom_job_board(table):
    board = JobBoard(
        "https://b.example",
        "https://go.example/",
        "role",
        "name",
        "ref.id",
        "Where (city)",
    )
    card = '<div class="role"><h4 class="name">Baker</h4><a href="/p/1"></a></div>'
    page = {
        "url": "https://b.example/p/1",
        "html": "refxid=4 ref.id=5 <div><strong>Where (city)</strong></div><span>Oslo</span>",
    }
    jobs_df = assemble_jobs(
        table("listing_pages", listing("acme", html=card)),
        table("detail_pages", page),
        board,
    )
    assert to_sorted_tuples(jobs_df, "job_name", "apply_url", "location") == [
        ("Baker", "https://go.example/5", "Oslo")
    ]


def test_resolve_requests_applies_retry_policy(table):
    timeout = {"error": "timeout"}
    ok = {"http_status": 200}
    requests = [
        [{"http_status": 504}, timeout, ok],
        [{"http_status": 500}, ok],
        [timeout] * 3 + [ok],
        [timeout],
        [{}],
    ]
    attempts = [
        {"request_id": i, "attempt": n, **row}
        for i, rows in enumerate(requests)
        for n, row in enumerate(rows, 1)
    ]
    resolved = to_sorted_tuples(
        resolve_requests(table("fetch_attempts", *attempts)),
        "request_id",
        "outcome",
        "attempt",
    )
    assert resolved == [
        (0, "ok", 3),
        (1, "failed", 1),
        (2, "exhausted", 3),
        (3, "incomplete", 1),
        (4, "failed", 1),
    ]


def test_enrich_by_name_coalesces_renames_and_drops_columns(spark):
    jobs_df = spark.createDataFrame(
        [("A", "Oslo"), ("B", "Rome"), ("Datahub", "Bern"), (None, "Riga")],
        ["company", "location"],
    )
    companies_df = spark.createDataFrame(
        [
            (1, "A", "Lima", "u", "x"),
            (2, "B", None, "u", "y"),
            (3, "DataHub", "Kyiv", "u", "z"),
            (4, None, "Baku", "u", ""),
        ],
        ["id", "Company", "location", "url", "links.blog"],
    )
    enriched_df = enrich_by_name(jobs_df, companies_df)
    assert enriched_df.columns == ["company", "location", "company_id", "links.blog"]
    unmatched = [(None, "Riga", None, None), ("Datahub", "Bern", None, None)]
    assert to_sorted_tuples(enriched_df) == [
        unmatched[0],
        ("A", "Lima", 1, "x"),
        ("B", "Rome", 2, "y"),
        unmatched[1],
    ]
    with pytest.raises(ValueError, match="need the column"):
        enrich_by_name(jobs_df, companies_df.drop("Company"))


def test_long_names_are_matched_without_truncation(table):
    name = "ab" * 200
    expected_distances = {
        name.upper(): 0,
        name + "c": 1,
        name[:-1]: 1,
        name[:-1] + "c": 1,
        name[:-2] + "cc": None,
    }
    jobs_df = table(
        "job_snapshots", *({"company": company} for company in expected_distances)
    )
    assert (
        dict(
            to_sorted_tuples(
                suggest_matches(jobs_df, table("company_snapshots", {"name": name})),
                "company",
                "distance",
            )
        )
        == expected_distances
    )


def test_duplicate_json_key_keeps_last_value_and_lone_surrogate_is_tolerated(table):
    body = '{"n": 2, "b": [7, {"slug": "x", "slug": "y", "z": "\\ud800", "n": [1.50, 1E+2]}], "a": [{"slug": "z"}]}'
    companies_df = scan_companies(table("company_feeds", {"body": body}))
    assert to_sorted_tuples(companies_df, "ord", "position", "slug") == [(1, 0, "y")]
    assert to_sorted_tuples(flatten_records(companies_df), "column_name", "value") == [
        ("n", "[1.50,1E+2]"),
        ("slug", "y"),
        ("z", "?"),
    ]


JSON_TEXT = st.text("a1'\"\\:,{}[] \n中", max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_TEXT, children, max_size=3),
    max_leaves=6,
)


@FEW_LARGE_EXAMPLES
@given(st.lists(JSON_VALUES, min_size=20, max_size=40))
def test_json_type_markers_round_trip(spark, values):
    texts = [json.dumps([value], ensure_ascii=False) for value in values]
    assert (
        evaluate_rule(
            spark,
            lambda text: json_values.strip_type_markers(
                json_values.add_type_markers(text)
            ),
            texts,
        )
        == texts
    )


@FEW_LARGE_EXAMPLES
@given(st.lists(JSON_VALUES, min_size=5, max_size=10))
def test_array_parsing_matches_json_loads_with_one_character_deleted(spark, values):
    def expected_length(text: str) -> int | None:
        try:
            return len(json.loads(text))
        except ValueError:
            return None

    document = json.dumps(values)
    texts = [
        document[:index] + document[index + 1 :] for index in range(len(document) + 1)
    ]
    assert evaluate_rule(
        spark, lambda text: F.size(json_values.parse_array_items(text)), texts
    ) == list(map(expected_length, texts))


@FEW_LARGE_EXAMPLES
@given(st.lists(st.text('a",\r\n 🚀', max_size=14), min_size=100, max_size=200))
def test_csv_splitting_matches_brute_force(spark, texts):
    actual = evaluate_rule(
        spark,
        lambda text: F.transform(csv_text.split_records(text), csv_text.split_cells),
        texts,
    )
    assert actual == list(map(brute_force.parse_csv, texts))


@FEW_LARGE_EXAMPLES
@given(
    st.lists(st.floats(min_value=0, allow_infinity=False), min_size=100, max_size=200)
)
def test_plain_decimal_round_trips_exactly(spark, numbers):
    texts = evaluate_rule(spark, pay.plain_decimal, numbers, "double")
    assert list(map(float, texts)) == numbers
    assert all(
        integer_part.isdigit() and fraction_part.isdigit()
        for integer_part, fraction_part in (text.split(".") for text in texts)
    )


def test_plain_decimal_uses_shortest_representation(spark):
    numbers = [0.0, 0.9, 100.0, 1e7, 100165.0, 1e-5, 2e23, 1e23, 12345678.5, 2.0**60]
    assert evaluate_rule(spark, pay.plain_decimal, numbers, "double") == list(
        map(brute_force.plain_decimal, numbers)
    )


def test_very_long_values_are_not_truncated(spark, table):
    text = 'x"\\,\n' * 200_000
    companies_df = scan_companies(
        table("company_feeds", {"body": json.dumps([{"slug": text}])})
    )
    (company,) = collect_dicts(companies_df)
    assert company["slug"] == json.loads(company["record"])["slug"] == text
    quoted = '"' + text.replace('"', '""') + '"'
    assert evaluate_rule(
        spark,
        lambda content: csv_text.split_cells(csv_text.split_records(content)[0]),
        [quoted],
    ) == [[text]]


def test_feed_with_trailing_text_is_malformed(table):
    suffixes = [
        ',"count":1',
        ',"more":[]',
        ',"complete":null}',
        "}",
        "]",
        " x",
        "[]",
        ",",
        " \n",
    ]
    bodies = [
        document + suffix
        for document in ('[{"slug":"a"}]', '{"all":[{"slug":"a"}]}')
        for suffix in suffixes
    ]
    companies_df = scan_companies(
        table("company_feeds", *({"body": body} for body in bodies))
    )
    assert to_sorted_tuples(companies_df, "feed_id") == [
        (len(suffixes),),
        (2 * len(suffixes),),
    ]


@pytest.mark.parametrize("depth", [990, 999, 1100, 20_000])
def test_deeply_nested_company_is_flattened_without_affecting_others(table, depth):
    nested_json = (
        '{"slug":"a",' + '"k":{' * depth + '"list":[[1.50]]' + "}" * (depth + 1)
    )
    bodies = [
        f' ["é,", {nested_json}\n, {{"slug":"b"}}] ',
        f'{{"all":[{nested_json},{{"slug":"b"}}]}}',
    ]
    companies_df = scan_companies(
        table("company_feeds", *({"body": body} for body in bodies))
    )
    expected = [
        ("a", "k." * depth + "list", "[[1.50]]"),
        ("a", "slug", "a"),
        ("b", "slug", "b"),
    ]
    assert to_sorted_tuples(
        flatten_records(companies_df), "slug", "column_name", "value"
    ) == sorted(expected * 2)


def collect_decoded_texts(table, texts) -> list[tuple]:
    jobs_df = table(
        "job_snapshots",
        *({"hiring_description": text, "job_description": text} for text in texts),
    )
    rows = to_sorted_tuples(
        with_unescaped_descriptions(jobs_df),
        "row_id",
        "hiring_description",
        "pitch_cut",
        "job_description",
    )
    return [row[1:] for row in rows]


def test_descriptions_are_unescaped_only_once(table):
    cases = {
        "&amp;lt; &#x41;&#0066; &AMP; &#0; &#xD800; &#1114112;": "&lt; AB &AMP; &#0; &#xD800; &#1114112;",
        "&nbsp;a\r\nb&#xFEFF;&#128640; ": "a\nb﻿🚀",
        r"a\r\nb\\n\q&#92;t.": "a\nb\\n\\q\t.",
        r"🚀 \ud83d é\u12": r"🚀 \ud83d é\u12",
        "ends in \\\\": "ends in \\",
        "&#32;": None,
        None: None,
    }
    assert [row[:2] for row in collect_decoded_texts(table, cases)] == [
        (description, False) for description in cases.values()
    ]
    assert collect_decoded_texts(table, ["we say \\", "\\"]) == [
        ("we say", True, "we say \\"),
        (None, True, "\\"),
    ]


def test_unescaping_matches_brute_force_on_random_input(table):
    rng = Random(4)
    fragments = [
        *'\\\\&#;xu0n/" \r\n',
        "amp",
        "&#92;",
        "&#x",
        "d83d",
        "\\ude80",
        "\\ud83d",
        "0041",
        "99999999999",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(3000)]
    expected = [
        (
            *brute_force.unescape_description(text, True),
            brute_force.unescape_description(text, False)[0],
        )
        for text in texts
    ]
    assert collect_decoded_texts(table, texts) == expected


def test_failed_records_are_repaired_from_latest_intact_record_as_of_snapshot_date(
    table,
):
    def make_row(day: int, job_id: str, visa: str | None = None) -> dict:
        return {
            "snapshot_date": date(2025, 3, day),
            "job_id": job_id,
            "visa": visa,
            "job_name": f"day {day}",
        }

    jobs = [
        make_row(1, "错误"),
        make_row(3, "未知", ""),
        make_row(3, "7", "old"),
        make_row(3, "8"),
        make_row(9, "错误", "junk"),
        make_row(20, "未知", " "),
    ]
    repaired_df = repair_jobs(table("job_snapshots", *jobs))
    assert to_sorted_tuples(
        repaired_df,
        "row_id",
        "state",
        "donor_row_id",
        "age_days",
        "job_id",
        "visa",
        "job_name",
    ) == [
        (1, "unrepaired", None, None, "错误", None, "day 1"),
        (2, "repaired", 4, 0, "8", None, "day 3"),
        (3, "intact", None, None, "7", "old", "day 3"),
        (4, "intact", None, None, "8", None, "day 3"),
        (5, "repaired", 4, 6, "8", None, "day 9"),
        (6, "intact", None, None, "未知", " ", "day 20"),
    ]
