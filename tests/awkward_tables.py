"""Generate small edge-case tables with ties, nulls, duplicates, skewed keys and malformed content.

All data, including the corrupt documents, is synthetic.
"""

import json
from datetime import date, timedelta
from random import Random

from hiremill.schemas import JOB_HEADERS
from tests.support import SITE, at

SLUGS = [
    "acme",
    "acme",
    "acme",
    "ACME",
    "blue-SKY",
    "a.c+",
    "éclair",
    "nova/",
    "nova",
    "orbit/jobs",
    " pad ",
    "",
]
NAMES = [
    "Acme",
    "Acme",
    "ACME",
    "Blue Sky",
    "Blue-sky",
    "Éclair",
    "Nova",
    "Novas",
    "Orbit",
    "Orbot",
    "—",
    "",
    None,
]
COMPANY_LABELS = [
    "Acme",
    "Acme",
    "Acme",
    "Blue-sky",
    "A.c+",
    "Éclair",
    "Nova",
    "Nov",
    "Orb1t",
    "Acmee",
    "未知公司",
    "",
    " pad ",
]
TITLES = [
    "Data Engineer",
    "data  engineer",
    "\xa0Data\tEngineer ",
    "3D Artist",
    "Ingénieur",
    "工程师",
    "　",
    "",
    None,
]
TEXTS = [
    'say "hi"',
    "a,b",
    " edge ",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    "#hash",
    "🚀",
    "NA",
    '"',
    "",
    None,
]
SALARIES = [
    *[
        "$120K",
        "$120K - $160K",
        "$140K",
        "$0K",
        "$12345K",
        "$120K – $160K",
        "₹2.1M - ₹3.0M INR",
        "$70 - $55 / hr.",
    ],
    *[
        "$6,000 / monthly",
        "$1,23",
        "€5K - $6K",
        "£.90",
        "Neg. - D.O.E.",
        "1-2-.",
        "-",
        "$120K\n",
        "$90K CAD / hourly",
    ],
    *[
        "0.00001 - 200000000000000000000000",
        "12345678.5",
        "123456789012345678",
        "٣",
        "",
        None,
    ],
]
EXPERIENCE = [
    "Any (new grads ok)",
    "Any (new grads ok) ",
    "3-5 years",
    "007",
    "9" * 12,
    "8+",
    "Senior",
    " ",
    "",
    None,
]
LOCATIONS = [
    "Remote",
    "Oslo / Remote (EU) / Remote",
    "remote",
    " Oslo\xa0/ Rome / ",
    "Oslo / Oslo",
    " / ",
    "",
    None,
]
WEBSITES = [
    "https://www.a.example/x",
    "HTTP://A.example",
    "www.b.example",
    "https://parked.example/z",
    "acme",
    "http://",
    None,
]
TAGS = ["AI", " ai ", "B2B", "Cloud", "Drones", "Énergie", "", None]
DAYS = [date(2025, 3, 3) + timedelta(days) for days in (0, 1, 7, 14, 29, 35, 70)]
STATUSES = [(200, None)] * 3 + [
    (504, None),
    (None, "timeout"),
    (200, "timeout"),
    (404, None),
    (504, "other"),
    (None, None),
]
LOG_LINES = [
    "找到 3 个职位",
    "保存 ok",
    "完成",
    "ERROR 12  at\t7",
    "error 9 at 88 ",
    "Exception " + "🚀" * 200,
    "错误",
    "plain",
    "",
]

FEED_VALUES = [
    "7",
    "-0",
    "1.50",
    "1e3",
    "12.0",
    "9" * 19,
    '"7"',
    '"true"',
    "true",
    "null",
    '"{\\"a\\": 1}"',
    '"[1]"',
]
FEED_VALUES += [
    '"it\'s \\"q\\" \\\\"',
    '" \\u00e9\\n🚀"',
    '["x", 1, null, ["y"], {"k": "\\u4e2d"}]',
    "[]",
    "{}",
    '""',
]
NON_OBJECTS = ["7", "null", '"{\\"slug\\": \\"text\\"}"', '[{"slug": "nested"}]']
INVALID_FEEDS = [
    None,
    "",
    "<html>",
    "[]",
    "[1]",
    '{"a": [], "b": [{"slug": "x"}]}',
    '[{"slug": "x"}] x',
    '[{"slug": "x"}',
]
INVALID_FEEDS += [
    '{"a": [{"slug": "x"}], "b": ',
    "[{'slug': 'x'}]",
    '[{"id": 01}]',
    "[{1: 2}]",
    '{"a": {"b": [{}]}}',
    '"[{}]"',
]

LISTING_FRAGMENTS = [
    *[
        '<div class="job">',
        "<DIV CLASS='row job'>",
        '<div class="Job">',
        "<div>",
        "</div>",
        "</div>",
        "<p>",
        "</span>",
    ],
    *[
        '<h4 class="job-title">R&amp;D&nbsp;</h4>',
        '<h4 class="big job-title"> </h4>',
        "<h4>Near <b>by</b></h4>",
        "<h4>",
    ],
    *[
        '<a href="/companies/{slug}/jobs/{posting}">',
        '<a href="{site}/companies/{slug}/jobs/{posting}">\n</a>',
    ]
    * 2,
    *[
        '<A HREF="/COMPANIES/{slug}/JOBS/{posting}"><img src=x></A>',
        '<a href="/companies/{slug}/jobs/x/">no</a>',
    ],
    *[
        '<a href="/companies/other/jobs/x-y">no</a>',
        "<a name=top></a>",
        "<a href></a>",
        "</a>",
        "</a>",
        "Apply",
        "<br>",
    ],
    *[
        '<!-- <a href="/companies/{slug}/jobs/hidden">x</a> -->',
        "<script>'<h4>code</h4>'</script>",
        "</br>",
    ],
]
POSTING_SLUGS = ["a", "a", "b1-3d-artist", "c-", "d--", "e-ÉTÉ-o'neil?x=1"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    generators = {
        "company_feeds": _generate_feeds,
        "crawl_runs": _generate_runs,
        "crawl_tasks": _generate_tasks,
        "task_lines": _generate_log_lines,
        "fetch_attempts": _generate_attempts,
        "listing_pages": _generate_listing_pages,
        "detail_pages": _generate_detail_pages,
        "job_snapshots": _generate_jobs,
        "company_snapshots": _generate_companies,
        "result_files": _files,
        "load_batches": _generate_batches,
        "edited_files": _files,
    }
    return {name: generate(random) for name, generate in generators.items()}


def _generate_rows(random: Random, keys: list[dict], **choices) -> list[dict]:
    """Return one row per key, filling each column in `choices` with a randomly selected value."""
    return [
        {**key, **{column: random.choice(values) for column, values in choices.items()}}
        for key in keys
    ]


def _generate_sequential_keys(column: str, count: int) -> list[dict]:
    return [{column: number} for number in range(1, count + 1)]


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + random.choices(rows, k=len(rows) // 4) + rows[:1] * 20
    random.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_company_json(random: Random) -> str:
    defaults = {
        "slug": json.dumps(random.choice(SLUGS)),
        "name": json.dumps(random.choice(NAMES)),
    }
    keys = [
        "id",
        "slug",
        "name",
        "Name",
        "description",
        "team_size",
        "isHiring",
        "tags",
        "links.careers",
        "website",
    ]
    fields = {
        key: defaults.get(key) if random.random() < 0.85 else None
        for key in keys
        if random.random() < 0.8
    }
    fields["links"] = (
        f'{{"careers": {random.choice(FEED_VALUES)}, "deep": {{"er": {random.choice(FEED_VALUES)}}}}}'
    )
    return (
        "{"
        + ", ".join(
            f'"{key}" : {value or random.choice(FEED_VALUES)}'
            for key, value in fields.items()
        )
        + "}"
    )


def _generate_feeds(random: Random) -> list[dict]:
    def generate_body() -> str:
        items = (
            [_generate_company_json(random) for _ in range(random.randint(1, 9))]
            + random.sample(NON_OBJECTS, 2)
            + ["{}"]
        )
        random.shuffle(items)
        wrapper = random.choice(
            [
                "%s",
                " \n%s\n",
                '{"note": "[1]", "meta": {"a": []}, "z": %s, "a": [{"slug": "no"}]}',
            ]
        )
        return wrapper % ("[" + ",\n".join(items) + "]")

    bodies = [generate_body() for _ in range(12)] + INVALID_FEEDS
    keys = [
        {"feed_id": feed_id, "body": body} for feed_id, body in enumerate(bodies, 1)
    ]
    return _generate_rows(
        random,
        keys,
        workspace_id=[1, 1, 2, 3],
        fetched_at=[at(0), at(1e-6), at(43_199.5), at(43_200), at(3e5)],
    )


def _generate_runs(random: Random) -> list[dict]:
    keys = [
        {"run_id": run_id, "feed_id": feed_id}
        for run_id, feed_id in enumerate([1, 2, 3, 1, 4, 13, 99, 5], 1)
    ]
    limits = [None, 0, 5, 2**31 - 1]
    return _generate_rows(
        random,
        keys,
        started_at=[at(0), at(5)],
        start_index=[0, 0, 1],
        max_companies=limits,
        delay_seconds=[1],
    )


def _generate_tasks(random: Random) -> list[dict]:
    rows = _generate_rows(
        random,
        _generate_sequential_keys("task_id", 160),
        run_id=[1, 1, 2, 3, 4, 77],
        ord=[0, 1, 2, 3, 2**31 - 1],
        slug=SLUGS,
        started_at=[at(seconds) for seconds in (0, 5, 10.5, 43_199.999999)],
        finished_at=[at(seconds) for seconds in (0, 5, 10.5, 20.000001, 600, 50_000)],
        exit_code=[0, 1, 1, -9, None],
        error=[None, "timeout", "other"],
    )
    return _add_duplicates(random, rows)


def _generate_log_lines(random: Random) -> list[dict]:
    streams = [
        (task_id, stream)
        for task_id in [*range(1, 60), 999]
        for stream in ("stdout", "stderr")
    ]
    keys = [
        {"task_id": t, "stream": s, "line_no": n}
        for t, s in streams
        for n in range(1, random.randint(1, 12))
    ]
    return _add_duplicates(random, _generate_rows(random, keys, line=LOG_LINES))


def _generate_attempts(random: Random) -> list[dict]:
    attempts = [
        (request_id, attempt)
        for request_id in range(150)
        for attempt in random.sample(range(5), random.randint(1, 4))
    ]
    keys = [
        dict(
            zip(
                ("request_id", "attempt", "http_status", "error"),
                (*key, *random.choice(STATUSES)),
            )
        )
        for key in attempts
    ]
    urls = [
        f"{SITE}/companies/{slug}/jobs{suffix}"
        for slug in SLUGS
        for suffix in ("", "/a?b")
    ] + [SITE, "/companies/x?y"]
    timestamps = [at(seconds) for seconds in (0, 5, 7, 10.5, 599.999999, 600, 43_200)]
    return _add_duplicates(
        random,
        _generate_rows(
            random,
            keys,
            run_id=[1, 1, 2, 3],
            url=urls,
            started_at=timestamps,
            elapsed_ms=[None, *range(9)],
        ),
    )


def _generate_listing_pages(random: Random) -> list[dict]:
    def generate_page(page_id: int) -> dict:
        slug = random.choice(SLUGS).partition("/")[0]
        fragments = random.choices(LISTING_FRAGMENTS, k=random.randint(0, 30))
        html = "".join(
            fragment.format(site=SITE, slug=slug, posting=random.choice(POSTING_SLUGS))
            for fragment in fragments
        )
        return {
            "page_id": page_id,
            "url": f"{SITE}/companies/{slug}/jobs",
            "html": random.choice([html] * 8 + ["", None]),
        }

    timestamps = [at(0), at(0), at(1e-6), at(100), at(43_200)]
    return _generate_rows(
        random,
        [generate_page(page_id) for page_id in range(1, 121)],
        run_id=[1, 1, 2, 3, 4, 5, 8],
        fetched_at=timestamps,
    )


def _generate_detail_html(random: Random) -> str:
    def generate_attributes() -> str:
        values = [
            random.choice(SALARIES),
            "1% - 2%",
            random.choice(EXPERIENCE),
            "",
            "Yes\r",
        ]
        pairs = list(zip(JOB_HEADERS[5:10], values))[:: random.choice([1, 1, 1, -1])]
        return ",".join(
            f"~{key}~:" + ("null" if value is None else f"~{value}~")
            for key, value in pairs
        )

    text = random.choice(TEXTS) or ""
    fragments = [
        *[
            generate_attributes(),
            generate_attributes(),
            f"hiring_description~:~{text}~",
            "\n",
            "\n",
        ],
        *[
            "signup_job_id=x",
            "signup_job_id=007",
            "signup_job_id%3D11",
            "signup_job_id%253D22",
        ],
        f"<div><strong>Location</strong></div><span> {random.choice(LOCATIONS) or ''}</span>",
        f"<div><strong>Job Type</strong></div><span>{text}</span>",
        f'<meta\ncontent="Job Description {text}" name="description">',
        '<meta content="About" name="description">',
        '<meta name="description" content="Job Description late">',
    ]
    return "".join(random.sample(fragments, random.randint(1, 12))).replace(
        "~", "&quot;"
    )


def _generate_detail_pages(random: Random) -> list[dict]:
    keys = [
        {
            "page_id": n,
            "html": random.choice([_generate_detail_html(random)] * 8 + ["", None]),
        }
        for n in range(1, 401)
    ]
    urls = [
        f"{SITE}/companies/{slug.partition('/')[0]}/jobs/{posting}"
        for slug in SLUGS
        for posting in POSTING_SLUGS
    ]
    timestamps = [at(seconds) for seconds in (-1, 0, 100, 300, 300.000001, 400, 43_300)]
    return _generate_rows(
        random, keys, run_id=[1, 1, 2, 3, 4, 5, 8], url=urls, fetched_at=timestamps
    )


def _generate_jobs(random: Random) -> list[dict]:
    links = [f"{SITE}/companies/acme/jobs/{number}" for number in range(150)]
    return _generate_rows(
        random,
        [{"row_id": row_id} for row_id in random.sample(range(-(10**12), 10**12), 900)],
        snapshot_date=DAYS,
        saved_at=[
            at(days * 86_400 + 43_200 + offset)
            for days in range(-8, 40, 7)
            for offset in (-1e-6, 0)
        ],
        company=COMPANY_LABELS,
        job_name=TITLES * 20 + ["🚀" * 200, "x" * 201],
        link_url=links
        + links[:1] * 70
        + ["", "/companies/a/jobs/", "/companies/a/jobs/b\n", "ÿ", "🚀", "～"],
        apply_url=["https://apply.example.com/jobs/1", "处理时出错", ""],
        job_id=[
            *map(str, range(1000)),
            *["1", "01", "1\n", "", "未知", "错误"] * 20,
            *["未知"] * 1500,
        ],
        salary_range=SALARIES + SALARIES[:4] * 4,
        equity_range=["1%", "2.50% - 0.5%", "1,000%", "1% – 2%", "1K%", "", None],
        min_experience=EXPERIENCE,
        job_type=["Full-time", "Full-time", "Unknown", "", None],
        location=LOCATIONS,
        **dict.fromkeys(
            ["min_school_year", "visa", "hiring_description", "job_description"], TEXTS
        ),
    )


def _generate_companies(random: Random) -> list[dict]:
    return _generate_rows(
        random,
        [{"row_id": row_id} for row_id in random.sample(range(10**6), 400)],
        snapshot_date=[DAYS[1], DAYS[3], DAYS[3] + timedelta(2), DAYS[5], DAYS[5]],
        id=[*range(300), *[1] * 20, *[None] * 300],
        slug=SLUGS * 4 + [f"firm{number}" for number in range(200)] + [None] * 60,
        name=NAMES + ["x" * 90, "Blue-sky"] + [None] * 60,
        website=WEBSITES + [None] * 60,
        location=["", "Rome", None, None],
        team_size=[1, 1, 2, None],
        founded_year=[2020, 2021, 2022, None],
        latest_funding_stage=["Seed", "Seed", "", None],
        industry=["Health", "Unknown", "", None],
        tags=[None, *(random.choices(TAGS, k=random.randint(0, 5)) for _ in range(60))],
        **dict.fromkeys(["one_liner", "long_description", "batch"], TEXTS),
    )


def _generate_csv_content(random: Random, header: list[str]) -> bytes:
    def generate_cell(column: str) -> str:
        is_name_column = column.lower() in ("company", "name", "company_name")
        values = (
            NAMES
            if is_name_column
            else ["TRUE", "false", "12", "-3", "1.", ".5", "1.2.3", *TEXTS]
        )
        text = (
            random.choice(
                values[:2]
                if column == "visa"
                else values[2:6] if column == "team_size" else values
            )
            or ""
        )
        needs_quotes = (
            text.startswith('"') or "," in text or "\n" in text or random.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    field_counts = random.choices(
        [len(header)] * 4 + [0, 2, len(header) + 2], k=random.choice([0, 4, 9, 9])
    )
    lines = [
        "",
        ",".join(header),
        *(",".join(map(generate_cell, (header * 2)[:count])) for count in field_counts),
    ]
    text = random.choice(["\n", "\r\n"]).join(lines) + random.choice(
        ["", "\n", '\n"never closed,\n""']
    )
    return text.encode(
        random.choice(["utf-8", "utf-8", "utf-8-sig", "gbk", "latin-1"]),
        errors="ignore",
    )


def _generate_json_content(random: Random) -> bytes:
    values = [*TEXTS, True, False, 1.5, "true", {"company": "x"}]
    records = [
        {key: random.choice(values) for key in JOB_HEADERS if random.random() < 0.8}
        for _ in range(3)
    ]
    valid_json = json.dumps([*records, "{}", None, {}], ensure_ascii=False).encode()
    return random.choice(
        [valid_json] * 5
        + [
            valid_json[:-1],
            valid_json + b"]",
            b"[]",
            b'{"jobs": [{}]}',
            b'[{"company": "\xe9"}]',
            b"",
        ]
    )


def _files(random: Random) -> list[dict]:
    def generate_jobs_csv() -> bytes:
        extra_columns = random.sample(
            ["id", "location", "", "url", "Company", "workspace_id", "a.b`c"], 3
        )
        return _generate_csv_content(
            random,
            [name for name in JOB_HEADERS if random.random() < 0.9] + extra_columns,
        )

    def generate_companies_csv() -> bytes:
        name_columns = random.sample(
            ["company", "name", "company_name", "Company", "Name", "title", "label"], 2
        )
        return _generate_csv_content(
            random,
            [
                *name_columns,
                "id",
                "slug",
                "location",
                "team_size",
                "isHiring",
                "api",
                "tags",
                "slug",
            ],
        )

    generators = {
        **dict.fromkeys(
            [
                "result/all_jobs_20250101.csv",
                "result/all_jobs_20250102.csv",
                "all_jobs_20250101.csv",
            ],
            generate_jobs_csv,
        ),
        **dict.fromkeys(
            [
                "result/all_jobs_20250101_backup.csv",
                "all_jobs_company_info_20250101_120000.csv",
            ],
            generate_jobs_csv,
        ),
        **dict.fromkeys(
            [
                "result/all_hiring_companies_20250101.csv",
                "all_hiring_companies_20250109.csv",
            ],
            generate_companies_csv,
        ),
        **dict.fromkeys(
            ["all_jobs_company_info_20250102_120000.csv", "all_jobs_20250101.csv\n"],
            lambda: b"\r\n",
        ),
        **dict.fromkeys(
            [
                "result/all_jobs_00250101.json",
                *(
                    f"result/jobs_info/{name}_00250101.json"
                    for name in ("a", "b_1", "c")
                ),
            ]
            + ["result/jobs_info/a_20250102.json", "all_jobs_20250101.json"],
            lambda: _generate_json_content(random),
        ),
    }
    files = [
        (workspace_id, path)
        for workspace_id in range(1, 15)
        for path in generators
        if random.random() < 0.7
    ]
    keys = [
        {"file_id": n, "workspace_id": w, "path": path, "content": generators[path]()}
        for n, (w, path) in enumerate(files)
    ]
    keys.append(
        {"file_id": -1, "workspace_id": 99, "path": "notes.csv", "content": b""}
    )
    return _generate_rows(random, keys, modified_at=[at(0), at(0), at(1e-6)])


def _generate_batches(random: Random) -> list[dict]:
    table_loads = [
        (load_id, name)
        for load_id in range(25)
        for name in ("hiring_companies", "jobs", "jobs_join")
    ]
    keys = [
        {"load_id": i, "table_name": t, "batch_no": n}
        for i, t in table_loads
        for n in range(1, random.randint(1, 5))
    ]
    rows = _generate_rows(
        random,
        keys,
        total_batches=[1, 3, 6],
        n_rows=[0, 100, 2**31 - 1],
        ok=[True, False, None],
    )
    return _add_duplicates(random, rows)
