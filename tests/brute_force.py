"""Brute-force Python reference implementations of queries with no SQL equivalent. Each takes a data directory."""

import json
import re
from codecs import BOM_UTF8
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from itertools import batched
from xml.etree.ElementTree import Element, SubElement

from hiremill.functions.text import WHITESPACE
from hiremill.schemas import JOB_COLUMNS, JOB_HEADERS
from tests.support import SITE, load, run_equivalent_sql

SERVING_TABLES = {
    "companies": "hiring_companies",
    "jobs": "jobs",
    "merged": "jobs_join",
}
NAME_HEADERS = ("company", "name", "company_name", "Company", "Name")
DROPPED_HEADERS = {"name", "isHiring", "url", "api"}


def _group_by(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _sort_by_fetch_time(pages: list[dict]) -> list[dict]:
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))


class _RawJsonNumber(str):
    """A JSON number that preserves its source text."""


def _to_json_text(value) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                _to_json_text(key) + ":" + _to_json_text(item)
                for key, item in value.items()
            )
            + "}"
        )
    return (
        str(value)
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _iter_leaves(value, path=()):
    if isinstance(value, dict):
        for key, item in value.items():
            yield from _iter_leaves(item, (*path, key))
    else:
        value_type = {
            str: "string",
            _RawJsonNumber: "number",
            bool: "boolean",
            list: "array",
            type(None): "null",
        }[type(value)]
        yield ".".join(path), (
            value_type,
            value if value_type in ("string", "null") else _to_json_text(value),
        )


def flatten_company_records(data_dir):
    bodies = {feed["feed_id"]: feed["body"] for feed in load(data_dir, "company_feeds")}
    for (feed_id,), companies in _group_by(
        run_equivalent_sql(data_dir, "company_feed_scan"), "feed_id"
    ).items():
        records = json.loads(
            bodies[feed_id], parse_int=_RawJsonNumber, parse_float=_RawJsonNumber
        )
        if isinstance(records, dict):
            records = next(
                value for value in records.values() if isinstance(value, list)
            )
        for company in companies:
            for name, (value_type, value) in dict(
                _iter_leaves(records[company["ord"]])
            ).items():
                yield {
                    **company,
                    "column_name": name,
                    "value_type": value_type,
                    "value": value,
                }


def feed_schema_drift(data_dir):
    day_by_feed = {
        feed["feed_id"]: feed["fetched_at"].date()
        for feed in load(data_dir, "company_feeds")
    }
    daily_totals = Counter(
        day_by_feed[company["feed_id"]]
        for company in run_equivalent_sql(data_dir, "company_feed_scan")
    )
    counts = Counter(
        (day_by_feed[r["feed_id"]], r["column_name"], r["value_type"])
        for r in flatten_company_records(data_dir)
    )
    for name, value_type in {key[1:] for key in counts}:
        was_present = None
        for day in sorted(daily_totals):
            count = counts[day, name, value_type]
            change = {(False, True): "appeared", (True, False): "vanished"}.get(
                (was_present, count > 0)
            )
            yield dict(
                feed_day=day,
                column_name=name,
                value_type=value_type,
                n_objects=count,
                share=count / daily_totals[day],
                change=change,
            )
            was_present = count > 0


def parse_csv(text: str) -> list[list[str | None]]:
    records, record, pos = [], [], 0
    while pos < len(text) or record:
        start, cell = pos, ""
        if text.startswith('"', pos):
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                cell += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
            cell += text[pos]
            pos += 1
        record.append(cell or None)
        if not text.startswith(",", pos):
            if len(record) > 1 or pos > start:
                records.append(record)
            record = []
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


@cache
def _load_csv_files(data_dir, table="result_files") -> dict[int, dict]:
    files = {}
    for file in load(data_dir, table):
        if file["path"].endswith(".csv") or table == "edited_files":
            content = file["content"].removeprefix(BOM_UTF8)
            encoding = next(
                name
                for name in ("utf-8", "gbk", "latin-1")
                if content.decode(name, "ignore").encode(name) == content
            )
            header, *data = parse_csv(content.decode(encoding)) or [[]]
            records = [(cells + [None] * len(header))[: len(header)] for cells in data]
            filename_pattern = re.sub(
                "[0-9]", "9", file["path"].removeprefix("result/")
            )
            dataset = {
                "all_hiring_companies_99999999.csv": "companies",
                "all_jobs_99999999.csv": "jobs",
                "all_jobs_company_info_99999999_999999.csv": "merged",
            }.get(filename_pattern)
            named_records = [
                dict(zip(reversed(header), reversed(cells))) for cells in records
            ]
            files[file["file_id"]] = dict(
                file,
                encoding=encoding,
                header=header,
                records=records,
                named=named_records,
                dataset=dataset,
            )
    return files


def mixed_encoding_csv_scan(data_dir):
    for file in _load_csv_files(data_dir).values():
        non_empty_cells = [
            cell for record in file["records"] for cell in record if cell
        ]
        yield dict(
            file,
            n_records=len(file["records"]),
            n_filled=len(non_empty_cells),
            n_chars=sum(map(len, non_empty_cells)),
        )


def _is_decimal(text: str) -> bool:
    return bool(re.fullmatch("[0-9]+", text.replace(".", "", 1)))


def job_csv_scan(data_dir):
    for file in _load_csv_files(data_dir).values():
        for record_no, record in enumerate(
            file["named"] if file["dataset"] == "jobs" else [], 1
        ):
            row = {
                column: record.get(header)
                for column, header in zip(JOB_COLUMNS, JOB_HEADERS)
            }
            row["is_remote"] = {"true": True, "false": False}.get(
                (row["is_remote"] or "").lower()
            )
            for bound in ("salary_min", "salary_max"):
                row[bound] = (
                    float(row[bound]) if _is_decimal(row[bound] or "") else None
                )
            yield dict(row, file_id=file["file_id"], record_no=record_no)


def infer_csv_column_types(data_dir):
    return _column_types(_load_csv_files(data_dir).values())


def _column_types(files):
    file_ids = defaultdict(set)
    cells = defaultdict(list)
    for file in files:
        for index, name in enumerate(file["header"]):
            if name and file["dataset"]:
                file_ids[file["dataset"], name].add(file["file_id"])
                cells[file["dataset"], name] += [
                    record[index] for record in file["records"] if record[index]
                ]
    type_checks = {
        "boolean": lambda cell: cell.lower() in ("true", "false"),
        "bigint": lambda cell: re.fullmatch("-?[0-9]{1,18}", cell),
        "double": lambda cell: _is_decimal(cell.removeprefix("-")),
    }
    for (dataset, name), values in cells.items():
        inferred_type = next(
            (
                dtype
                for dtype, check in type_checks.items()
                if values and all(map(check, values))
            ),
            "string",
        )
        yield dict(
            dataset=dataset,
            column_name=name,
            inferred_type=inferred_type,
            n_files=len(file_ids[dataset, name]),
            n_filled=len(values),
        )


def parse_company_cells(data_dir) -> list[tuple]:
    """Return (is_edited, file_id, record_no, header, typed value) for each non-empty cell in the company files."""
    parsers = {
        "boolean": lambda cell: cell.lower() == "true",
        "bigint": int,
        "double": float,
        "string": str,
    }
    files = [
        file
        for file in _load_csv_files(data_dir).values()
        if file["dataset"] == "companies"
    ]
    files += [
        dict(file, dataset="companies", is_edited=True)
        for file in _load_csv_files(data_dir, "edited_files").values()
    ]
    parser_by_column = {
        column["column_name"]: parsers[column["inferred_type"]]
        for column in _column_types(files)
    }
    return [
        (
            "is_edited" in file,
            file["file_id"],
            record_no,
            name or "",
            parser_by_column.get(name, str)(cell),
        )
        for file in files
        for record_no, record in enumerate(file["records"], 1)
        for name, cell in zip(file["header"], record)
        if cell
    ]


def _load_current_files(data_dir) -> dict[int, dict]:
    current_files = defaultdict(dict)
    for row in run_equivalent_sql(data_dir, "latest_result_files"):
        current_files[row["workspace_id"]][row["dataset"]] = _load_csv_files(
            data_dir
        ).get(row["file_id"])
    return current_files


def _join_jobs_to_companies(jobs: dict | None, companies: dict | None):
    """Left join jobs to companies, yielding (job row number, company row number, cells by output column).

    Each input is a dict with a ``header`` and a list of ``named`` records.
    """
    join_keys = [
        key for key in NAME_HEADERS if companies and key in companies["header"]
    ]
    if not (join_keys and jobs and "company" in jobs["header"]):
        return
    source_columns = {}
    for name in jobs["header"] + companies["header"]:
        if name not in DROPPED_HEADERS:
            source_columns.setdefault("company_id" if name == "id" else name, name)
    for job_row, job in enumerate(jobs["named"], 1):
        matches = [
            (n, c)
            for n, c in enumerate(companies["named"], 1)
            if c.get(join_keys[0]) == (job["company"] or 0)
        ]
        for company_row, company in matches or [(None, {})]:
            yield job_row, company_row, {
                target: company.get(source) or job.get(source)
                for target, source in source_columns.items()
            }


def merge_jobs_with_companies(data_dir):
    for workspace, files in _load_current_files(data_dir).items():
        for job_row, company_row, cells in _join_jobs_to_companies(
            files["jobs"], files["companies"]
        ):
            metadata = dict(
                workspace_id=workspace,
                job_row=job_row,
                company_row=company_row,
                n_columns=len(cells),
            )
            yield defaultdict(lambda: None, cells | metadata)


def file_merge_report(data_dir):
    merged = _group_by(merge_jobs_with_companies(data_dir), "workspace_id")
    for workspace, files in _load_current_files(data_dir).items():
        job_header, company_header = (
            (files[name] or {}).get("header") for name in ("jobs", "companies")
        )
        join_key = next(
            (key for key in NAME_HEADERS if key in (company_header or [])), None
        )
        problems = {
            "no jobs file": job_header is None,
            "no companies file": company_header is None,
            "the jobs have no company column": "company" not in (job_header or []),
            "the companies have no name column": join_key is None,
        }
        problem = next(
            (message for message, applies in problems.items() if applies), None
        )
        added_columns = None
        if not problem:
            names = dict.fromkeys(
                "company_id" if name == "id" else name
                for name in job_header + company_header
            )
            added_columns = [
                name for name in names if name not in [*job_header, *DROPPED_HEADERS]
            ]
        n_matched = sum(row["company_row"] is not None for row in merged[workspace,])
        counts = {
            "n_matched": n_matched,
            "n_unmatched": len(merged[workspace,]) - n_matched,
        }
        yield dict(
            workspace_id=workspace,
            problem=problem,
            key=join_key,
            added_columns=added_columns,
            **counts,
        )


def publish_tables(data_dir):
    for workspace, files in _load_current_files(data_dir).items():
        readable_files = {
            name: file
            for name, file in files.items()
            if file and file["encoding"] == "utf-8" and file["header"]
        }
        for dataset, file in files.items():
            records = file["records"] if dataset in readable_files else []
            yield dict(
                workspace_id=workspace,
                table_name=SERVING_TABLES[dataset],
                status=(
                    "complete"
                    if dataset in readable_files
                    else "unreadable" if file else "no_file"
                ),
                file_id=file and file["file_id"],
                n_rows=len(records),
                n_empty=sum(record.count(None) for record in records),
                run_passed=bool(readable_files),
            )


def republish_tables(data_dir):
    candidates = _group_by(
        _load_csv_files(data_dir).values(), "workspace_id", "dataset"
    )

    def latest_first_key(file: dict) -> tuple:
        return (
            -file["modified_at"].timestamp(),
            not file["path"].startswith("result/"),
            file["path"],
            file["file_id"],
        )

    def publish(file: dict | None, existing_rows: list) -> tuple[str, list, int, int]:
        if not file or file["encoding"] != "utf-8" or not file["header"]:
            return "unreadable" if file else "no_file", existing_rows, 0, 0
        batches = batched(
            [list(zip(file["header"], record)) for record in file["records"]], 100
        )
        valid_batches = (
            b
            for b in batches
            if all(
                len(c or "") <= 40 for row in b for name, c in row if name == "job_name"
            )
        )
        loaded = [row for batch in valid_batches for row in batch]
        n_failed = len(file["records"]) - len(loaded)
        return (
            "complete" if not n_failed else "partial" if loaded else "failed",
            loaded,
            len(loaded),
            n_failed,
        )

    for workspace in _load_current_files(data_dir):
        rows = []
        for dataset, table in SERVING_TABLES.items():
            latest_file, previous_file, *_ = [
                *sorted(candidates[workspace, dataset], key=latest_first_key),
                None,
                None,
            ]
            rows_before = publish(previous_file, [])[1]
            status, rows_after, n_loaded, n_failed = publish(latest_file, rows_before)
            filled_columns = sorted(
                {name or "" for row in rows_after for name, cell in row if cell}
            )
            counts = dict(
                n_before=len(rows_before),
                n_loaded=n_loaded,
                n_failed=n_failed,
                n_after=len(rows_after),
            )
            rows.append(
                dict(
                    counts,
                    workspace_id=workspace,
                    table_name=table,
                    status=status,
                    filled_columns=filled_columns,
                )
            )
        yield from (
            dict(
                row,
                run_passed=any(r["status"] in ("complete", "partial") for r in rows),
            )
            for row in rows
        )


def append_daily_jobs(data_dir):
    counts = Counter()
    files = sorted(
        load(data_dir, "result_files"),
        key=lambda f: ("jobs_info" in f["path"], f["modified_at"], f["file_id"]),
    )
    for file in files:
        path_match = re.fullmatch(
            r"result/(?:all_jobs|jobs_info/[^/]+)_([0-9]{8})\.json", file["path"]
        )
        try:
            items = json.loads(file["content"].decode()) if path_match else None
        except ValueError:
            continue
        for item in items if isinstance(items, list) else []:
            if isinstance(item, dict):
                counts[file["workspace_id"], path_match[1]] += 1
                valid_fields = {
                    key: value
                    for key, value in item.items()
                    if isinstance(value, bool if key == "is_remote" else str)
                }
                yield {
                    **dict.fromkeys(JOB_HEADERS),
                    **valid_fields,
                    **file,
                    "day_stamp": path_match[1],
                    "seq": counts[file["workspace_id"], path_match[1]],
                }


def backfill_job_history(data_dir):
    patterns = {
        "csv": "all_jobs_D.csv",
        "json": "all_jobs_D.json",
        "backup": "all_jobs_D_backup.csv",
    }
    patterns["company_files"] = "jobs_info/[^/]+_D.json"
    valid_files = []
    for file in load(data_dir, "result_files"):
        for rank, (source, pattern) in enumerate(patterns.items()):
            path_match = re.fullmatch(
                "(result/)?" + pattern.replace(".", "[.]").replace("D", "([0-9]{8})"),
                file["path"],
            )
            with suppress(ValueError):
                if path_match and (records := _parse_job_records(data_dir, file)):
                    sort_key = (
                        rank,
                        -file["modified_at"].timestamp(),
                        not path_match[1],
                        file["path"],
                        file["file_id"],
                    )
                    date_fields = {
                        "snapshot_date": date.fromisoformat(path_match[2]),
                        "saved_at": file["modified_at"],
                    }
                    valid_files.append(
                        dict(
                            file | date_fields,
                            source=source,
                            order=sort_key,
                            records=records,
                        )
                    )
    for candidates in _group_by(valid_files, "workspace_id", "snapshot_date").values():
        preferred_file = min(candidates, key=lambda file: file["order"])
        for file in (
            candidates
            if preferred_file["source"] == "company_files"
            else [preferred_file]
        ):
            for record_no, record in enumerate(file["records"], 1):
                values = (
                    record.get(key) if isinstance(record.get(key), str) else ""
                    for key in JOB_HEADERS
                )
                yield dict(file, record_no=record_no, **dict(zip(JOB_COLUMNS, values)))


def _parse_job_records(data_dir, file: dict) -> list[dict]:
    if file["path"].endswith(".csv"):
        return _load_csv_files(data_dir)[file["file_id"]]["named"]
    items = json.loads(file["content"].decode("utf-8-sig"))
    return (
        [item for item in items if isinstance(item, dict)]
        if isinstance(items, list)
        else []
    )


class _HtmlTree(HTMLParser):
    """Parse HTML into an element tree and map each element to its ancestors, nearest first."""

    def __init__(self, html: str | None):
        super().__init__()
        self.root = Element("")
        self.path, self.ancestors = [self.root], {}
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[0], tag, {name: value or "" for name, value in attrs}
        )
        self.ancestors[element] = self.path
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path = [element, *self.path]

    def handle_endtag(self, tag):
        open_tags = [element.tag for element in self.path]
        if tag in open_tags:
            self.path = self.path[open_tags.index(tag) + 1 :]

    def handle_data(self, data):
        if self.path[0].tag != "script":
            SubElement(self.path[0], "#text").text = data


def _get_text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def _find_by_class(parent: Element, tag: str, class_name: str) -> list[Element]:
    return [
        element
        for element in parent.iter(tag)
        if class_name in element.get("class", "").split()
    ]


def _resolve_link_url(anchor: Element) -> str:
    return ("" if anchor.get("href").startswith("http") else SITE) + anchor.get("href")


def _iter_job_cards(tree: _HtmlTree):
    for card in _find_by_class(tree.root, "div", "job"):
        titles = _find_by_class(card, "h4", "job-title")
        anchors = list(card.iter("a"))
        if titles and anchors and "href" in anchors[0].attrib:
            yield dict(
                method="card",
                job_name=_get_text(titles[0]),
                link_url=_resolve_link_url(anchors[0]),
            )


def _iter_job_anchors(tree: _HtmlTree, slug: str | None):
    for anchor in tree.root.iter("a"):
        *parent_segments, last_segment = anchor.get("href", "").split("/")
        if (
            slug
            and last_segment
            and [name.lower() for name in parent_segments[1:][-3:]]
            == ["companies", slug.lower(), "jobs"]
        ):
            headings = [
                heading
                for ancestor in tree.ancestors[anchor][:3]
                for heading in ancestor.findall(".//h4")
            ]
            titles = {
                "text": _get_text(anchor),
                "heading": _get_text(headings[0]) if headings else "",
                "url": " ".join(last_segment.split("-")[1:]).title(),
                "placeholder": "未命名职位",
            }
            source = next(name for name, title in titles.items() if title)
            yield dict(
                method="anchor",
                job_name=titles[source],
                title_source=source,
                link_url=_resolve_link_url(anchor),
            )


@cache
def _load_listings(data_dir) -> list[dict]:
    listings = []
    for page in _sort_by_fetch_time(load(data_dir, "listing_pages")):
        slug = next(iter(re.findall("/companies/([^/]+)", page["url"])), None)
        page.update(
            slug=slug,
            company=slug.capitalize() if slug else "未知公司",
            snapshot_date=page["fetched_at"].date(),
        )
        tree = _HtmlTree(page["html"])
        cards, anchors = (
            [dict(page, pos=pos, **link) for pos, link in enumerate(links)]
            for links in (_iter_job_cards(tree), _iter_job_anchors(tree, slug))
        )
        listings.append(dict(page, cards=cards, anchors=anchors))
    return listings


def extract_job_cards(data_dir):
    return [card for page in _load_listings(data_dir) for card in page["cards"]]


def extract_job_anchors(data_dir):
    return [anchor for page in _load_listings(data_dir) for anchor in page["anchors"]]


def discover_job_links(data_dir):
    return [
        link
        for page in _load_listings(data_dir)
        for link in page["cards"] or page["anchors"]
    ]


@cache
def _load_detail_captures(data_dir) -> dict:
    pages = {
        page["page_id"]: page
        for page in _sort_by_fetch_time(load(data_dir, "detail_pages"))
    }
    for query_name in (
        "extract_job_ids",
        "extract_embedded_attributes",
        "extract_labelled_fields",
        "extract_descriptions",
    ):
        for fields in run_equivalent_sql(data_dir, query_name):
            pages[fields["page_id"]].update(fields)
    return _group_by(pages.values(), "run_id", "url")


def _extract_details(captures: list[dict]) -> dict:
    null_fields = dict.fromkeys(JOB_COLUMNS[3:])
    if not captures or not captures[-1]["html"]:
        return dict(null_fields, is_remote=False, status="fetch_failed")
    fields = {
        name: None if captures[-1].get(name) == "" else captures[-1].get(name)
        for name in null_fields
    }
    salary_parts = (
        "".join(char for char in fields["salary_range"] or "" if char in "0123456789.-")
        .replace("-", " ")
        .split()
    )
    if not all(map(_is_decimal, salary_parts)):
        return dict(null_fields, status="parse_error")
    if salary_parts:
        fields.update(
            salary_min=float(salary_parts[0]), salary_max=float(salary_parts[:2][-1])
        )
    experience_text = {"Any (new grads ok)": "0"}.get(
        fields["min_experience"], fields["min_experience"]
    )
    fields["min_experience"] = next(
        iter(re.findall("[0-9]+", experience_text or "")), experience_text
    )
    return dict(fields, status="ok" if fields["job_id"] else "no_id")


def scrape_company_jobs(data_dir):
    captures = _load_detail_captures(data_dir)
    return [
        {**link, **_extract_details(captures[link["run_id"], link["link_url"]])}
        for link in discover_job_links(data_dir)
    ]


def incremental_job_ingest(data_dir):
    jobs = [
        dict(job, company_key=job["company"].lower())
        for job in scrape_company_jobs(data_dir)
    ]
    current_page_ids = {
        group[-1]["page_id"]
        for group in _group_by(jobs, "company_key", "snapshot_date").values()
    }
    return [dict(job, is_current=job["page_id"] in current_page_ids) for job in jobs]


def refresh_company_files(data_dir):
    return [job for job in incremental_job_ingest(data_dir) if job["is_current"]]


def stream_attach_pages(data_dir):
    for link in discover_job_links(data_dir):
        captures = _load_detail_captures(data_dir)[link["run_id"], link["link_url"]]
        pages_in_window = (
            page
            for page in captures
            if 0 <= (page["fetched_at"] - link["fetched_at"]).total_seconds() <= 300
        )
        page = next((page for page in pages_in_window if page["html"]), {})
        yield dict(link, detail_page_id=page.get("page_id"), job_id=page.get("job_id"))


def _iter_visits_by_run(data_dir):
    """Yield (run, visits) for each crawl run, with one visit per entry in its feed's worklist."""
    worklists = _group_by(
        sorted(
            run_equivalent_sql(data_dir, "company_worklist"),
            key=lambda entry: entry["position"],
        ),
        "feed_id",
    )
    listings = {
        (page["run_id"], page["url"]): page for page in _load_listings(data_dir)
    }
    jobs_by_page = _group_by(scrape_company_jobs(data_dir), "page_id")
    for run in load(data_dir, "crawl_runs"):
        visits = []
        for entry in worklists[run["feed_id"],]:
            page = listings.get((run["run_id"], entry["listing_url"]), {})
            visit = dict(
                run_id=run["run_id"], position=entry["position"], slug=entry["slug"]
            )
            visits.append(
                dict(
                    visit,
                    fetched=page.get("html"),
                    jobs=[job | visit for job in jobs_by_page[page.get("page_id"),]],
                )
            )
        yield run, visits


def _slice_to_run_range(run: dict, visits: list[dict]) -> list[dict]:
    return visits[run["start_index"] :][: run["max_companies"] or None]


def batch_crawl(data_dir):
    for run, visits in _iter_visits_by_run(data_dir):
        for visit in _slice_to_run_range(run, visits):
            outcome = (
                "ok"
                if visit["jobs"]
                else "no_jobs" if visit["fetched"] else "fetch_failed"
            )
            yield dict(
                visit,
                outcome=outcome,
                n_jobs=len(visit["jobs"]),
                n_ok=sum(job["status"] == "ok" for job in visit["jobs"]),
            )


def resume_batch_crawl(data_dir):
    for run, visits in _iter_visits_by_run(data_dir):
        visits_in_range = _slice_to_run_range(run, visits)
        for index, visit in enumerate(visits_in_range):
            yield from (
                dict(job, sitting=1 if index < len(visits_in_range) // 2 else 2)
                for job in visit["jobs"]
            )


def hiring_full_run(data_dir):
    companies_by_name = _group_by(
        run_equivalent_sql(data_dir, "company_feed_scan"), "feed_id", "name"
    )
    for run, visits in _iter_visits_by_run(data_dir):
        for job in (job for visit in visits for job in visit["jobs"]):
            for company in companies_by_name[run["feed_id"], job["company"]] or [{}]:
                company_fields = {
                    name: company.get(name)
                    for name in ("website", "team_size", "batch", "tags")
                }
                yield dict(
                    job,
                    company_ord=company.get("ord"),
                    company_id=company.get("id"),
                    **company_fields,
                )


def apply_late_pages(data_dir, is_late=lambda page: page["fetched_at"].second < 3):
    captures = _load_detail_captures(data_dir)
    for jobs in _group_by(hiring_full_run(data_dir), "run_id", "position").values():
        source_pages = [
            jobs[0],
            *(
                page
                for job in jobs
                for page in captures[job["run_id"], job["link_url"]][-1:]
            ),
        ]
        for job in jobs:
            on_time_pages = [
                page
                for page in captures[job["run_id"], job["link_url"]]
                if not is_late(page)
            ]
            old_status = (
                None if is_late(job) else _extract_details(on_time_pages)["status"]
            )
            yield dict(
                job, redone=any(map(is_late, source_pages)), old_status=old_status
            )


def update_and_publish(data_dir):
    companies = _group_by(run_equivalent_sql(data_dir, "company_feed_scan"), "feed_id")
    merged = _group_by(hiring_full_run(data_dir), "run_id")
    workspace_by_feed = {
        feed["feed_id"]: feed["workspace_id"]
        for feed in load(data_dir, "company_feeds")
    }
    sorted_runs = sorted(
        _iter_visits_by_run(data_dir),
        key=lambda pair: (pair[0]["started_at"], pair[0]["run_id"]),
    )
    latest_runs = {
        workspace_by_feed[run["feed_id"]]: (run, visits)
        for run, visits in sorted_runs
        if companies[run["feed_id"],]
    }
    for workspace, (run, visits) in latest_runs.items():
        keys_by_table = {
            "hiring_companies": [
                company["slug"] for company in companies[run["feed_id"],]
            ],
            "jobs": [job["link_url"] for visit in visits for job in visit["jobs"]],
            "jobs_join": [job["link_url"] for job in merged[run["run_id"],]],
        }
        for table, keys in keys_by_table.items():
            yield dict(
                run,
                workspace_id=workspace,
                table_name=table,
                n_rows=len(keys),
                n_keys=len(set(filter(None, keys))),
            )


def plain_decimal(number: float) -> str:
    integer_part, _, fractional_part = format(Decimal(repr(number)), "f").partition(".")
    return f"{integer_part}.{fractional_part or 0}"


def _get_latest_snapshots(data_dir) -> dict[int, dict]:
    sorted_rows = sorted(
        run_equivalent_sql(data_dir, "ingest_company_feed"),
        key=lambda row: row["snapshot_date"],
    )
    return {
        row["workspace_id"]: {name: row[name] for name in ("snapshot_date", "feed_id")}
        for row in sorted_rows
    }


def preview_saved_feed(data_dir):
    snapshots = _get_latest_snapshots(data_dir)
    worklists = _group_by(run_equivalent_sql(data_dir, "company_worklist"), "feed_id")
    for workspace in {feed["workspace_id"] for feed in load(data_dir, "company_feeds")}:
        snapshot = defaultdict(
            lambda: None, snapshots.get(workspace, {}), workspace_id=workspace
        )
        entries = [
            dict(entry, number=entry["position"] + 1)
            for entry in worklists[snapshot["feed_id"],]
        ]
        yield from (
            snapshot | entry | {"total": len(entries)} for entry in entries or [{}]
        )


def _fill_placeholders(job: dict) -> dict:
    job_id, apply_url = (
        ("错误", "处理时出错")
        if job["status"] == "parse_error"
        else ("未知", "未找到申请链接")
    )
    return dict(
        job, job_id=job["job_id"] or job_id, apply_url=job["apply_url"] or apply_url
    )


def stepwise_update(data_dir):
    workspace_by_feed = {
        feed["feed_id"]: feed["workspace_id"]
        for feed in load(data_dir, "company_feeds")
    }
    crawled_jobs = defaultdict(list)
    leaves = _group_by(flatten_company_records(data_dir), "feed_id")
    for run, visits in _iter_visits_by_run(data_dir):
        for visit in _slice_to_run_range(run, visits):
            crawled_jobs[workspace_by_feed[run["feed_id"]]] += visit["jobs"]
    for workspace, snapshot in _get_latest_snapshots(data_dir).items():
        latest_date = max(
            (job["snapshot_date"] for job in crawled_jobs[workspace]), default=None
        )
        latest_jobs = (
            job
            for job in crawled_jobs[workspace]
            if job["snapshot_date"] == latest_date
        )
        jobs = [
            {header: job[column] for column, header in zip(JOB_COLUMNS, JOB_HEADERS)}
            for job in latest_jobs
        ]
        feed_leaves = leaves[snapshot["feed_id"],]
        company_records = [
            {leaf["column_name"]: leaf["value"] for leaf in group}
            for group in _group_by(feed_leaves, "ord").values()
        ]
        companies = {
            "header": [leaf["column_name"] for leaf in feed_leaves],
            "named": company_records,
        }
        for _, _, cells in _join_jobs_to_companies(
            {"header": JOB_HEADERS, "named": jobs}, companies
        ):
            added_cells = sorted(
                f"{name}={cell}"
                for name, cell in cells.items()
                if cell and name not in JOB_HEADERS
            )
            metadata = {
                "workspace_id": workspace,
                "jobs_date": latest_date,
                "companies_date": snapshot["snapshot_date"],
            }
            yield metadata | {name: cells[name] or "" for name in JOB_HEADERS} | {
                "added_cells": added_cells
            }


def export_result_folders(data_dir):
    workspace_by_feed = {
        feed["feed_id"]: feed["workspace_id"]
        for feed in load(data_dir, "company_feeds")
    }
    leaves = _group_by(flatten_company_records(data_dir), "feed_id", "ord")
    files = {}
    latest_datasets = defaultdict(dict)

    company_rows = sorted(
        run_equivalent_sql(data_dir, "ingest_company_feed"),
        key=lambda row: (row["snapshot_date"], row["ord"]),
    )
    for (workspace, day), companies in _group_by(
        company_rows, "workspace_id", "snapshot_date"
    ).items():
        company_leaves = [
            leaves[company["feed_id"], company["ord"]] for company in companies
        ]
        csv_records = [
            {leaf["column_name"]: leaf["value"] for leaf in group}
            for group in company_leaves
        ]
        string_leaves = (
            [leaf for leaf in group if leaf["value_type"] == "string"]
            for group in company_leaves
        )
        json_records = [
            {leaf["column_name"]: leaf["value"] for leaf in group}
            for group in string_leaves
        ]
        header = list({name for record in csv_records for name in record})
        files[workspace, f"all_hiring_companies_{day:%Y%m%d}.json"] = None, json_records
        files[workspace, f"all_hiring_companies_{day:%Y%m%d}.csv"] = len(header), (
            csv_records if header else []
        )
        latest_datasets[workspace]["companies"] = {
            "header": header,
            "named": csv_records,
        }

    crawled_jobs = [
        dict(_fill_placeholders(job), workspace_id=workspace_by_feed[run["feed_id"]])
        for run, visits in _iter_visits_by_run(data_dir)
        for visit in _slice_to_run_range(run, visits)
        for job in visit["jobs"]
    ]
    crawled_jobs.sort(
        key=lambda job: [
            job[key] for key in ("snapshot_date", "run_id", "position", "pos")
        ]
    )
    for (workspace, day), jobs in _group_by(
        crawled_jobs, "workspace_id", "snapshot_date"
    ).items():
        records = [
            {header: job[column] for column, header in zip(JOB_COLUMNS, JOB_HEADERS)}
            for job in jobs
        ]
        files[workspace, f"all_jobs_{day:%Y%m%d}.json"] = None, records
        files[workspace, f"all_jobs_{day:%Y%m%d}.csv"] = len(JOB_HEADERS), records
        latest_datasets[workspace]["jobs"] = {"header": JOB_HEADERS, "named": records}

    for workspace, datasets in latest_datasets.items():
        if merged := [
            cells
            for _, _, cells in _join_jobs_to_companies(
                datasets.get("jobs"), datasets.get("companies")
            )
        ]:
            files[workspace, "all_jobs_company_info_20251001_120000.csv"] = (
                len(merged[0]),
                merged,
            )
    for (workspace, name), (n_columns, records) in files.items():
        file = dict(workspace_id=workspace, path=f"result/{name}", n_columns=n_columns)
        for record_no, record in enumerate(records, 1):
            selected_fields = {
                key: record.get(key) or None
                for key in ("slug", "long_description", "link_url", "job_id")
            }
            yield dict(
                file | selected_fields,
                record_no=record_no,
                has_bom="hiring" in name and name.endswith(".csv"),
            )


def build_history_tables(data_dir):
    fetch_times = {
        feed["feed_id"]: feed["fetched_at"] for feed in load(data_dir, "company_feeds")
    }
    string_leaves = (
        leaf
        for leaf in flatten_company_records(data_dir)
        if leaf["value_type"] == "string"
    )
    funding_stages = {
        (s["feed_id"], s["ord"]): s["value"]
        for s in string_leaves
        if s["column_name"] == "latest_funding_stage"
    }
    company_rows = run_equivalent_sql(data_dir, "ingest_company_feed")
    company_rows.sort(
        key=lambda company: (
            fetch_times[company["feed_id"]],
            company["feed_id"],
            company["ord"],
        )
    )
    companies_by_slug = {
        company["slug"].lower(): company
        for company in company_rows
        if company["slug"] is not None
    }
    jobs = scrape_company_jobs(data_dir)
    for records in _group_by(jobs, "link_url").values():
        job = _fill_placeholders(records[-1])
        company = defaultdict(
            lambda: None, companies_by_slug.get(job["company"].lower(), {})
        )
        salary_match = re.fullmatch(
            r"\$([0-9]{1,4})K(?: - \$([0-9]{1,4})K)?", job["salary_range"] or ""
        )
        yield dict(
            job,
            first_seen=records[0]["snapshot_date"],
            last_seen=job["snapshot_date"],
            n_records=len(records),
            company_key=job["company"].lower(),
            is_open=job["snapshot_date"] == jobs[-1]["snapshot_date"],
            is_remote="Remote" in (job["location"] or ""),
            pay_k=salary_match
            and (int(salary_match[1]) + int(salary_match[2] or salary_match[1])) / 2,
            company_id=company["id"],
            company_name=company["name"],
            latest_funding_stage=funding_stages.get(
                (company["feed_id"], company["ord"])
            ),
            team_size=(
                company["team_size"]
                if -(2**31) <= (company["team_size"] or 0) < 2**31
                else None
            ),
            tags=company["tags"],
        )


def _decode_char_reference(match: re.Match) -> str:
    entities = {
        "amp": "&",
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "'",
        "nbsp": "\xa0",
    }
    code_point = int(match[2]) if match[2] else int(match[3], 16) if match[3] else 0
    return (
        chr(code_point)
        if 0 < code_point < 0xD800 or 0xDFFF < code_point < 0x110000
        else entities.get(match[1], match[0])
    )


def unescape_description(text: str | None, is_pitch: bool) -> tuple[str | None, bool]:
    """Return the unescaped description and whether it is a pitch that ended in a dangling backslash."""
    remaining, unescaped = (
        re.sub(
            "&(?:([a-z]+)|#([0-9]+)|#[xX]([0-9a-fA-F]+));",
            _decode_char_reference,
            text or "",
        ),
        "",
    )
    while is_pitch and "\\" in remaining[:-1]:
        prefix = remaining[: remaining.index("\\")]
        remaining = remaining[remaining.index("\\") :]
        for escape_length in (12, 6, 2):
            with suppress(ValueError):
                if (
                    len(decoded := json.loads(f'"{remaining[:escape_length]}"')) == 1
                    and decoded.encode()
                ):
                    break
        else:
            decoded = remaining[:2]
        unescaped = unescaped + prefix + decoded
        remaining = remaining[escape_length:]
    is_truncated = is_pitch and remaining.endswith("\\")
    return (unescaped + remaining[: len(remaining) - is_truncated]).replace(
        "\r\n", "\n"
    ).strip(WHITESPACE) or None, is_truncated


def decode_descriptions(data_dir):
    for job in load(data_dir, "job_snapshots"):
        pitch, is_truncated = unescape_description(
            job["hiring_description"], is_pitch=True
        )
        description, _ = unescape_description(job["job_description"], is_pitch=False)
        yield dict(
            job,
            hiring_description=pitch,
            job_description=description,
            pitch_cut=is_truncated,
        )


def export_jobs_csv(data_dir):
    jobs = {job["row_id"]: job for job in load(data_dir, "job_snapshots")}
    for normalized in run_equivalent_sql(
        data_dir, "normalize_salaries"
    ) + run_equivalent_sql(data_dir, "normalize_experience"):
        jobs[normalized["row_id"]].update(normalized)
    for job in jobs.values():
        job["is_remote"] = str("Remote" in (job["location"] or ""))
        job.update(
            {
                bound: plain_decimal(job[bound])
                for bound in ("salary_min", "salary_max")
                if job[bound] is not None
            }
        )
        if job["parse_failed"] or job["job_id"] == "错误":
            job.update(
                dict.fromkeys(JOB_COLUMNS[5:]), job_id="错误", apply_url="处理时出错"
            )
        yield {name: value or "" for name, value in job.items()}


def _find_connected_components(rows: list[dict], get_identifiers) -> list[list[dict]]:
    """Group rows into connected components, linking any two rows that share an identifier."""
    rows_by_identifier = defaultdict(list)
    for row in rows:
        for identifier in get_identifiers(row):
            rows_by_identifier[identifier].append(row)
    components, visited = [], set()
    for start_row in rows:
        if start_row["row_id"] not in visited:
            visited.add(start_row["row_id"])
            components.append([start_row])
            for member in components[-1]:
                for neighbor in (
                    row
                    for identifier in get_identifiers(member)
                    for row in rows_by_identifier.pop(identifier, [])
                ):
                    if neighbor["row_id"] not in visited:
                        visited.add(neighbor["row_id"])
                        components[-1].append(neighbor)
    return components


def company_identity_groups(data_dir):
    def get_identifiers(row: dict) -> list[tuple]:
        host = (
            re.sub("^https?://", "", (row["website"] or "").lower())
            .removeprefix("www.")
            .partition("/")[0]
        )
        identifiers = {
            "id": row["id"],
            "slug": (row["slug"] or "").lower(),
            "host": "" if host == "parked.example" else host,
        }
        return [
            (id_type, value)
            for id_type, value in identifiers.items()
            if value not in (None, "")
        ]

    for group in _find_connected_components(
        load(data_dir, "company_snapshots"), get_identifiers
    ):
        slugs = [
            row["slug"]
            for row in sorted(
                group, key=lambda row: (row["snapshot_date"], row["row_id"])
            )
            if row["slug"]
        ]
        group_fields = {
            "group_row_id": min(row["row_id"] for row in group),
            "n_rows": len(group),
            "n_slugs": len({slug.lower() for slug in slugs}),
            "current_slug": slugs[-1] if slugs else None,
        }
        yield from (row | group_fields for row in group)


def posting_lineages(data_dir):
    def get_numeric_ids(*jobs: dict) -> set[str]:
        return {job["job_id"] for job in jobs if re.fullmatch("[0-9]+", job["job_id"])}

    for group in _find_connected_components(
        load(data_dir, "job_snapshots"),
        lambda job: [("link", job["link_url"]), *get_numeric_ids(job)],
    ):
        links, dates = {job["link_url"] for job in group}, [
            job["snapshot_date"] for job in group
        ]
        group_fields = dict(
            lineage_url=min(links),
            n_urls=len(links),
            n_job_ids=len(get_numeric_ids(*group)),
        )
        yield from (
            dict(
                group_fields, link_url=link, first_seen=min(dates), last_seen=max(dates)
            )
            for link in links
        )
