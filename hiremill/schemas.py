"""Schemas for the crawler's tables and the job record."""

_FILE_SCHEMA = "file_id bigint, workspace_id bigint, path string, modified_at timestamp, content binary"
_PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, url string, fetched_at timestamp, html string"
)

TABLES = {
    "company_feeds": "feed_id bigint, workspace_id bigint, fetched_at timestamp, body string",
    "crawl_runs": """
        run_id bigint, feed_id bigint, started_at timestamp, start_index int, max_companies int,
        delay_seconds int""",
    "crawl_tasks": """
        task_id bigint, run_id bigint, ord int, slug string, started_at timestamp, finished_at timestamp,
        exit_code int, error string""",
    "task_lines": "task_id bigint, stream string, line_no int, line string",
    "fetch_attempts": """
        request_id bigint, attempt int, run_id bigint, url string, started_at timestamp, elapsed_ms int,
        http_status int, error string""",
    "listing_pages": _PAGE_SCHEMA,
    "detail_pages": _PAGE_SCHEMA,
    "job_snapshots": """
        row_id bigint, snapshot_date date, saved_at timestamp, company string, job_name string,
        link_url string, apply_url string, job_id string, salary_range string, equity_range string,
        min_experience string, min_school_year string, visa string, job_type string, location string,
        hiring_description string, job_description string""",
    "company_snapshots": """
        row_id bigint, snapshot_date date, id bigint, slug string, name string, description string,
        website string, one_liner string, long_description string, all_locations string,
        hq_location string, location string, team_size int, founded_year int, total_funding string,
        latest_funding_stage string, logo_url string, batch string, industry string, tags array<string>,
        links struct<careers: string, blog: string>, is_hiring boolean, url string, api string""",
    "result_files": _FILE_SCHEMA,
    "edited_files": _FILE_SCHEMA,
    "load_batches": """
        load_id bigint, table_name string, batch_no int, total_batches int, n_rows int, ok boolean,
        error string, sent_at timestamp""",
}

# The 17 fields of a job record in export order, as (column name, header in saved files, data type).
JOB_FIELDS = (
    ("company", "company", "string"),
    ("job_name", "job_name", "string"),
    ("link_url", "link_url", "string"),
    ("apply_url", "apply_url", "string"),
    ("job_id", "job_id", "string"),
    ("salary_range", "salaryRange", "string"),
    ("equity_range", "equityRange", "string"),
    ("min_experience", "minExperience", "string"),
    ("min_school_year", "minSchoolYear", "string"),
    ("visa", "visa", "string"),
    ("job_type", "jobType", "string"),
    ("location", "location", "string"),
    ("is_remote", "is_remote", "boolean"),
    ("hiring_description", "hiring_description", "string"),
    ("job_description", "job_description", "string"),
    ("salary_min", "salary_min", "double"),
    ("salary_max", "salary_max", "double"),
)
JOB_COLUMNS = [column for column, _, _ in JOB_FIELDS]
JOB_HEADERS = [header for _, header, _ in JOB_FIELDS]
JOB_SCHEMA = ", ".join(f"{column} {data_type}" for column, _, data_type in JOB_FIELDS)

# Sentinel values that represent missing data in saved job records.
UNKNOWN_COMPANY = "未知公司"
UNTITLED_JOB = "未命名职位"
MISSING_JOB_ID = "未知"
MISSING_APPLY_URL = "未找到申请链接"
FAILED_JOB_ID = "错误"
FAILED_APPLY_URL = "处理时出错"
