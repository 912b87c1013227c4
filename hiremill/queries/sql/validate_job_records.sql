-- uses: normalize_salaries
WITH checked AS (
    SELECT row_id, snapshot_date, regexp_full_match(job_id, '[0-9]+') AS has_id, [
        if(has_id AND apply_url != 'https://apply.example.com/jobs/' || job_id, 'apply_mismatch', NULL),
        if(regexp_matches(link_url, '/companies/[^/]+/jobs/[^/]+$'), NULL, 'bad_link'),
        if(parse_failed, 'bad_salary', NULL),
        if(job_id = '错误', 'error_record', NULL),
        if(has_id OR job_id = '错误', NULL, 'no_id'),
        if(regexp_matches(job_name, '[^\t-\r\x85\pZ]'), NULL, 'no_title'),
        if(row_id < max(row_id) OVER (PARTITION BY snapshot_date, link_url), 'superseded', NULL),
        if(company = '未知公司', 'unknown_company', NULL)
    ] AS findings
    FROM job_snapshots JOIN normalize_salaries USING (row_id)
)
SELECT row_id, snapshot_date, list_count(findings) = 0 AS accepted,
       list_filter(findings, lambda f: f IS NOT NULL) AS reasons
FROM checked
