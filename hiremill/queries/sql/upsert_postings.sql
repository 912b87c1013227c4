SELECT
    link_url,
    min(snapshot_date) OVER posting AS first_seen,
    max(snapshot_date) OVER posting AS last_seen,
    count(*) OVER posting AS n_records,
    row_id, company, job_name, job_id, salary_range, location
FROM job_snapshots
WINDOW posting AS (PARTITION BY link_url)
QUALIFY row_number() OVER (PARTITION BY link_url ORDER BY snapshot_date DESC, row_id DESC) = 1
