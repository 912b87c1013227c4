-- uses: paid_jobs
WITH postings AS (
    SELECT * FROM paid_jobs
    QUALIFY row_number() OVER (PARTITION BY link_url ORDER BY snapshot_date DESC, row_id DESC) = 1
), companies AS (
    SELECT * FROM company_snapshots
    QUALIFY row_number() OVER (PARTITION BY lower(slug) ORDER BY snapshot_date DESC, row_id DESC) = 1
)
SELECT
    link_url, p.row_id, lower(company) AS company_key, job_name, job_type, p.location, min_experience,
    p.snapshot_date = (SELECT max(snapshot_date) FROM job_snapshots) AS is_open,
    coalesce(contains(p.location, 'Remote'), false) AS is_remote,
    pay_k, id AS company_id, name AS company_name, industry, latest_funding_stage, team_size, tags
FROM postings AS p LEFT JOIN companies AS c ON lower(c.slug) = lower(p.company)
