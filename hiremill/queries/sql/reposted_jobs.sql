WITH postings AS (
    SELECT
        link_url, company, lower(company) AS company_key,
        trim(regexp_replace(lower(job_name), '[\t-\r\x85\pZ]+', ' ', 'g')) AS title,
        snapshot_date AS first_seen, max(snapshot_date) OVER (PARTITION BY link_url) AS last_seen
    FROM job_snapshots
    QUALIFY row_number() OVER (PARTITION BY link_url ORDER BY snapshot_date, row_id) = 1
), named AS (
    SELECT * FROM postings WHERE title != '' AND company != '未知公司'
)
SELECT
    p.link_url, company_key, title, p.first_seen, earlier.link_url AS previous_url,
    (p.first_seen - earlier.last_seen)::INT AS gap_days
FROM named AS p JOIN named AS earlier USING (company_key, title)
WHERE gap_days BETWEEN 1 AND 28
QUALIFY row_number() OVER (PARTITION BY p.link_url ORDER BY earlier.last_seen DESC, earlier.link_url) = 1
