-- uses: enrich_jobs_by_slug
WITH named AS (
    SELECT * REPLACE (
        coalesce(nullif(industry, ''), 'Unknown') AS industry,
        coalesce(nullif(latest_funding_stage, ''), 'Unknown') AS latest_funding_stage,
        coalesce(nullif(job_type, ''), 'Unknown') AS job_type
    )
    FROM enrich_jobs_by_slug
)
SELECT
    grouping(industry, latest_funding_stage, job_type)::INT AS level, industry, latest_funding_stage, job_type,
    count(*) AS n_postings, count(*) FILTER (is_open) AS n_open, count(DISTINCT company_key) AS n_companies,
    avg(is_remote::INT) AS remote_share, avg(pay_k) AS mean_pay_k
FROM named
GROUP BY CUBE (industry, latest_funding_stage, job_type)
HAVING count(*) > 0
