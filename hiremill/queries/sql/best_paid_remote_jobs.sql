-- uses: enrich_jobs_by_slug
SELECT
    coalesce(p.industry, 'Unknown') AS industry,
    (row_number() OVER (PARTITION BY coalesce(p.industry, 'Unknown') ORDER BY pay_k DESC, link_url))::INT AS place,
    link_url, company_key, company_name, job_name, location, pay_k
FROM enrich_jobs_by_slug AS p
WHERE is_open AND is_remote AND pay_k IS NOT NULL
QUALIFY place <= 10
