SELECT
    c.snapshot_date, company_key, count(j.row_id) AS n_records, count(DISTINCT link_url) AS n_postings,
    count(*) FILTER (job_id IN ('未知', '错误')) AS n_failed
FROM (SELECT DISTINCT snapshot_date, lower(slug) AS company_key FROM company_snapshots WHERE slug IS NOT NULL) AS c
LEFT JOIN job_snapshots AS j ON j.snapshot_date = c.snapshot_date AND lower(j.company) = company_key
GROUP BY ALL
