-- uses: enrich_jobs_by_slug, normalize_experience
SELECT
    coalesce(industry, 'Unknown') AS industry,
    CASE
        WHEN experience_years IS NULL THEN 'unknown'
        WHEN experience_years <= 1 THEN '0-1'
        WHEN experience_years <= 4 THEN '2-4'
        WHEN experience_years <= 7 THEN '5-7'
        ELSE '8+'
    END AS experience_band,
    count(*) AS n_postings, count(DISTINCT company_key) AS n_companies, avg(pay_k) AS mean_k,
    quantile_cont(pay_k, 0.25) AS p25_k, quantile_cont(pay_k, 0.5) AS median_k, quantile_cont(pay_k, 0.75) AS p75_k
FROM enrich_jobs_by_slug JOIN normalize_experience USING (row_id)
WHERE pay_k IS NOT NULL
GROUP BY ALL
