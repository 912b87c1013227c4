-- uses: newest_jobs, newest_companies
SELECT
    company,
    n_jobs,
    (SELECT count(*) FROM newest_companies WHERE name = company) AS n_by_name,
    (SELECT count(*) FROM newest_companies WHERE lower(slug) = lower(company)) AS n_by_slug,
    CASE
        WHEN company IN (SELECT name FROM newest_companies WHERE lower(slug) IS DISTINCT FROM lower(name))
            THEN 'wrong_company'
        WHEN company IN (SELECT name FROM newest_companies GROUP BY name HAVING count(*) > 1) THEN 'multiplied'
        WHEN company IN (SELECT name FROM newest_companies) THEN 'ok'
        WHEN lower(company) IN (SELECT lower(slug) FROM newest_companies WHERE lower(name) = lower(slug))
            THEN 'case_only'
        WHEN lower(company) IN (SELECT lower(slug) FROM newest_companies) THEN 'other_name'
        ELSE 'absent'
    END AS verdict
FROM (SELECT company, count(*) AS n_jobs FROM newest_jobs GROUP BY company)
