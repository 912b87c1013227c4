-- uses: crawl_dates
WITH counts AS (
    SELECT snapshot_date, lower(company) AS company_key, count(DISTINCT link_url) AS n_postings
    FROM job_snapshots
    WHERE company != '未知公司'
    GROUP BY ALL
)
SELECT
    c.snapshot_date,
    (row_number() OVER (PARTITION BY c.snapshot_date ORDER BY c.n_postings DESC, c.company_key))::INT AS place,
    c.company_key, c.n_postings, if(previous_date IS NULL, NULL, coalesce(p.n_postings, 0)) AS previous_postings
FROM counts AS c
JOIN crawl_dates AS d ON d.snapshot_date = c.snapshot_date
LEFT JOIN counts AS p ON p.snapshot_date = previous_date AND p.company_key = c.company_key
QUALIFY place <= 20
