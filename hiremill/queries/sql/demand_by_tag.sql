-- uses: enrich_jobs_by_slug
WITH tagged AS (
    SELECT DISTINCT link_url, company_key, is_open, is_remote, pay_k,
           lower(regexp_replace(unnest(tags), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS tag
    FROM enrich_jobs_by_slug
)
SELECT
    tag, count(*) AS n_postings, count(*) FILTER (is_open) AS n_open, count(*) FILTER (is_remote) AS n_remote,
    count(DISTINCT company_key) AS n_companies, avg(pay_k) AS mean_pay_k
FROM tagged
WHERE tag != ''
GROUP BY tag
