-- uses: company_worklist
WITH tried AS (
    SELECT DISTINCT feed_id, slug, task_id, exit_code FROM crawl_tasks JOIN crawl_runs USING (run_id)
)
SELECT feed_id, slug, min(position) AS position, listing_url, count(DISTINCT task_id) AS n_tries
FROM company_worklist LEFT JOIN tried USING (feed_id, slug)
GROUP BY feed_id, slug, listing_url
HAVING count(*) FILTER (exit_code = 0) = 0
