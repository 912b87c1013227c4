-- uses: resolve_fetch_attempts
SELECT
    task_id, t.run_id, slug, count(*) AS n_requests,
    count(*) FILTER (outcome IN ('failed', 'exhausted')) AS n_lost,
    bool_or(outcome IN ('failed', 'exhausted') AND ends_with(url, '/jobs')) AS listing_lost
FROM (SELECT DISTINCT * FROM crawl_tasks WHERE exit_code = 0) AS t
JOIN resolve_fetch_attempts AS r ON r.run_id = t.run_id AND r.started_at BETWEEN t.started_at AND t.finished_at
GROUP BY ALL
HAVING n_lost > 0
