SELECT
    trim(regexp_replace(regexp_replace(line, '[0-9]+', '#', 'g'), '[\t-\r\x85\pZ]+', ' ', 'g')) AS signature,
    count(*) AS n_lines,
    count(DISTINCT task_id) AS n_tasks,
    count(DISTINCT task_id) FILTER (exit_code IS DISTINCT FROM 0) AS n_failed_tasks,
    count(DISTINCT slug) AS n_slugs,
    min(started_at) AS first_seen,
    max(started_at) AS last_seen
FROM (SELECT DISTINCT * FROM task_lines) JOIN (SELECT DISTINCT * FROM crawl_tasks) USING (task_id)
WHERE stream = 'stderr' AND regexp_matches(lower(line), 'error|exception|错误')
GROUP BY signature
