SELECT
    run_id,
    count(*) FILTER (exit_code = 0) AS n_succeeded,
    count(*) FILTER (exit_code IS DISTINCT FROM 0) AS n_failed,
    count(*) FILTER (exit_code IS DISTINCT FROM 0 AND error = 'timeout') AS n_timeouts,
    max(ord)::BIGINT + 1 AS next_index,
    last(slug ORDER BY ord, task_id) AS last_slug,
    max(finished_at) AS last_finished_at
FROM (SELECT DISTINCT * FROM crawl_tasks)
GROUP BY run_id
