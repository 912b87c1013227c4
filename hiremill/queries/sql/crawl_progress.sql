SELECT
    task_id, run_id, ord, slug, row_number() OVER so_far AS step, coalesce(exit_code = 0, false) AS succeeded,
    count(*) FILTER (exit_code = 0) OVER so_far AS n_succeeded, step - n_succeeded AS n_failed
FROM (SELECT DISTINCT * FROM crawl_tasks)
WINDOW so_far AS (PARTITION BY run_id ORDER BY ord, task_id)
