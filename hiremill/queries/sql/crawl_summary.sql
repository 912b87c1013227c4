-- uses: company_worklist
WITH counts AS (
    SELECT
        run_id,
        (SELECT count(*) FROM company_worklist AS w WHERE w.feed_id = r.feed_id) AS n_available,
        count(task_id) AS n_processed,
        count(*) FILTER (exit_code = 0) AS n_succeeded
    FROM crawl_runs AS r LEFT JOIN (SELECT DISTINCT * FROM crawl_tasks) USING (run_id)
    GROUP BY run_id, feed_id
), divided AS (
    SELECT *, 1000 * n_succeeded // nullif(n_processed, 0) AS tenths, 1000 * n_succeeded - tenths * n_processed AS rest
    FROM counts
)
SELECT
    run_id, n_available, n_processed, n_succeeded, n_processed - n_succeeded AS n_failed,
    (tenths + (2 * rest > n_processed OR (2 * rest = n_processed AND tenths % 2 = 1))::INT) / 10 AS success_pct
FROM divided
