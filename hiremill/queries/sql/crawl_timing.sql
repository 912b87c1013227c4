WITH timed AS (
    SELECT DISTINCT
        task_id,
        (started_at AT TIME ZONE 'UTC')::DATE AS crawl_day,
        CASE WHEN exit_code = 0 THEN 'succeeded' WHEN error = 'timeout' THEN 'timeout' ELSE 'failed' END AS result,
        (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration
    FROM crawl_tasks
)
SELECT
    crawl_day, result, count(*) AS n_tasks, sum(duration) AS total_seconds,
    quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.95) AS p95_seconds,
    max(duration) AS max_seconds
FROM timed
WHERE duration >= 0
GROUP BY ALL
