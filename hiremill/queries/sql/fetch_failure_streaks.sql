WITH tries AS (
    SELECT *, coalesce(error IS NULL AND http_status < 400, false) AS good,
           row_number() OVER (PARTITION BY run_id ORDER BY started_at, request_id, attempt) AS step,
           count(*) OVER (PARTITION BY run_id) AS n_steps
    FROM (SELECT DISTINCT * FROM fetch_attempts)
), bad AS (
    SELECT *, step - row_number() OVER (PARTITION BY run_id ORDER BY step) AS stretch FROM tries WHERE NOT good
)
SELECT
    run_id, (row_number() OVER (PARTITION BY run_id ORDER BY stretch))::INT AS streak_no,
    min(bad.started_at) AS started_at, max(bad.started_at) AS ended_at, count(*) AS n_attempts,
    count(DISTINCT request_id) AS n_requests, max(step) < max(n_steps) AS recovered
FROM bad
GROUP BY run_id, stretch
HAVING count(*) >= 3
