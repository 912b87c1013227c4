WITH tries AS (
    SELECT DISTINCT *,
        coalesce(error = 'timeout' OR (error IS NULL AND http_status = 504), false) AS defers,
        coalesce(error IS NULL AND http_status < 400, false) AS succeeds
    FROM fetch_attempts
    WHERE attempt BETWEEN 1 AND 3
)
SELECT
    request_id,
    CASE WHEN succeeds THEN 'ok' WHEN NOT defers THEN 'failed' WHEN attempt = 3 THEN 'exhausted' ELSE 'incomplete' END
        AS outcome,
    attempt, run_id, url, started_at, http_status
FROM tries
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY defers, if(defers, -attempt, attempt)) = 1
