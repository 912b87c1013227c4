-- uses: resolve_fetch_attempts
WITH decided AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY started_at, request_id) AS turn
    FROM resolve_fetch_attempts
    WHERE outcome != 'incomplete'
)
SELECT
    url, request_id, outcome, http_status, started_at,
    turn - max(if(outcome = 'ok', turn, 0)) OVER (PARTITION BY url) AS n_lost
FROM decided
QUALIFY turn = max(turn) OVER (PARTITION BY url) AND outcome != 'ok'
