-- uses: paid_jobs
WITH observations AS (
    SELECT * FROM paid_jobs
    WHERE pay_k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link_url, snapshot_date ORDER BY row_id DESC) = 1
)
SELECT
    link_url, snapshot_date, company, lag(snapshot_date) OVER by_date AS previous_date,
    lag(pay_k) OVER by_date AS previous_pay_k, pay_k, if(pay_k > previous_pay_k, 'raised', 'cut') AS direction
FROM observations
WINDOW by_date AS (PARTITION BY link_url ORDER BY snapshot_date)
QUALIFY pay_k != previous_pay_k
