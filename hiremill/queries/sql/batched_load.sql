WITH cut AS (
    SELECT *, (row_number() OVER (PARTITION BY snapshot_date ORDER BY row_id) + 99) // 100 AS batch_no
    FROM job_snapshots
)
SELECT
    snapshot_date, batch_no, min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS n_rows,
    coalesce(max(length(job_name)), 0) <= 200 AS ok, if(ok, count(*), 0) AS n_loaded
FROM cut
GROUP BY snapshot_date, batch_no
