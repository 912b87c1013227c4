WITH totals AS (
    SELECT
        load_id, table_name,
        coalesce(sum(n_rows) FILTER (ok), 0)::BIGINT AS n_loaded,
        coalesce(sum(n_rows) FILTER (ok IS NOT TRUE), 0)::BIGINT AS n_failed,
        greatest(max(total_batches) - count(*), 0) AS n_unsent,
        CASE WHEN n_failed = 0 THEN 'complete' WHEN n_loaded > 0 THEN 'partial' ELSE 'failed' END AS status
    FROM (SELECT DISTINCT * FROM load_batches)
    GROUP BY load_id, table_name
)
SELECT *, status != 'failed' AS passed, bool_or(status != 'failed') OVER (PARTITION BY load_id) AS load_passed
FROM totals
