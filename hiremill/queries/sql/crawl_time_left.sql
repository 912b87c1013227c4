-- uses: company_worklist
WITH progress AS (
    SELECT run_id, max(ord) AS reached,
           avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (finished_at >= started_at) AS mean_seconds
    FROM (SELECT DISTINCT * FROM crawl_tasks)
    GROUP BY run_id
), paced AS (
    SELECT
        run_id,
        (
            SELECT count(*) FROM company_worklist AS w
            WHERE w.feed_id = r.feed_id AND position >= start_index AND position > coalesce(reached, -1)
              AND (coalesce(max_companies, 0) = 0 OR position - start_index < max_companies)
        ) AS n_left,
        coalesce(mean_seconds + delay_seconds, 15) AS seconds_per_company
    FROM crawl_runs AS r LEFT JOIN progress USING (run_id)
)
SELECT *, n_left * seconds_per_company AS seconds_left FROM paced
