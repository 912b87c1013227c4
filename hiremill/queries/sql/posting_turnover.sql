-- uses: daily_postings, crawl_dates
WITH seen AS (
    SELECT snapshot_date, crawl_no - lag(crawl_no) OVER (PARTITION BY link_url ORDER BY crawl_no) AS gap
    FROM daily_postings JOIN crawl_dates USING (snapshot_date)
)
SELECT
    snapshot_date, count(*) AS n_open, count(*) FILTER (gap IS NULL) AS n_new, count(*) FILTER (gap = 1) AS n_kept,
    count(*) FILTER (gap > 1) AS n_returned, lag(count(*), 1, 0) OVER (ORDER BY snapshot_date) - n_kept AS n_closed
FROM seen
GROUP BY snapshot_date
