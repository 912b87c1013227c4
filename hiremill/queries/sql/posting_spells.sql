-- uses: daily_postings, crawl_dates
WITH seen AS (
    SELECT link_url, snapshot_date, next_date,
           crawl_no - row_number() OVER (PARTITION BY link_url ORDER BY crawl_no) AS spell
    FROM daily_postings JOIN crawl_dates USING (snapshot_date)
)
SELECT
    link_url, (row_number() OVER (PARTITION BY link_url ORDER BY spell))::INT AS spell_no,
    min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    last(next_date ORDER BY snapshot_date) AS closed_on, count(*) AS n_crawls,
    (coalesce(closed_on, last_seen) - first_seen)::INT AS days_listed
FROM seen
GROUP BY link_url, spell
