SELECT
    snapshot_date,
    row_number() OVER (ORDER BY snapshot_date) AS crawl_no,
    lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
    lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
FROM (SELECT DISTINCT snapshot_date FROM job_snapshots)
