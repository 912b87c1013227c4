SELECT * FROM job_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_date, link_url ORDER BY row_id DESC) = 1
