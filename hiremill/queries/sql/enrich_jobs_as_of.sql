SELECT
    j.row_id, j.snapshot_date, c.row_id AS company_row_id, id AS company_id, team_size, latest_funding_stage,
    (j.snapshot_date - c.snapshot_date)::INT AS age_days
FROM job_snapshots AS j
LEFT JOIN company_snapshots AS c ON lower(c.slug) = lower(j.company) AND c.snapshot_date <= j.snapshot_date
QUALIFY row_number() OVER (PARTITION BY j.row_id ORDER BY c.snapshot_date DESC, c.row_id DESC) = 1
