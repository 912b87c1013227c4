WITH judged AS (
    SELECT *, job_id = '错误' OR job_id = '未知' AND concat(salary_range, equity_range, min_experience, min_school_year,
              visa, job_type, location, hiring_description, job_description) = '' AS failed
    FROM job_snapshots
),
paired AS (
    SELECT own.row_id, own.snapshot_date, own.link_url, own.failed,
           arg_max(donor.row_id, (donor.snapshot_date, donor.row_id)) AS donor_row_id
    FROM judged own LEFT JOIN judged donor
      ON own.failed AND NOT donor.failed AND donor.link_url = own.link_url AND donor.snapshot_date <= own.snapshot_date
    GROUP BY ALL
)
SELECT paired.row_id, paired.snapshot_date, paired.link_url,
       CASE WHEN NOT failed THEN 'intact' WHEN donor_row_id IS NULL THEN 'unrepaired' ELSE 'repaired' END AS state,
       donor_row_id, if(donor_row_id IS NULL, NULL, paired.snapshot_date - source.snapshot_date)::INT AS age_days,
       apply_url, job_id, salary_range, equity_range, min_experience, min_school_year, visa, job_type, location,
       hiring_description, job_description
FROM paired JOIN job_snapshots source ON source.row_id = coalesce(donor_row_id, paired.row_id)
