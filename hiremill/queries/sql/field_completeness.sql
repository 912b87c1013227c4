WITH cells AS (
    SELECT snapshot_date, field, cell
    FROM job_snapshots UNPIVOT INCLUDE NULLS (cell FOR field IN (
        job_name, job_id, salary_range, equity_range, min_experience, min_school_year, visa, job_type, location,
        hiring_description, job_description
    ))
), counts AS (
    SELECT snapshot_date, field, count(*) AS n_records, count(*) FILTER (
        regexp_matches(cell, '[^\t-\r\x85\pZ]') AND NOT (field = 'job_id' AND cell IN ('未知', '错误'))
    ) AS n_filled
    FROM cells
    GROUP BY ALL
)
SELECT *, n_filled / n_records AS filled_share,
       lag(n_filled / n_records) OVER (PARTITION BY field ORDER BY snapshot_date) AS previous_share
FROM counts
