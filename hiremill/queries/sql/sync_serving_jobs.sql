-- uses: daily_postings, crawl_dates
WITH earlier AS (
    SELECT * REPLACE (next_date AS snapshot_date)
    FROM daily_postings JOIN crawl_dates USING (snapshot_date)
    WHERE next_date IS NOT NULL
), compared AS (
    SELECT
        snapshot_date, link_url, o.row_id AS old_row_id, n.row_id AS new_row_id,
        CASE WHEN o.row_id IS NULL THEN 'insert' WHEN n.row_id IS NULL THEN 'delete' ELSE 'update' END AS action,
        list_filter([
            if(coalesce(o.company, '') != coalesce(n.company, ''), 'company', NULL),
            if(coalesce(o.job_id, '') != coalesce(n.job_id, ''), 'job_id', NULL),
            if(coalesce(o.job_name, '') != coalesce(n.job_name, ''), 'job_name', NULL),
            if(coalesce(o.job_type, '') != coalesce(n.job_type, ''), 'job_type', NULL),
            if(coalesce(o.location, '') != coalesce(n.location, ''), 'location', NULL),
            if(coalesce(o.salary_range, '') != coalesce(n.salary_range, ''), 'salary_range', NULL)
        ], lambda c: c IS NOT NULL) AS differing
    FROM earlier AS o FULL JOIN daily_postings AS n USING (snapshot_date, link_url)
)
SELECT snapshot_date, link_url, action, if(action = 'update', differing, []) AS changed_columns, old_row_id, new_row_id
FROM compared
WHERE action != 'update' OR len(differing) > 0
