WITH labels AS (
    SELECT DISTINCT company, lower(regexp_replace(company, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM job_snapshots ANTI JOIN company_snapshots ON name = company
), named AS (
    SELECT *, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS plain FROM company_snapshots
)
SELECT company, row_id AS company_row_id, name, slug, levenshtein(l.plain, n.plain)::INT AS distance
FROM labels AS l LEFT JOIN named AS n ON l.plain != '' AND n.plain != '' AND levenshtein(l.plain, n.plain) <= 1
QUALIFY row_number() OVER (PARTITION BY company ORDER BY distance, snapshot_date DESC, row_id DESC) = 1
