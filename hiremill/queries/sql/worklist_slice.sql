-- uses: newest_companies
WITH listed AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, slug,
           coalesce(name, slug) AS name, count(*) OVER () AS total
    FROM newest_companies
    WHERE slug IS NOT NULL
)
SELECT 'preview' AS slice_name, * FROM listed WHERE position < 10
UNION ALL
SELECT 'range', * FROM listed WHERE position >= 20 AND position < 120
UNION ALL
SELECT 'rest', * FROM listed WHERE position >= 10
