WITH captures AS (
    SELECT *, html != lag(html) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS changed
    FROM detail_pages
    WHERE html != ''
)
SELECT
    url,
    count(*) AS n_captures,
    count(DISTINCT html) AS n_versions,
    count(*) FILTER (changed) AS n_changes,
    max(fetched_at) FILTER (changed) AS last_changed_at,
    last(page_id ORDER BY fetched_at, page_id) AS latest_page_id
FROM captures
GROUP BY url
