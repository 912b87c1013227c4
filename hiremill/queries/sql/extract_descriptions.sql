SELECT
    page_id,
    nullif(regexp_extract(html, 'hiring_description&quot;:&quot;(.*?)&quot;', 1), '') AS hiring_description,
    CASE WHEN starts_with(content, 'Job Description') THEN
        nullif(regexp_replace(content[16:], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    END AS job_description
FROM (
    SELECT *, regexp_extract(html, '<meta[^>]*content="([^"]*)"[^>]*name="description"[^>]*>', 1) AS content
    FROM detail_pages
)
