WITH raw AS (
    SELECT page_id, list_transform(
        [
            regexp_extract(html, '<div><strong>Location</strong></div><span>(.*?)</span>', 1),
            regexp_extract(html, '<div><strong>Job Type</strong></div><span>(.*?)</span>', 1)
        ],
        lambda v: nullif(regexp_replace(v, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    ) AS v
    FROM detail_pages
)
SELECT page_id, v[1] AS location, v[2] AS job_type, coalesce(contains(v[1], 'Remote'), false) AS is_remote
FROM raw
