SELECT
    page_id,
    coalesce(
        regexp_extract_all(html, 'signup_job_id=([0-9]+)', 1)[1],
        regexp_extract_all(html, 'signup_job_id%3D([0-9]+)', 1)[1],
        regexp_extract_all(html, 'signup_job_id%253D([0-9]+)', 1)[1]
    ) AS job_id,
    'https://apply.example.com/jobs/' || job_id AS apply_url
FROM detail_pages
