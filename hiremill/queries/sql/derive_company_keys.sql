SELECT DISTINCT
    url,
    nullif(regexp_extract(url, '/companies/([^/]+)', 1), '') AS slug,
    coalesce(upper(slug[1]) || lower(slug[2:]), '未知公司') AS company
FROM fetch_attempts
