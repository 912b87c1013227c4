WITH split AS (
    SELECT row_id, salary_range,
           regexp_extract_all(regexp_replace(coalesce(salary_range, ''), '[^0-9.-]', '', 'g'), '[^-]+') AS parts,
           len(list_filter(parts, lambda p: NOT regexp_full_match(p, '[0-9]+\.?[0-9]*|\.[0-9]+'))) > 0 AS parse_failed
    FROM job_snapshots
)
SELECT
    row_id,
    salary_range,
    if(parse_failed, NULL, try_cast(parts[1] AS DOUBLE)) AS salary_min,
    if(parse_failed, NULL, try_cast(coalesce(parts[2], parts[1]) AS DOUBLE)) AS salary_max,
    parse_failed
FROM split
