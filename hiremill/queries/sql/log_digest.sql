WITH key_lines AS (
    SELECT
        task_id,
        list(line ORDER BY line_no) FILTER (stream = 'stdout' AND regexp_matches(line, '找到|保存|完成')) AS results,
        list(line ORDER BY line_no) FILTER (stream = 'stderr' AND regexp_matches(lower(line), 'error|exception|错误'))
            AS errors
    FROM (SELECT DISTINCT * FROM task_lines)
    GROUP BY task_id
)
SELECT task_id, run_id, slug, exit_code, CASE
    WHEN exit_code = 0 THEN nullif(array_to_string(results[greatest(len(results) - 1, 1):], '; '), '')
    WHEN exit_code != 0 THEN nullif(left(array_to_string(errors[1:2], '; '), 150), '')
END AS digest
FROM (SELECT DISTINCT * FROM crawl_tasks) LEFT JOIN key_lines USING (task_id)
