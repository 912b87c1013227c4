WITH named AS (
    SELECT *, CASE
        WHEN regexp_full_match(path, '(result/)?all_hiring_companies_[0-9]{8}\.csv') THEN 'companies'
        WHEN regexp_full_match(path, '(result/)?all_jobs_[0-9]{8}\.csv') THEN 'jobs'
        WHEN regexp_full_match(path, '(result/)?all_jobs_company_info_[0-9]{8}_[0-9]{6}\.csv') THEN 'merged'
    END AS dataset
    FROM result_files
), wanted AS (
    SELECT DISTINCT workspace_id, unnest(['companies', 'jobs', 'merged']) AS dataset FROM result_files
)
SELECT workspace_id, dataset, count(file_id) OVER (PARTITION BY workspace_id, dataset) AS n_candidates,
       file_id, path, modified_at
FROM wanted LEFT JOIN named USING (workspace_id, dataset)
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, dataset ORDER BY modified_at DESC, starts_with(path, 'result/') DESC, path, file_id
) = 1
