SELECT *, CASE WHEN regexp_full_match(salary_range, '\$[0-9]{1,4}K( - \$[0-9]{1,4}K)?') THEN
    list_avg(regexp_extract_all(salary_range, '[0-9]+')::DOUBLE[])
END AS pay_k
FROM job_snapshots
