SELECT row_id, stated AS min_experience,
       if(regexp_full_match(stated, '[0-9]+'), try_cast(stated AS INT), NULL) AS experience_years
FROM (
    SELECT row_id, CASE
        WHEN min_experience = 'Any (new grads ok)' THEN '0'
        WHEN regexp_matches(min_experience, '[0-9]') THEN regexp_extract(min_experience, '[0-9]+')
        ELSE nullif(min_experience, '')
    END AS stated
    FROM job_snapshots
)
