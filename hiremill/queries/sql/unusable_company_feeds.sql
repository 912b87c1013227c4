-- uses: feed_objects
SELECT feed_id, workspace_id, fetched_at, CASE
    WHEN body IS NULL THEN 'no body'
    WHEN json_type(document) = 'ARRAY' OR list_contains(json_type(document, '$.*'), 'ARRAY')
        THEN 'no company in the list'
    ELSE 'malformed or without a list'
END AS problem
FROM (SELECT *, try_cast(if(json_valid(body), body, NULL) AS JSON) AS document FROM company_feeds)
ANTI JOIN feed_objects USING (feed_id)
