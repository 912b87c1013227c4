-- uses: feed_objects
SELECT
    feed_id,
    ord,
    if(json_type(item, '$.id') LIKE '%BIGINT', try_cast(item ->> '$.id' AS BIGINT), NULL) AS id,
    if(json_type(item, '$.slug') = 'VARCHAR', item ->> '$.slug', NULL) AS slug,
    if(json_type(item, '$.name') = 'VARCHAR', item ->> '$.name', NULL) AS name,
    if(json_type(item, '$.description') = 'VARCHAR', item ->> '$.description', NULL) AS description,
    if(json_type(item, '$.long_description') = 'VARCHAR', item ->> '$.long_description', NULL) AS long_description,
    if(json_type(item, '$.website') = 'VARCHAR', item ->> '$.website', NULL) AS website,
    if(json_type(item, '$.batch') = 'VARCHAR', item ->> '$.batch', NULL) AS batch,
    if(json_type(item, '$.team_size') LIKE '%BIGINT', try_cast(item ->> '$.team_size' AS BIGINT), NULL) AS team_size,
    if(json_type(item, '$.isHiring') = 'BOOLEAN', try_cast(item ->> '$.isHiring' AS BOOLEAN), NULL) AS is_hiring,
    CASE WHEN json_type(item, '$.tags') = 'ARRAY' THEN
        list_transform(json_extract(item, '$.tags[*]'), lambda t: if(json_type(t) = 'VARCHAR', t ->> '$', NULL))
    END AS tags
FROM feed_objects
