WITH documents AS (
    SELECT feed_id, workspace_id, fetched_at, try_cast(body AS JSON) AS document
    FROM company_feeds
    WHERE json_valid(body)
), lists AS (
    SELECT *, CASE json_type(document)
        WHEN 'ARRAY' THEN document
        WHEN 'OBJECT' THEN list_filter(json_extract(document, '$.*'), lambda v: json_type(v) = 'ARRAY')[1]
    END AS listed
    FROM documents
), items AS (
    SELECT feed_id, workspace_id, fetched_at,
           unnest(range(json_array_length(listed)::BIGINT))::INT AS ord,
           unnest(json_extract(listed, '$[*]')) AS item
    FROM lists
)
SELECT * FROM items WHERE json_type(item) = 'OBJECT'
