-- uses: company_feed_scan
SELECT
    workspace_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date, ord, feed_id,
    id, slug, name, long_description, team_size, tags,
    if(json_type(item, '$.links.careers') = 'VARCHAR', item ->> '$.links.careers', NULL) AS careers_url
FROM company_feed_scan JOIN feed_objects USING (feed_id, ord)
QUALIFY rank() OVER (PARTITION BY workspace_id, snapshot_date ORDER BY fetched_at DESC, feed_id DESC) = 1
