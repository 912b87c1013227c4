-- uses: company_feed_scan
SELECT
    slug, feed_id, id, name, website, team_size,
    min(fetched_at) OVER company AS first_seen,
    max(fetched_at) OVER company AS last_seen,
    count(DISTINCT feed_id) OVER company AS n_feeds
FROM company_feed_scan JOIN company_feeds USING (feed_id)
WHERE slug IS NOT NULL
WINDOW company AS (PARTITION BY slug)
QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, feed_id DESC, ord DESC) = 1
