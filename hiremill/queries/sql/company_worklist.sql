-- uses: company_feed_scan
SELECT
    feed_id,
    (row_number() OVER (PARTITION BY feed_id ORDER BY ord) - 1)::INT AS position,
    slug,
    coalesce(name, slug) AS name,
    coalesce(description, '') AS description,
    if(ends_with(address, '/jobs'), address, rtrim(address, '/') || '/jobs') AS listing_url
FROM (SELECT *, 'https://jobs.example.com/companies/' || slug AS address FROM company_feed_scan)
WHERE slug IS NOT NULL
