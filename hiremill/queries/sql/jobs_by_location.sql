-- uses: daily_postings
WITH split AS (
    SELECT snapshot_date, link_url, company, count(*) OVER (PARTITION BY snapshot_date) AS n_total, list_filter(
        list_transform(
            string_split(location, ' / '),
            lambda p: if(contains(p, 'Remote'), 'Remote',
                         regexp_replace(p, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        ),
        lambda p: p != ''
    ) AS places
    FROM daily_postings
)
SELECT
    snapshot_date, place, count(DISTINCT link_url) AS n_postings, count(DISTINCT lower(company)) AS n_companies,
    n_postings / max(n_total) AS share
FROM (SELECT *, unnest(if(len(places) > 0, places, ['Unknown'])) AS place FROM split)
GROUP BY snapshot_date, place
