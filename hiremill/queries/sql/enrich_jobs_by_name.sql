-- uses: newest_jobs, newest_companies
SELECT
    j.row_id, c.row_id AS company_row_id, company, job_name, link_url,
    coalesce(c.location, j.location) AS location, coalesce(contains(j.location, 'Remote'), false) AS is_remote,
    id AS company_id, slug, website, team_size, batch, tags
FROM newest_jobs AS j LEFT JOIN newest_companies AS c ON c.name = j.company
