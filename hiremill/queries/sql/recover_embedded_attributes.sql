-- uses: extract_embedded_attributes
WITH rests AS (
    SELECT page_id, list_transform(
        ['salaryRange', 'equityRange', 'minExperience', 'minSchoolYear', 'visa'],
        lambda k: substr(html, nullif(strpos(html, '&quot;' || k || '&quot;:'), 0) + length(k) + 13)
    ) AS rests
    FROM detail_pages
), found AS (
    SELECT page_id, list_transform(
        rests,
        lambda r: if(starts_with(r, '&quot;') AND contains(r[7:], '&quot;'), split_part(r, '&quot;', 2), NULL)
    ) AS v
    FROM rests
)
SELECT
    page_id, v[1] AS salary_range, v[2] AS equity_range, v[3] AS min_experience, v[4] AS min_school_year, v[5] AS visa,
    list_count(v) > 0 AND together.visa IS NULL AS recovered
FROM found JOIN extract_embedded_attributes AS together USING (page_id)
