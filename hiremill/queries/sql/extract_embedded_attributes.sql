SELECT
    page_id,
    regexp_extract_all(html, pattern, 1)[1] AS salary_range,
    regexp_extract_all(html, pattern, 2)[1] AS equity_range,
    regexp_extract_all(html, pattern, 3)[1] AS min_experience,
    regexp_extract_all(html, pattern, 4)[1] AS min_school_year,
    regexp_extract_all(html, pattern, 5)[1] AS visa
FROM (
    SELECT *, replace(
        'salaryRange~:~(.*?)~,~equityRange~:~(.*?)~,~minExperience~:~(.*?)~,~minSchoolYear~:~(.*?)~,~visa~:~(.*?)~',
        '~', '&quot;'
    ) AS pattern
    FROM detail_pages
)
