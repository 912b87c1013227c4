WITH shaped AS (
    SELECT
        row_id, salary_range, equity_range,
        regexp_replace(salary_range, '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?[KM]?', '0', 'g') AS pay_shape,
        regexp_replace(equity_range, '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?', '0', 'g') AS equity_shape
    FROM job_snapshots
), parsed AS (
    SELECT
        row_id,
        if(regexp_full_match(
            pay_shape,
            '(\$0( [-–] \$0)?|€0( [-–] €0)?|£0( [-–] £0)?|₹0( [-–] ₹0)?)( [A-Z]{3})?( / (monthly|hourly|hr\.))?'
        ), salary_range, NULL) AS pay,
        list_transform(
            regexp_extract_all(replace(pay, ',', ''), '[0-9][0-9.]*[KM]?'),
            lambda a: rtrim(a, 'KM')::DOUBLE * CASE a[-1] WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 ELSE 1 END
        ) AS amounts,
        CASE WHEN pay LIKE '%monthly' THEN 12 WHEN pay LIKE '%/ h%' THEN 2080 WHEN pay IS NOT NULL THEN 1 END AS times,
        regexp_extract_all(if(equity_shape IN ('0%', '0% - 0%'), replace(equity_range, ',', ''), NULL), '[0-9.]+')
            ::DOUBLE[] AS shares
    FROM shaped
)
SELECT
    row_id,
    coalesce(
        nullif(regexp_extract(pay, ' ([A-Z]{3})', 1), ''),
        CASE pay[1] WHEN '$' THEN 'USD' WHEN '€' THEN 'EUR' WHEN '£' THEN 'GBP' WHEN '₹' THEN 'INR' END
    ) AS currency,
    CASE times WHEN 1 THEN 'year' WHEN 12 THEN 'month' WHEN 2080 THEN 'hour' END AS period,
    list_min(amounts) * times AS yearly_min,
    list_max(amounts) * times AS yearly_max,
    list_min(shares) AS equity_min,
    list_max(shares) AS equity_max
FROM parsed
