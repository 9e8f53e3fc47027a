SELECT
    annual_salary AS raw_salary,
    CASE
        WHEN annual_salary IS NULL THEN 'missing'
        WHEN dollars IS NULL OR NOT regexp_full_match(text, '[+-]?[0-9.]+') THEN 'unreadable'
        WHEN dollars <= 0 THEN 'not_positive'
    END AS problem,
    count(*) AS row_count,
    count(DISTINCT employee_id) AS employee_count
FROM (
    SELECT
        *,
        trim(regexp_replace(annual_salary, '[$,]', '', 'g'), ' ') AS text,
        TRY_CAST(text AS DECIMAL(12, 0)) AS dollars
    FROM raw_employees
)
WHERE problem IS NOT NULL
GROUP BY 1, 2
