-- uses: unmatched_employees
SELECT
    likely_reason AS category,
    count(*) AS employee_count,
    sum(annual_salary)::BIGINT AS total_salary,
    round(avg(fte)::DECIMAL(38, 8), 2)::DOUBLE AS avg_fte
FROM unmatched_employees
GROUP BY ALL
