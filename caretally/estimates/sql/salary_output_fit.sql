-- uses: clinician_costs
SELECT
    employee_key, service_line, annual_salary, total_wrvu, slope, intercept,
    intercept + slope * total_wrvu AS expected_salary
FROM clinician_costs
JOIN (
    SELECT
        service_line,
        if(count(DISTINCT total_wrvu) > 1, regr_slope(annual_salary, total_wrvu), NULL) AS slope,
        avg(annual_salary) - slope * avg(total_wrvu) AS intercept
    FROM clinician_costs
    WHERE annual_salary IS NOT NULL
    GROUP BY service_line
) USING (service_line)
WHERE annual_salary IS NOT NULL
