-- uses: int_cost_per_wrvu
SELECT
    employee_key, full_name, service_line, annual_salary, total_wrvu, completed_encounters,
    CASE
        WHEN cost_per_wrvu > service_line_median_cost_per_wrvu THEN 'Over-Compensated'
        WHEN cost_per_wrvu < service_line_median_cost_per_wrvu THEN 'Under-Compensated'
        WHEN cost_per_wrvu IS NOT NULL THEN 'Appropriately Compensated'
    END AS compensation_level
FROM int_cost_per_wrvu
